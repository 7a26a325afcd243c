"""DuckDB SQL equivalents of the aggregations."""

from pegledger.plain_sql import UTC_DATE, tokens
from pegledger.plans import builds_sql as models
from pegledger.reports.breakdowns_sql import USDC_ACTIVITY

DAILY_BRIDGED_USDC = f"""
    SELECT {UTC_DATE} AS date, {tokens("sum(token_amount)")} AS tokens
    FROM bridge_transfers WHERE token_denom = 'uusdc' GROUP BY ALL"""

TOTAL_USDN_YIELD = (
    f"SELECT sum(usdn_yield) AS usdn_yield FROM ({models.USDN_DAILY_YIELDS})"
)

DAILY_USDC_SWAP_SIDES = f"""
    SELECT {UTC_DATE} AS date,
        {tokens("coalesce(sum(token_amount_in) FILTER (token_denom_in = 'uusdc'), 0)")} AS paid,
        {tokens("coalesce(sum(token_amount_out) FILTER (token_denom_out = 'uusdc'), 0)")}
            AS received
    FROM swaps WHERE 'uusdc' IN (token_denom_in, token_denom_out) GROUP BY ALL"""

DAILY_MESSAGE_COUNTS = f"""
    SELECT {UTC_DATE} AS date, message_type, count(*) AS messages FROM tx_messages GROUP BY ALL"""

CUMULATIVE_MESSAGE_COUNTS = f"""
    SELECT *, (SELECT count(*) FROM tx_messages WHERE {UTC_DATE} <= date) AS all_messages_so_far
    FROM ({DAILY_MESSAGE_COUNTS})"""

DAILY_TRANSACTION_COUNTS = f"""
    SELECT {UTC_DATE} AS date, count(*) AS transactions
    FROM chain_transactions GROUP BY ALL ORDER BY date DESC"""

WEEKLY_BLOCK_COUNTS = models.block_counts(models.REPORTING_TIME, 7)

USDC_ACTIVE_USERS = f"SELECT date, daily_active_users FROM ({models.USDC_DAU})"

USDC_FIRST_SEEN = f"""
    SELECT user_address, min(activity_date) AS first_seen_date
    FROM ({USDC_ACTIVITY}) GROUP BY ALL"""

USDC_NEW_USERS = f"SELECT date, new_users FROM ({models.USDC_DAU}) WHERE new_users > 0"

BLOCK_DAYS = f"SELECT DISTINCT {UTC_DATE} AS date FROM block_events WHERE {UTC_DATE} >= '2023-11-17'"

LATEST_BLOCK_DAY = f"SELECT max({UTC_DATE}) AS date FROM block_events"

CUMULATIVE_USDN_MINTS = f"""
    SELECT *, sum(usdn_minted) OVER (ORDER BY date) AS minted_so_far
    FROM ({models.USDN_DAILY_MINTS})"""

TRANSACTIONS_WITH_SEVERAL_SWAPS = """
    SELECT tx_id, count(*) AS n_rows FROM swaps GROUP BY ALL HAVING n_rows > 1"""

REPEATED_BRIDGE_ROUTES = """
    SELECT sender, receiver, count(*) AS n_rows
    FROM bridge_transfers GROUP BY ALL HAVING n_rows > 1"""
