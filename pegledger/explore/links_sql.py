"""DuckDB SQL equivalents of the joins and unions."""

from pegledger.plain_sql import (
    UTC_DATE,
    MESSAGE_KEY,
    as_of,
    matches_attribute,
    tokens,
    to_utc,
)
from pegledger.plans import builds_sql as models
from pegledger.reports.breakdowns_sql import USDN_ACTIVITY

SUCCESSFUL_SWAPS = f"""
    SELECT * FROM (
        SELECT {MESSAGE_KEY}, sender, token_amount_in, (
            SELECT count(*) FROM chain_transactions WHERE tx_id = swaps.tx_id AND tx_code = 0
        ) AS successes
        FROM swaps
    ) WHERE successes > 0"""

SETTLED_MESSAGE_ROWS = f"""
    SELECT * FROM (
        SELECT {MESSAGE_KEY}, message_type, (
            SELECT count(*) FROM chain_transactions
            WHERE tx_id = m.tx_id AND block_height = m.block_height AND tx_code = 0
        ) AS successes
        FROM tx_messages AS m
    ) WHERE successes > 0"""

USDN_FLOWS_ON_REPORT_DAYS = f"""
    SELECT date, coalesce(daily_minted, 0) AS usdn_minted, coalesce(daily_burned, 0) AS usdn_burned,
        coalesce(daily_yield, 0) AS usdn_yield
    FROM (SELECT DISTINCT {UTC_DATE}::TIMESTAMP AS date FROM block_events WHERE {UTC_DATE} >= '2025-03-05')
    LEFT JOIN ({models.USDN_CIRCULATING_SUPPLY}) USING (date)"""

USDN_ACTIVE_AND_NEW_USERS = (
    f"SELECT date, daily_active_users, new_users FROM ({models.USDN_DAU})"
)


def _total_amount_sql(event_type: str) -> str:
    return tokens(
        f"sum({models.COIN_AMOUNT}) FILTER {matches_attribute('amount', event_type)}"
    )


USDC_TOTALS_BY_EVENT_NAME = f"""
    SELECT {_total_amount_sql("home.fiattokenfactory.MsgMint")} AS minted_before_upgrade,
        {_total_amount_sql("circle.fiattokenfactory.v1.MsgMint")} AS minted_after_upgrade,
        {_total_amount_sql("home.fiattokenfactory.MsgBurn")} AS burned_before_upgrade,
        {_total_amount_sql("circle.fiattokenfactory.v1.MsgBurn")} AS burned_after_upgrade
    FROM message_events"""

BLOCKS_NEW_SINCE_MIDNIGHT = as_of(
    models.REPORTING_TIME,
    models.block_counts(models.REPORTING_TIME, 2)
    + f" HAVING min({to_utc('ingested_at')}) > '2025-06-30 00:00:00'",
)

USDC_MINT_DAYS_SINCE = f"""
    SELECT * FROM ({models.USDC_DAILY_MINTS})
    WHERE date > ALL (SELECT date FROM ({as_of("2025-05-14 08:00:00", models.USDC_DAILY_MINTS)}))"""

USDN_SUPPLY_DAYS = f"SELECT DISTINCT date FROM ({models.USDN_CHANGES})"

USDN_ACTIVITY_BY_SOURCE = f"""
    SELECT activity_date, user_address, source, sum(occurrences)::BIGINT AS occurrences
    FROM ({USDN_ACTIVITY}) GROUP BY ALL"""

STORED_USDN_YIELDS = f"""
    SELECT date, {tokens("sum(amount)")} AS usdn_yield, sum(amount) AS usdn_yield_micro
    FROM ({models.USDN_CHANGES}) WHERE measure = 'yield' GROUP BY date"""
