"""Balances and holder statistics in plain DuckDB SQL."""

from pegledger.plain_sql import UTC_DATE, settled, truncate_date
from pegledger.plans.builds_sql import USDN_DAILY_YIELDS

COIN_MOVEMENTS = f"""
    WITH coin_events AS (
        SELECT tx_id, block_height, event_index, event_type, min({UTC_DATE}) AS date,
            first(attribute_value ORDER BY attribute_index) FILTER (
                attribute_key = if(event_type = 'coin_spent', 'spender', 'receiver')
            ) AS address,
            first(attribute_value ORDER BY attribute_index) FILTER (attribute_key = 'amount')
                AS entries
        FROM (FROM {settled("message_events")} UNION ALL BY NAME FROM block_events)
        WHERE event_type IN ('coin_received', 'coin_spent') GROUP BY ALL
    )
    SELECT tx_id, block_height, date, address, right(entry, 5) AS denom,
        TRY_CAST(left(entry, -5) AS HUGEINT) * if(event_type = 'coin_spent', -1, 1) AS change
    FROM (SELECT *, unnest(string_split(entries, ',')) AS entry FROM coin_events)
    WHERE address IS NOT NULL AND regexp_full_match(entry, '[0-9]{{1,30}}uusd[cn]')"""

DAILY_ADDRESS_BALANCES = f"""
    SELECT *, sum(net_change) OVER (PARTITION BY address, denom ORDER BY date) AS balance
    FROM (
        SELECT address, denom, date, sum(change)::DECIMAL(38, 0) AS net_change
        FROM ({COIN_MOVEMENTS}) GROUP BY ALL
    )"""


def _closing_balances_sql(days_sql: str) -> str:
    """Build SQL for each account's closing balance on each matching (denom, day) in `days_sql`."""
    return f"""
        WITH balances AS MATERIALIZED ({DAILY_ADDRESS_BALANCES}),
        wanted AS (FROM (SELECT DISTINCT address, denom FROM balances) JOIN ({days_sql}) USING (denom))
        SELECT wanted.*, coalesce(balance, 0) AS balance, balances.date AS last_moved
        FROM wanted ASOF LEFT JOIN balances ON balances.address = wanted.address
            AND balances.denom = wanted.denom AND wanted.day >= balances.date"""


_DATE_SPINE = """
    SELECT denom, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM balances GROUP BY denom"""

DAILY_HOLDER_COUNTS = f"""
    SELECT denom, day AS date, count(*) FILTER (holds) AS holders,
        count(*) FILTER (holds AND NOT held) AS gained, count(*) FILTER (held AND NOT holds) AS lost
    FROM (
        SELECT *, balance > 0 AS holds,
            lag(balance > 0, 1, false) OVER (PARTITION BY address, denom ORDER BY day) AS held
        FROM ({_closing_balances_sql(_DATE_SPINE)})
    ) GROUP BY ALL"""

_MONTH_ENDS = f"SELECT DISTINCT denom, last_day(day) AS day FROM ({_DATE_SPINE})"

TOP_HOLDERS_MONTHLY = f"""
    SELECT denom, {truncate_date("month", "day")} AS month,
        (row_number() OVER (PARTITION BY denom, day ORDER BY balance DESC, address))::INTEGER
            AS place,
        address, balance,
        balance::DOUBLE / (sum(balance) OVER (PARTITION BY denom, day))::DOUBLE AS balance_share
    FROM ({_closing_balances_sql(_MONTH_ENDS)}) WHERE balance > 0 QUALIFY place <= 100"""

DORMANT_SUPPLY_MONTHLY = f"""
    SELECT denom, {truncate_date("month", "day")} AS month,
        datediff('month', last_moved, day)::INTEGER AS months_idle, count(*) AS holders,
        sum(held.balance) AS balance,
        sum(held.balance)::DOUBLE / any_value(total)::DOUBLE AS balance_share
    FROM (
        SELECT *, sum(balance) OVER (PARTITION BY denom, day) AS total
        FROM ({_closing_balances_sql(_MONTH_ENDS)}) WHERE balance > 0
    ) AS held GROUP BY 1, 2, 3"""

HOLDER_CONCENTRATION = f"""
    WITH finals AS (
        SELECT denom, address, arg_max(balance, date)::HUGEINT AS held
        FROM ({DAILY_ADDRESS_BALANCES}) GROUP BY ALL HAVING held > 0
    ), ranked AS (
        SELECT *, row_number() OVER richest AS place, sum(held) OVER richest AS so_far,
            count(*) OVER everyone AS holders, sum(held) OVER everyone AS total
        FROM finals
        WINDOW everyone AS (PARTITION BY denom),
            richest AS (PARTITION BY denom ORDER BY held DESC, address)
    )
    SELECT denom, holders, total::DECIMAL(38, 0) AS total_balance,
        sum(held * (holders + 1 - 2 * place))::DOUBLE / holders / total::DOUBLE AS gini,
        (sum(held) FILTER (place <= ceil(holders / 100)))::DOUBLE / total::DOUBLE
            AS top_percent_share,
        min(place) FILTER (2 * so_far > total) AS holders_for_half
    FROM ranked GROUP BY denom, holders, total"""

_DAYS_BEFORE_YIELD = f"""
    SELECT 'uusdn' AS denom, date::DATE - 1 AS day, usdn_yield
    FROM ({USDN_DAILY_YIELDS}) WHERE usdn_yield > 0"""

USDN_YIELD_ATTRIBUTION = f"""
    SELECT address, {truncate_date("month", "day + 1")} AS month, count(*) AS earning_days,
        sum(usdn_yield * balance::DOUBLE / total::DOUBLE) AS yield_earned
    FROM (
        SELECT *, sum(balance) OVER (PARTITION BY day) AS total
        FROM ({_closing_balances_sql(_DAYS_BEFORE_YIELD)}) WHERE balance > 0
    ) GROUP BY ALL"""
