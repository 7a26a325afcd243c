"""DuckDB SQL implementations of the data quality audits."""

from pegledger.analytics.balances_sql import COIN_MOVEMENTS
from pegledger.plain_sql import (
    CCTP_INBOUND,
    UTC_DATE,
    IS_SETTLED,
    UNQUOTED_VALUE,
    USDC_BURN,
    USDC_MINT,
    scalar,
    settled,
    truncate_date,
    tokens,
    units,
)
from pegledger.plans.builds_sql import (
    COIN_AMOUNT,
    USDC_CHANGES,
    USDC_CHANNELS,
    USDN_CHANGES,
    USDN_CHANNELS,
    channel_volume_sql,
)
from pegledger.sources.schemas import FACT_TABLES

_FACTS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, {truncate_date('month')} AS month, tx_id, block_height FROM {table}"
    for table in FACT_TABLES
)

TRANSACTION_LINK_AUDIT = f"""
    WITH outcomes AS (
        SELECT tx_id, coalesce(list(block_height) FILTER (tx_code = 0), []) AS good_heights
        FROM chain_transactions GROUP BY tx_id
    )
    SELECT source, month,
        CASE
            WHEN good_heights IS NULL THEN 'missing'
            WHEN len(good_heights) = 0 THEN 'failed'
            WHEN NOT list_contains(good_heights, block_height) THEN 'other_height'
            WHEN len(good_heights) > 1 THEN 'multiplied'
            ELSE 'ok'
        END AS status,
        count(*) AS row_count, coalesce(sum(len(good_heights)), 0)::BIGINT AS counted_rows
    FROM ({_FACTS}) LEFT JOIN outcomes USING (tx_id) GROUP BY ALL"""

CCTP_SOURCE_RECONCILIATION = f"""
    WITH logged AS (
        SELECT tx_id, block_height, sum({units(UNQUOTED_VALUE)}) AS event_amount
        FROM {settled("message_events")} WHERE {CCTP_INBOUND} GROUP BY ALL
    ), tabled AS (
        SELECT tx_id, block_height, sum(token_amount) AS table_amount
        FROM {settled("cctp_transactions")} WHERE dst_domain = '4' AND token_denom = 'uusdc'
        GROUP BY ALL
    )
    SELECT tx_id, block_height, event_amount, table_amount,
        CASE
            WHEN tabled.tx_id IS NULL THEN 'event_only'
            WHEN logged.tx_id IS NULL THEN 'table_only'
            WHEN event_amount IS NULL OR table_amount IS NULL THEN 'unreadable'
            ELSE if(event_amount = table_amount, 'match', 'differ')
        END AS status
    FROM logged FULL JOIN tabled USING (tx_id, block_height)"""

_CLASS_SUMS = ", ".join(
    tokens(f"sum(if(class = '{name}', net, 0))") + f" AS {name}_net"
    for name in ("repeated", "unsettled", "other_denom", "sound")
)

USDC_SUPPLY_AUDIT = f"""
    WITH classed AS (
        SELECT {UTC_DATE} AS date, coalesce(if({USDC_MINT}, {COIN_AMOUNT}, -{COIN_AMOUNT}), 0) AS net,
            CASE
                WHEN row_number() OVER (
                    PARTITION BY tx_id, block_height, event_index, attribute_index
                ) > 1 THEN 'repeated'
                WHEN NOT {IS_SETTLED} THEN 'unsettled'
                WHEN {scalar("attribute_value", "$.denom")} = 'uusdc' THEN 'sound'
                ELSE 'other_denom'
            END AS class
        FROM message_events WHERE {USDC_MINT} OR {USDC_BURN}
    )
    SELECT date, {tokens("sum(net)")} AS reported_net, {_CLASS_SUMS},
        {tokens("sum(sum(if(class = 'sound', net, 0))) OVER (ORDER BY date)")} AS sound_supply
    FROM classed GROUP BY date"""

SUPPLY_BALANCE_RECONCILIATION = f"""
    WITH reported AS (
        SELECT 'uusdc' AS denom, * FROM ({USDC_CHANGES})
        UNION ALL SELECT 'uusdn', * FROM ({USDN_CHANGES})
    ), entries AS (
        SELECT denom, date::DATE AS date,
            coalesce(if(measure = 'burned', -amount, amount), 0) AS net, 0 AS moved
        FROM reported
        UNION ALL SELECT denom, date, 0, change FROM ({COIN_MOVEMENTS})
    )
    SELECT DISTINCT denom, date, {tokens("sum(net) OVER so_far")} AS reported_supply,
        {tokens("sum(moved) OVER so_far")} AS sum_of_balances,
        {tokens("sum(net - moved) OVER so_far")} AS drift
    FROM entries WINDOW so_far AS (PARTITION BY denom ORDER BY date)"""

SPINE_GAP_AUDIT = f"""
    WITH gaps AS (
        SELECT unnest(generate_series(DATE '2023-11-17', max({UTC_DATE}), INTERVAL 1 DAY))::DATE AS gap
        FROM block_events
        EXCEPT SELECT {UTC_DATE} FROM block_events
    ), usdc AS ({channel_volume_sql(USDC_CHANNELS)}), usdn AS ({channel_volume_sql(USDN_CHANNELS)})
    SELECT gap AS date,
        (SELECT coalesce(sum(volume), 0) FROM usdc WHERE usdc.date = gap) AS lost_usdc_volume,
        (SELECT coalesce(sum(volume), 0) FROM usdn WHERE usdn.date = gap) AS lost_usdn_volume
    FROM gaps"""

MESSAGE_FAILURE_RATES = f"""
    WITH coded AS (
        SELECT {UTC_DATE} AS date, message_type, tx_code,
            count(*) OVER (PARTITION BY {UTC_DATE}, message_type, tx_code) AS alike
        FROM (SELECT DISTINCT * FROM tx_messages)
        LEFT JOIN (SELECT DISTINCT tx_id, block_height, tx_code FROM chain_transactions)
            USING (tx_id, block_height)
    )
    SELECT date, message_type, count(*) FILTER (tx_code = 0) AS succeeded,
        count(*) FILTER (tx_code <> 0) AS failed, count(*) FILTER (tx_code IS NULL) AS unresolved,
        failed / nullif(succeeded + failed, 0) AS failure_rate,
        first(tx_code ORDER BY alike DESC, tx_code) FILTER (tx_code <> 0) AS top_error_code
    FROM coded GROUP BY date, message_type"""
