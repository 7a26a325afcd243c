"""DuckDB SQL equivalents of the transfer ledger and its reports."""

from pegledger.plain_sql import (
    UTC_DATE,
    IS_SEND,
    IS_SETTLED,
    MESSAGE_KEY,
    OUTBOUND_USDC,
    STABLECOINS,
    UTC_TIME,
    elements,
    scalar,
    settled,
    string,
    units,
)

COIN_ROWS = f"""
    SELECT {MESSAGE_KEY}, (place - 1)::INTEGER AS coin_index, {UTC_TIME} AS block_timestamp,
        {string("message", "$.from_address")} AS from_address,
        {string("message", "$.to_address")} AS to_address,
        {string("coin", "$.denom")} AS denom, {units(scalar("coin", "$.amount"))} AS amount
    FROM (
        SELECT *, unnest(coins) AS coin, generate_subscripts(coins, 1) AS place
        FROM (SELECT *, {elements("message", "$.amount")} AS coins FROM tx_messages WHERE {IS_SEND})
    )"""

SEND_COINS = f"SELECT DISTINCT *, {IS_SETTLED} AS settled FROM ({COIN_ROWS})"

HOME_DENOM = f"if(token_denom = {OUTBOUND_USDC}, 'uusdc', token_denom)"

TOKEN_TRANSFERS = f"""
    SELECT * FROM (
        SELECT 'send' AS channel, {MESSAGE_KEY}, coin_index, block_timestamp, denom,
            from_address AS sender, to_address AS receiver, amount
        FROM ({SEND_COINS}) WHERE settled
        UNION ALL
        SELECT 'bridge', {MESSAGE_KEY}, 0, {UTC_TIME}, token_denom, sender, receiver, token_amount
        FROM {settled("bridge_transfers")}
        UNION ALL
        SELECT 'cctp', {MESSAGE_KEY}, 0, {UTC_TIME}, {HOME_DENOM}, sender, receiver, token_amount
        FROM {settled("cctp_transactions")}
    ) WHERE denom IS NOT NULL AND amount > 0"""

STABLECOIN_TRANSFERS = f"FROM ({TOKEN_TRANSFERS}) WHERE denom IN {STABLECOINS}"

ALL_TOKEN_DAILY_REPORT = f"""
    WITH moved AS (SELECT *, block_timestamp::DATE AS date FROM ({TOKEN_TRANSFERS})),
    parties AS (SELECT DISTINCT denom, date, unnest([sender, receiver]) AS party FROM moved),
    users AS (
        SELECT denom, date, count(*) AS active, count_if(date = debut) AS fresh
        FROM (SELECT *, min(date) OVER (PARTITION BY denom, party) AS debut FROM parties)
        WHERE starts_with(party, 'home') GROUP BY ALL
    )
    SELECT denom, date, transfers, volume, sum(volume) OVER so_far AS cumulative_volume,
        coalesce(active, 0) AS active_users, coalesce(fresh, 0)::BIGINT AS new_users,
        (sum(coalesce(fresh, 0)) OVER so_far)::BIGINT AS cumulative_users
    FROM (SELECT denom, date, count(*) AS transfers, sum(amount) AS volume FROM moved GROUP BY ALL)
    LEFT JOIN users USING (denom, date)
    WINDOW so_far AS (PARTITION BY denom ORDER BY date)"""

VOLUME_PERIOD_ROLLUP = f"""
    WITH per_grain AS (
        SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({STABLECOIN_TRANSFERS})
    )
    SELECT denom, grain, date_trunc(grain, block_timestamp)::DATE AS period_start,
        listed_as AS channel, count(*) AS transfers, sum(amount) AS volume,
        count(DISTINCT sender) AS senders,
        list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM (SELECT *, unnest([channel, 'all']) AS listed_as FROM per_grain)
    GROUP BY 1, 2, 3, 4"""

CROSS_CHAIN_NET_FLOWS = f"""
    WITH bridged AS (
        SELECT *, starts_with(receiver, 'home') AS inward, if(inward, sender, receiver) AS other
        FROM {settled("bridge_transfers")}
        WHERE starts_with(sender, 'home') <> starts_with(receiver, 'home')
    ), flows AS (
        SELECT 'cctp' AS channel, if(dst_domain = '4', src_domain, dst_domain) AS remote,
            {HOME_DENOM} AS denom, {UTC_DATE} AS date, dst_domain = '4' AS inward, token_amount
        FROM {settled("cctp_transactions")}
        WHERE (src_domain = '4') <> (dst_domain = '4') AND token_denom IN ('uusdc', {OUTBOUND_USDC})
        UNION ALL
        SELECT 'bridge',
            if(starts_with(other, '0x'), 'evm',
                coalesce(nullif(regexp_extract(other, '^[a-z]+'), ''), 'unknown')),
            token_denom, {UTC_DATE}, inward, token_amount
        FROM bridged
    )
    SELECT *,
        sum(inflow - outflow) OVER (PARTITION BY channel, remote, denom ORDER BY date)
            AS cumulative_net
    FROM (
        SELECT channel, remote, denom, date, sum(if(inward, token_amount, 0)) AS inflow,
            sum(if(inward, 0, token_amount)) AS outflow
        FROM flows WHERE token_amount > 0 AND denom IN {STABLECOINS} GROUP BY ALL
    )"""
