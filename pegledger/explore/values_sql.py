"""DuckDB SQL equivalents of the value extraction queries."""

from pegledger.analytics.transfers_sql import COIN_ROWS, HOME_DENOM
from pegledger.plain_sql import (
    CCTP_INBOUND,
    UTC_DATE,
    IS_SEND,
    MESSAGE_KEY,
    UNQUOTED_VALUE,
    USDN_MINT,
    USDN_RECIPIENT,
    elements,
    json_type,
    scalar,
    tokens,
    to_utc,
)
from pegledger.plans.builds_sql import REPORTING_TIME, USDN_CIRCULATING_SUPPLY

CCTP_ROUTES = f"""
    SELECT {MESSAGE_KEY}, {UTC_DATE} AS date, src_domain || '>' || dst_domain AS route,
        {HOME_DENOM} AS denom, {tokens("token_amount")} AS tokens
    FROM cctp_transactions"""

PORTAL_RECIPIENTS = f"""
    SELECT block_height, event_index, {UNQUOTED_VALUE} AS recipient
    FROM block_events WHERE {USDN_RECIPIENT}"""

TRANSACTION_DAYS = f"""
    SELECT tx_id, {UTC_DATE} AS date, {to_utc("ingested_at")}::DATE AS ingested_on
    FROM chain_transactions"""

SWAP_MIDNIGHTS = f"SELECT {MESSAGE_KEY}, {UTC_DATE}::TIMESTAMP AS date FROM swaps"

LOOKBACK_COVERAGE = f"""
    SELECT DISTINCT block_date, TIMESTAMP '{REPORTING_TIME}' AS run_time,
        block_date >= run_time - INTERVAL 1 DAY AS in_daily_run,
        block_date >= run_time - INTERVAL 7 DAYS AS in_full_refresh
    FROM evm_transactions"""

USDN_MINT_AMOUNTS = f"""
    SELECT block_height, event_index, {tokens(UNQUOTED_VALUE)} AS tokens
    FROM block_events WHERE {USDN_MINT} AND {UTC_DATE} >= '2025-03-01'"""

CCTP_EVENT_AMOUNTS = f"""
    SELECT tx_id, attribute_value, TRY_CAST({UNQUOTED_VALUE} AS DOUBLE) / 1e6 AS tokens
    FROM message_events WHERE {CCTP_INBOUND}"""

USDN_NET_FLOWS = (
    f"SELECT * EXCLUDE (total_circulating) FROM ({USDN_CIRCULATING_SUPPLY})"
)

SWAP_OUTPUTS = f"""
    SELECT {MESSAGE_KEY}, token_denom_out, coalesce(token_amount_out, 0) AS amount_out FROM swaps"""

USDC_SWAP_LEGS = f"""
    SELECT {MESSAGE_KEY},
        if(token_denom_in = 'uusdc', token_amount_in, token_amount_out) AS usdc_amount
    FROM swaps WHERE 'uusdc' IN (token_denom_in, token_denom_out)"""

MESSAGE_SIGNERS = f"""
    SELECT {MESSAGE_KEY}, message_type, {scalar("message", "$.signer")} AS signer,
        {scalar("message", "$.amount")} AS amount
    FROM tx_messages"""

FIRST_COIN_DENOMS = f"""
    SELECT {MESSAGE_KEY}, {scalar("message", "$.amount[0].denom")} AS denom
    FROM tx_messages WHERE {IS_SEND}"""

COINS_PER_SEND = f"""
    SELECT {MESSAGE_KEY},
        if(shape = 'ARRAY', len({elements("message", "$.amount")}), NULL)::INTEGER AS coins,
        coalesce(shape NOT IN ('ARRAY', 'NULL'), false) AS misshapen
    FROM (SELECT *, {json_type("message", "$.amount")} AS shape FROM tx_messages WHERE {IS_SEND})"""

COINS_AS_DELIVERED = COIN_ROWS
