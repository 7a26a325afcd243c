"""DuckDB SQL implementations of the quarantine checks."""

from pegledger.plain_sql import (
    CCTP_INBOUND,
    IS_SEND,
    IS_SETTLED,
    IS_VAULT,
    MESSAGE_KEY,
    UNQUOTED_VALUE,
    USDC_BURN,
    USDC_MINT,
    USDN_BURN,
    USDN_MINT,
    USDN_YIELD,
    elements,
    json_type,
    scalar,
    string,
    units,
)

EVENT_AMOUNT_QUARANTINE = f"""
    WITH checked AS (
        SELECT 'message_events' AS source, *, {USDC_MINT} OR {USDC_BURN} AS is_json
        FROM message_events WHERE is_json OR {CCTP_INBOUND} OR {USDN_BURN}
        UNION BY NAME
        SELECT 'block_events' AS source, '' AS tx_id, *, false AS is_json
        FROM block_events WHERE {USDN_MINT} OR {USDN_YIELD}
    )
    SELECT source, tx_id, block_height, event_index, attribute_index, event_type, attribute_value,
        CASE
            WHEN attribute_value IS NULL THEN 'null_value'
            WHEN NOT is_json THEN if({units(UNQUOTED_VALUE)} IS NULL, 'not_digits', NULL)
            WHEN {json_type("attribute_value", "$")} IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce({json_type("attribute_value", "$.amount")}, 'NULL') = 'NULL'
                THEN 'no_amount'
            WHEN {units(scalar("attribute_value", "$.amount"))} IS NULL THEN 'not_digits'
        END AS reason
    FROM checked WHERE reason IS NOT NULL"""

MESSAGE_QUARANTINE = f"""
    SELECT DISTINCT {MESSAGE_KEY}, message_type,
        CASE
            WHEN message IS NULL THEN 'null_message'
            WHEN {json_type("message", "$")} IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN {IS_VAULT} AND {string("message", "$.signer")} IS NULL THEN 'no_party'
            WHEN {IS_VAULT}
                THEN if({units(scalar("message", "$.amount"))} IS NULL, 'bad_amount', NULL)
            WHEN {string("message", "$.from_address")} IS NULL
                OR {string("message", "$.to_address")} IS NULL THEN 'no_party'
            WHEN coalesce(len({elements("message", "$.amount")}), 0) = 0 THEN 'no_coins'
            WHEN list_bool_or([
                {string("coin", "$.denom")} IS NULL OR {units(scalar("coin", "$.amount"))} IS NULL
                FOR coin IN {elements("message", "$.amount")}
            ]) THEN 'bad_coin'
        END AS reason,
        {IS_SETTLED} AS settled
    FROM tx_messages WHERE ({IS_SEND} OR {IS_VAULT}) AND reason IS NOT NULL"""
