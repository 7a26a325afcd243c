"""DuckDB SQL equivalents of the event log analyses."""

from pegledger.plain_sql import UTC_TIME, UNQUOTED_VALUE

ADDRESS_MENTIONS = f"""
    SELECT *, {UNQUOTED_VALUE} AS address FROM message_events WHERE starts_with({UNQUOTED_VALUE}, 'home1')"""

DECODED_EVENTS = f"""
    SELECT tx_id, block_height, event_index, event_type, min({UTC_TIME}) AS block_timestamp,
        list(attribute_key ORDER BY attribute_index) AS attribute_keys,
        list(attribute_value ORDER BY attribute_index) AS attribute_values
    FROM (SELECT DISTINCT * FROM message_events) GROUP BY 1, 2, 3, 4"""

ADDRESS_TX_HISTORY = f"""
    SELECT *, row_number() OVER history AS seq, lag(tx_id) OVER history AS previous_tx_id
    FROM (
        SELECT address, tx_id, block_height,
            coalesce(string_agg(DISTINCT attribute_key, ',' ORDER BY attribute_key), '') AS roles
        FROM ({ADDRESS_MENTIONS}) GROUP BY ALL
    ) WINDOW history AS (PARTITION BY address ORDER BY block_height, tx_id)"""
