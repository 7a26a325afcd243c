"""DuckDB SQL implementation of the send graph's edge list."""

from pegledger.plain_sql import IS_SEND, settled, string

SEND_EDGES = f"""
    SELECT {string("message", "$.from_address")} AS src,
        {string("message", "$.to_address")} AS dst, count(*) AS weight
    FROM {settled("tx_messages")} WHERE {IS_SEND} AND src <> dst GROUP BY ALL"""
