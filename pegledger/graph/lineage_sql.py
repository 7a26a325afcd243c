"""DuckDB SQL implementation of funding lineage."""

from pegledger.analytics.transfers_sql import TOKEN_TRANSFERS

FUNDING_LINEAGE = f"""
    WITH RECURSIVE fundings AS MATERIALIZED (
        SELECT receiver AS address, sender AS funder, block_timestamp AS funded_at
        FROM ({TOKEN_TRANSFERS})
        WHERE starts_with(receiver, 'home') AND sender <> '' AND sender <> receiver
        QUALIFY 1 = row_number() OVER (
            PARTITION BY receiver
            ORDER BY block_timestamp, block_height, tx_id, message_index, coin_index, channel)
    ), lines AS (
        SELECT *, funder AS root, 1 AS depth FROM fundings AS own
        WHERE NOT EXISTS (FROM fundings WHERE address = own.funder AND funded_at < own.funded_at)
        UNION ALL
        SELECT own.*, root, depth + 1
        FROM fundings AS own
        JOIN lines ON lines.address = own.funder AND lines.funded_at < own.funded_at
    )
    SELECT *, count(*) OVER (PARTITION BY root) AS family_size FROM lines"""
