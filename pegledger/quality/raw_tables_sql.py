"""DuckDB SQL implementations of the raw table checks."""

from pegledger.plain_sql import UTC_DATE, to_utc
from pegledger.sources.schemas import HOME_CHAIN_TABLES, INDEXED_TABLES, SCHEMAS

SOURCE_NOT_NULL_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_rows, null_rows = 0 AS passed FROM {table}"""
    for table in HOME_CHAIN_TABLES
    for column in SCHEMAS[table].names
)

TX_ID_UNIQUE_CHECK = """
    SELECT tx_id, count(*) AS n_rows, count(DISTINCT block_height) AS n_heights,
        count(*) FILTER (tx_code = 0) AS n_successful
    FROM chain_transactions GROUP BY tx_id HAVING n_rows > 1"""

EVENT_KEY_UNIQUE_CHECK = """
    SELECT tx_id, block_height, event_index, attribute_index, count(*) AS n_rows
    FROM message_events GROUP BY ALL HAVING n_rows > 1"""

MISSING_BLOCK_RANGES = """
    SELECT block_number + 1 AS gap_start,
        lead(block_number) OVER (ORDER BY block_number) - 1 AS gap_end,
        gap_end - gap_start + 1 AS missing_blocks, last_date_before
    FROM (SELECT block_number, max(block_date) AS last_date_before FROM evm_transactions GROUP BY 1)
    QUALIFY missing_blocks > 0"""

_INGESTION_DELAYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source,
        greatest({to_utc("ingested_at")}::DATE - {UTC_DATE}, 0)::INTEGER AS days_late FROM {table}"""
    for table in INDEXED_TABLES
)

LATE_ARRIVAL_PROFILE = f"""
    SELECT source, days_late, count(*) AS row_count, covered_share
    FROM (
        SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY days_late) AS covered_share
        FROM ({_INGESTION_DELAYS})
    ) GROUP BY ALL"""
