"""DuckDB SQL for the monthly inventory of the loaded tables."""

from pegledger.plain_sql import truncate_date, to_utc
from pegledger.sources.schemas import INDEXED_TABLES


def _inventory_query(table: str) -> str:
    block_col = "block_number" if table == "evm_transactions" else "block_height"
    return f"""
        SELECT '{table}' AS source, {truncate_date("month")} AS month, count(*) AS row_count,
            min({block_col}) AS min_block, max({block_col}) AS max_block,
            max({to_utc("ingested_at")}) AS last_ingested_at
        FROM {table} GROUP BY ALL"""


LOAD_SOURCES = " UNION ALL ".join(map(_inventory_query, INDEXED_TABLES))
