"""Transaction counts per block on the EVM chain."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from pegledger.functions.dates import lookback_start
from pegledger.sources import Sources

BLOCK_KEY = ("block_number", "block_date")

_MICROS_PER_DAY = 86_400 * 10**6


def in_lookback(run_time: datetime, lookback_days: int) -> Column:
    """Check whether `block_date` (UTC midnight) is at most `lookback_days` before `run_time`."""
    return col("block_date") >= lookback_start(run_time, lookback_days)


def count_transactions_per_block(transactions: DataFrame) -> DataFrame:
    """Count rows per block number and date, including duplicates."""
    return transactions.groupBy(*BLOCK_KEY).agg(count("*").alias("total_tx_per_block"))


def recent_block_counts(
    sources: Sources, run_time: datetime, lookback_days: int
) -> DataFrame:
    """Count transactions per block within the lookback window."""
    return count_transactions_per_block(
        sources.read("evm_transactions").filter(in_lookback(run_time, lookback_days))
    )


def recent_block_counts_query(
    sources: Sources, run_time_sql: str, lookback_days: int
) -> str:
    """Return the SQL equivalent of `recent_block_counts` for use in a view definition.

    `run_time_sql` is a SQL expression. The start date is computed in UTC regardless of the session
    time zone, and the filter is still pushed down to the scan.
    """
    ceil_epoch_day = (
        f"(unix_micros({run_time_sql}) + {_MICROS_PER_DAY - 1}) DIV {_MICROS_PER_DAY}"
    )
    return f"""
        SELECT block_number, block_date, count(*) AS total_tx_per_block
        FROM ({sources.sql("evm_transactions")})
        WHERE block_date >= date_from_unix_date(int({ceil_epoch_day}) - {lookback_days:d})
        GROUP BY ALL"""
