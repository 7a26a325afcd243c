"""Data quality checks on the raw tables: nulls, duplicate keys, gaps and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
)

from pegledger.functions.dates import to_utc_date
from pegledger.operators.checks import count_nulls, find_duplicate_keys, repeated_values
from pegledger.operators.joins import union_all
from pegledger.operators.ordered import scan
from pegledger.operators.outcomes import SUCCESS_CONDITION
from pegledger.sources import Sources
from pegledger.sources.schemas import ATTRIBUTE_KEY, HOME_CHAIN_TABLES, INDEXED_TABLES


def source_not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in each column of the home chain's tables, since reports silently drop them."""
    sources = Sources(spark, source_dir)
    return union_all(
        count_nulls(sources.read(name)).select(lit(name).alias("source"), "*")
        for name in HOME_CHAIN_TABLES
    ).withColumn("passed", col("null_rows") == 0)


def tx_id_unique_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate transaction IDs. Successful duplicates inflate volume through join fan-out."""
    return repeated_values(
        Sources(spark, source_dir).transactions(),
        "tx_id",
        count_distinct("block_height").alias("n_heights"),
        count_if(expr(SUCCESS_CONDITION)).alias("n_successful"),
    )


def event_key_unique_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate event attributes, which inflate supply and volume."""
    return find_duplicate_keys(
        Sources(spark, source_dir).read("message_events"), ATTRIBUTE_KEY
    )


def missing_block_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find EVM block ranges with no loaded transactions, as candidates for a backfill."""
    blocks = (
        Sources(spark, source_dir)
        .read("evm_transactions")
        .groupBy("block_number")
        .agg(F.max("block_date").alias("block_date"))
    )
    lag_columns = {
        "number_before": col("block_number"),
        "last_date_before": col("block_date"),
    }
    return (
        scan(blocks, [], ["block_number"], previous=lag_columns)
        .filter("number_before + 1 < block_number")
        .selectExpr(
            "number_before + 1 AS gap_start",
            "block_number - 1 AS gap_end",
            "block_number - number_before - 1 AS missing_blocks",
            "last_date_before",
        )
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows by table and ingestion delay in calendar days, with the share a lookback covers."""
    sources = Sources(spark, source_dir)
    days_late = greatest(datediff(to_utc_date("ingested_at"), to_utc_date()), lit(0))
    window = Window.partitionBy("source")
    row_total = F.sum("row_count")
    return (
        union_all(
            sources.read(name).select(
                lit(name).alias("source"), days_late.alias("days_late")
            )
            for name in INDEXED_TABLES
        )
        .groupBy("source", "days_late")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "covered_share",
            row_total.over(window.orderBy("days_late")) / row_total.over(window),
        )
    )
