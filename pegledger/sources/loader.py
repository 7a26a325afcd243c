"""Load the raw tables into monthly partitions so that later runs can prune old data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from pegledger.functions.dates import trunc_to_month
from pegledger.operators.joins import union_all
from pegledger.session import run_in_parallel
from pegledger.sources.reader import MONTH, Sources
from pegledger.sources.schemas import INDEXED_TABLES
from pegledger.storage.compaction import compact, file_counts
from pegledger.storage.scratch import new_scratch_location
from pegledger.storage.table import Table


def store_by_month(
    sources: Sources, target_dir: str, table_names: Sequence[str] = INDEXED_TABLES
) -> dict[str, Table]:
    """Copy tables to `target_dir`, partitioned by month, for use as a source location.

    All schemas are validated before anything is written. Reloading replaces the previous copy.
    """
    run_in_parallel(sources.spark, sources.validate, table_names)
    tables = {
        name: Table(sources.spark, f"{target_dir}/{name}", MONTH)
        for name in table_names
    }

    def write_table(name: str) -> None:
        # Rows are roughly in ingestion order, so each task spans few months and needs no shuffle.
        tables[name].replace(sources.read(name).withColumn(MONTH, trunc_to_month()))

    run_in_parallel(sources.spark, write_table, table_names)
    return tables


def monthly_inventory(tables: dict[str, Table]) -> DataFrame:
    """Return the row count, block range and latest ingestion time per table and month."""

    def select_inventory_columns(name: str, df: DataFrame) -> DataFrame:
        block_col = "block_height" if "block_height" in df.columns else "block_number"
        return df.select(
            lit(name).alias("source"),
            MONTH,
            col(block_col).alias("block"),
            "ingested_at",
        )

    return (
        union_all(
            select_inventory_columns(name, table.read())
            for name, table in tables.items()
        )
        .groupBy("source", MONTH)
        .agg(
            count("*").alias("row_count"),
            F.min("block").alias("min_block"),
            F.max("block").alias("max_block"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def compact_event_log(events: Table) -> DataFrame:
    """Compact an event log and return monthly file counts and reconciliation totals."""
    files_before_df = file_counts(events)
    compact(events)
    summary_df = (
        events.read()
        .groupBy(MONTH)
        .agg(
            count("*").alias("row_count"),
            count_distinct("tx_id").alias("tx_count"),
            count_if(isnull("attribute_value")).alias("null_values"),
        )
    )
    for name, counts_df in (
        ("files_before", files_before_df),
        ("files_after", file_counts(events)),
    ):
        files_df = counts_df.selectExpr(
            f"try_cast(partition AS date) AS {MONTH}", f"files AS {name}"
        )
        summary_df = summary_df.join(files_df, MONTH)
    return summary_df


def load_sources(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the eight indexer tables into monthly partitions and return their inventory."""
    target_dir = target_dir or new_scratch_location(spark, "sources")
    return monthly_inventory(store_by_month(Sources(spark, source_dir), target_dir))
