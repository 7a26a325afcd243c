"""Test raw table resolution, schema validation and loading."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, month

from pegledger.functions.dates import utc
from pegledger.plans import builds, builds_sql
from pegledger.plans.replays import REPORTING_TIME
from pegledger.sources import Sources
from pegledger.sources.loader import compact_event_log, store_by_month
from pegledger.sources.reader import SchemaMismatchError
from pegledger.sources.schemas import INDEXED_TABLES
from pegledger.storage.table import Table
from tests.compare import assert_matches_sql, plan_of, rows
from tests.ledger import ANN


@pytest.fixture(scope="module")
def loaded_dir(spark, awkward_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("loaded"))
    for _ in range(2):
        store_by_month(Sources(spark, awkward_dir), target_dir)
    return target_dir


@pytest.mark.parametrize("name", INDEXED_TABLES)
def test_load_is_idempotent_and_preserves_rows(spark, awkward_dir, loaded_dir, name):
    loaded_df, source_df = (
        Sources(spark, directory).read(name) for directory in (loaded_dir, awkward_dir)
    )
    assert rows(loaded_df) == rows(source_df)


@pytest.mark.parametrize("model", ["usdc_daily_vol", "block_tx_counts_view"])
def test_models_build_from_loaded_tables(spark, awkward_dir, loaded_dir, model):
    result_df = builds.build_model(model, spark, loaded_dir, run_time=REPORTING_TIME)
    assert_matches_sql(result_df, builds_sql.FIRST_BUILD[model][2], awkward_dir)


def test_time_filters_prune_month_partitions(spark, loaded_dir):
    plan = plan_of(Sources(spark, loaded_dir).read("swaps", since=date(2025, 3, 5)))
    (partition_filters,) = (
        line for line in plan.splitlines() if "PartitionFilters" in line
    )
    assert ">= 2025-03-01" in partition_filters


def test_schema_mismatch_fails_before_any_write(spark, awkward_dir, tmp_path):
    swaps_df = Sources(spark, awkward_dir).read("swaps")
    invalid_df = swaps_df.drop("sender").withColumn(
        "block_height", col("block_height").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "swaps"))
    sources = Sources(spark, awkward_dir, {"swaps": str(tmp_path / "swaps")})
    with pytest.raises(
        SchemaMismatchError, match="block_height is string.*sender is missing"
    ):
        store_by_month(sources, str(tmp_path / "copy"))
    assert not Path(tmp_path / "copy").exists()


def test_reads_source_table_from_catalog(spark, awkward_dir, empty_dir):
    swaps_df = Sources(spark, awkward_dir).read("swaps")
    swaps_df.withColumn("month", month("block_timestamp")).createOrReplaceTempView(
        "indexed_swaps"
    )
    sources = Sources(spark, empty_dir, {"swaps": "catalog:indexed_swaps"})
    assert (
        rows(sources.read("swaps"))
        == rows(spark.sql(sources.sql("swaps")))
        == rows(swaps_df)
    )
    assert sources.read("swaps", since=date(2020, 1, 1)).count() == swaps_df.count()


def test_unknown_table_raises_key_error(spark, empty_dir):
    with pytest.raises(KeyError, match="Unknown source table"):
        Sources(spark, empty_dir).read("swops")


def test_ingestion_cutoff_splits_rows_without_gap_or_overlap(spark, ledger):
    for tx_id, ingested_at in (("seen", "08:00"), ("unseen", "08:00:00.000001")):
        ledger.tx("2025-03-01", tx_id=tx_id, ingested=f"2025-03-02 {ingested_at}")
    sources = Sources(spark, ledger.write())
    run_time = utc("2025-03-02 08:00")
    assert rows(sources.as_of(run_time).transactions(), "tx_id") == [("seen",)]
    assert rows(sources.arrived_after(run_time).transactions(), "tx_id") == [
        ("unseen",)
    ]
    pinned_sources = sources.pinned(["chain_transactions"])
    assert pinned_sources.ingested_through == utc("2025-03-02 08:00:00.000001")


def test_event_log_compaction_reports_file_counts_and_totals(spark, ledger, tmp_path):
    ledger.tx("2025-03-01").event("message", sender=ANN, action=None, memo="")
    events_df = Sources(spark, ledger.write()).read("message_events")
    table = Table(spark, str(tmp_path / "events"), "month")
    repartitioned_df = events_df.repartitionById(3, "attribute_index")
    table.replace(repartitioned_df.withColumn("month", lit(date(2025, 3, 1))))
    assert rows(compact_event_log(table)) == [(date(2025, 3, 1), 3, 1, 1, 3, 1)]
