"""Tests for tables, write strategies, journals and compaction."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, input_file_name, lit

from pegledger.storage.compaction import compact, file_counts
from pegledger.storage.journal import Journal, append_unseen
from pegledger.storage.scratch import (
    discard,
    materialize,
    get_scratch_dir,
    temporary_steps,
)
from pegledger.storage.table import Table, partition_of
from pegledger.storage.totals import add_changes
from pegledger.storage.views import table_query
from pegledger.storage.writers import (
    DuplicateKeyError,
    accumulate,
    append_new,
    delete_insert,
    merge,
)
from tests.compare import create_df, rows
from tests.faults import Stopped, stop_at_publish

OLD, NEW = date(2025, 6, 1), date(2025, 6, 2)
KEYS = ["block", "day"]
STORED = [(1, NEW, 10), (2, NEW, 20), (9, OLD, 90)]
BATCH = [(2, NEW, 25), (3, NEW, 30)]


def counts(spark, data):
    return create_df(spark, data, "block bigint, day date, total bigint")


def get_partition_folders(table, day):
    return [
        folder for folder in table.current().folders if partition_of(folder) == str(day)
    ]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "counts"), "day")
    table.replace(counts(spark, STORED).coalesce(1))
    return table


@pytest.mark.parametrize(
    ("strategy", "block_two"), [(merge, 25), (delete_insert, 25), (append_new, 20)]
)
def test_strategies_are_idempotent_and_preserve_other_partitions(
    spark, table, strategy, block_two
):
    old_folders = get_partition_folders(table, OLD)
    with stop_at_publish(table), pytest.raises(Stopped):
        strategy(table, counts(spark, BATCH), KEYS)
    assert rows(table.read()) == STORED
    for _ in range(2):
        strategy(table, counts(spark, BATCH), KEYS)
        assert dict(rows(table.read(), "block", "total")) == {
            1: 10,
            2: block_two,
            3: 30,
            9: 90,
        }
    assert get_partition_folders(table, OLD) == old_folders


@pytest.mark.parametrize("strategy", [merge, delete_insert, append_new])
def test_out_of_scope_rows_are_not_matched(spark, table, strategy):
    strategy(table, counts(spark, [(9, OLD, 99)]), KEYS, col("day") >= NEW)
    assert rows(table.read()) == [*STORED, (9, OLD, 99)]


def test_only_merge_rejects_duplicate_keys(spark, table):
    duplicates_df = counts(spark, [(2, NEW, 1), (2, NEW, 2)])
    with pytest.raises(DuplicateKeyError):
        merge(table, duplicates_df, KEYS)
    assert rows(table.read()) == STORED
    delete_insert(table, duplicates_df, KEYS)
    assert rows(table.read().filter("block = 2"), "total") == [(1,), (2,)]


def test_accumulate_sums_or_keeps_max(spark, table):
    accumulate(table, counts(spark, BATCH), KEYS, properties={"batch": 7})
    accumulate(table, counts(spark, [(1, NEW, 4)]), KEYS, greatest=["total"])
    assert dict(rows(table.read(), "block", "total")) == {1: 10, 2: 45, 3: 30, 9: 90}
    assert table.properties() == {"batch": 7}


def test_strategies_reject_missing_partition_key_or_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="must be one of the keys"):
        merge(table, counts(spark, BATCH), ["block"])
    with pytest.raises(ValueError, match="refresh it in full"):
        append_new(table, counts(spark, BATCH).drop("total"), KEYS)


@pytest.mark.parametrize("replacement", [BATCH, [(1, None, 1)], []])
def test_replace_overwrites_entire_table(spark, table, replacement):
    snapshot_df = table.read()
    table.replace(counts(spark, replacement))
    reopened = Table(spark, table.location)
    assert (
        rows(reopened.read()) == rows(spark.sql(table_query(reopened))) == replacement
    )
    assert reopened.read().dtypes == counts(spark, []).dtypes
    assert rows(snapshot_df) == STORED


def test_failed_write_preserves_existing_data(table):
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("total", expr("total div (block - 9)")))
    assert rows(table.read()) == STORED


def test_publish_rejects_stale_base_version(spark, table):
    base = table.current()
    table.replace(counts(spark, BATCH))
    with pytest.raises(FileExistsError):
        table.publish(base, [], base.schema, {})
    assert rows(table.read()) == BATCH


def test_unused_folders_respect_retention_period(spark, table):
    (replaced_folder,) = get_partition_folders(table, NEW)
    merge(table, counts(spark, BATCH), KEYS)
    assert table.unused_folders() == []
    assert table.unused_folders(timedelta(0)) == [
        f"{table.location}/_writes/{replaced_folder}"
    ]
    assert Path(table.path(replaced_folder)).exists()


def test_published_returns_latest_version(table):
    for version in range(2, 20):
        base = table.published()
        table.publish(base, base.folders, base.schema, {})
        assert table.published().number == version


def test_orphaned_folder_is_unused_after_next_successful_write(spark, table):
    (orphaned_folder,) = table.stage(counts(spark, BATCH))
    assert table.unused_folders(timedelta(0)) == []
    append_new(table, counts(spark, BATCH), KEYS)
    assert table.unused_folders(timedelta(0)) == [table.path(orphaned_folder)]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    fragmented_df = spark.range(0, 248, numPartitions=6).select(
        lit(5).cast("long").alias("block"), lit(NEW).alias("day"), expr("0L AS total")
    )
    base = table.current()
    table.publish(
        base, base.folders + table.stage(fragmented_df), base.schema, {"kept": 1}
    )
    rows_before = rows(table.read())
    old_folders = get_partition_folders(table, OLD)
    with stop_at_publish(table), pytest.raises(Stopped):
        compact(table, rows_per_file=100)
    assert rows(file_counts(table)) == [(str(OLD), 1, 1), (str(NEW), 7, 250)]

    assert compact(table, rows_per_file=100) == [str(NEW)]
    row_counts_df = (
        table.read().select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows(row_counts_df, "count") == [(1,), (50,), (100,), (100,)]
    assert (rows(table.read()), get_partition_folders(table, OLD)) == (
        rows_before,
        old_folders,
    )
    assert table.properties() == {"kept": 1}
    assert compact(table, rows_per_file=100) == []


def test_compaction_preserves_row_order_in_unpartitioned_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(0, 40, numPartitions=4))
    compact(table)
    assert len(table.read().inputFiles()) == 1
    assert [row.id for row in table.read().collect()] == list(range(40))


def test_compaction_skips_full_files_in_fragmented_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(0, 200, numPartitions=2))
    (full_files_folder,) = table.published().folders
    for start in (200, 210, 220):
        append_new(table, spark.range(start, start + 10), ["id"])
    compact(table, rows_per_file=100)
    assert full_files_folder in table.published().folders
    assert rows(file_counts(table)) == [("", 3, 230)]


def test_journal_returns_each_row_in_exactly_one_completed_step(spark, table):
    def run_step(*blocks, complete=True):
        journal = Journal(table, "seen", KEYS, "day", "block")
        unseen_df = journal.record(counts(spark, [(block, NEW, 1) for block in blocks]))
        if complete:
            table.replace(table.read(), journal.completed)
        return [block for (block,) in rows(unseen_df, "block")]

    assert run_step(1, 2) == [1, 2]
    assert run_step(2, 3, complete=False) == [3]
    assert run_step(2, 3, 4) == [3, 4]
    assert run_step(2, 3, 4) == []
    table.replace(table.read())
    assert run_step(1) == [1]


def test_append_unseen_triggers_auto_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("pegledger.storage.journal._VERSIONS_PER_COMPACTION", 3)
    partition_stats = []
    for block in (3, 4, 5):
        append_unseen(
            table, counts(spark, [(2, NEW, 20), *[(block, NEW, 1)] * 2]), KEYS, "block"
        )
        partition_stats.append(rows(file_counts(table))[-1][1:])
    assert partition_stats == [(2, 3), (1, 4), (2, 5)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_deletes_only_intermediate_results(spark, table):
    def files_exist(df) -> bool:
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    retained_df = materialize(spark.range(3))
    discarded_df = materialize(spark.range(3))
    table_df = table.read()
    with temporary_steps():
        temp_df = materialize(retained_df)
    discard(discarded_df, table_df)
    assert files_exist(retained_df) and files_exist(table_df)
    assert not files_exist(discarded_df) and not files_exist(temp_df)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "twice"))
    for _ in range(2):
        table.replace(spark.range(1))
    for reader in (spark.read, spark.read.schema("id long")):
        with pytest.raises(Exception, match="read-this-table-through-its-versions"):
            reader.parquet(table.location).collect()


def test_small_changes_do_not_rewrite_large_totals_table(warehouse):
    spark = warehouse.spark
    table = warehouse.table("totals")
    add_changes(
        table, spark.range(1000).selectExpr("id", "1L AS n", "0 AS at"), ["id"], ["at"]
    )
    (base_folder,) = table.current().folders
    for batch in range(1, 6):
        changes_df = spark.range(batch * 3).selectExpr(
            "id", "1L AS n", f"{batch} AS at"
        )
        add_changes(table, changes_df, ["id"], ["at"])
        assert table.current().folders[:-1] == [base_folder]
    expected = [(key, max(6 - key // 3, 1), 5 * (key < 15)) for key in range(1000)]
    assert rows(warehouse.read("totals")) == expected
    compact(table)
    add_changes(table, changes_df.limit(0), ["id"], ["at"])
    assert rows(warehouse.read("totals")) == expected
