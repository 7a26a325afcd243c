"""Tests for shard assignment using a Feistel permutation."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pegledger.llm.queries import document_shards
from pegledger.llm.sharding import assign_shards, permute, write_shards
from tests.compare import assert_same_rows, plan_of, rows, rows_in_order
from tests.llm.corpus import documents, edge_case_rows, table_rows


def assert_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) == set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


@pytest.mark.parametrize("count", [1, 2, 5, 17, 626, 10_001])
def test_permute_is_bijective(spark, count):
    permuted = rows(spark.range(count).select(permute(col("id"), count, seed=3)))
    assert permuted == [(number,) for number in range(count)]


def test_different_seeds_produce_uncorrelated_permutations(spark):
    permutation_cols = {
        f"seed_{seed}": permute(col("id"), 5000, seed) for seed in (0, 1)
    }
    permuted = spark.range(5000).withColumns(permutation_cols)
    correlations = np.corrcoef(np.array(rows_in_order(permuted)).T) - np.eye(3)
    assert abs(correlations).max() < 0.05


def test_permute_does_not_overflow_on_large_range(spark):
    count = 10**15 + 7
    permuted = rows(
        spark.range(count - 500, count).select(permute(col("id"), count, 0))
    )
    assert len(set(permuted)) == 500 and all(
        0 <= value < count for (value,) in permuted
    )


def test_sample_sharding_is_independent_of_partitioning(
    spark, spread_spark, sample_dir
):
    result = document_shards(spread_spark, sample_dir)
    assert "Python" not in plan_of(result) and "Arrow" not in plan_of(result)
    assert rows(result) == rows(document_shards(spark, sample_dir))
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 40)
    texts = table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(i, len(text.encode()) + 16, crc32(text.encode())) for i, text in texts]
    assert_same_rows(rows(result, "doc_id", "size", "text_crc32"), expected)


def test_assigns_shard_and_slot_to_edge_case_rows(spread_spark):
    docs = documents(spread_spark, edge_case_rows())
    result = assign_shards(docs, 3)
    assert result.columns == docs.columns
    assert_same_rows(rows(result, "doc_id", "text", "source"), edge_case_rows())
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 3)


def test_empty_input_returns_no_shards(spark):
    assert rows(assign_shards(documents(spark, []), 3)) == []


def test_shard_files_are_in_slot_order(spread_spark, tmp_path):
    write_shards(
        assign_shards(spread_spark.range(300), 2, ["id"]), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(150))
