"""Deterministic shuffling into equal-sized shards, without sorting by a random key.

Rows are numbered once, then a keyed Feistel network permutes the row numbers. A row's shard and
slot depend only on its number, the row count and the seed, so a new seed needs no renumbering.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pegledger.llm.runtime import stage_with_metrics

FEISTEL_ROUNDS = 6
MAX_CYCLE_WALK_STEPS = 48

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_COUNTER_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Return each input `row` as a struct with its 0-based `number` in `order`, and the row count.

    Each range partition is numbered by its own task, and only per-partition counts are gathered and
    broadcast. Range boundaries are sampled, so the rows are materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged, metrics = stage_with_metrics(
        partitioned.select(
            struct("*").alias("row"),
            spark_partition_id().alias("range"),
            (monotonically_increasing_id() % (1 << _COUNTER_BITS)).alias("place"),
        ),
        rows=F.count("*"),
    )
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        staged.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    numbered = staged.join(broadcast(offsets), "range")
    return numbered.selectExpr("row", "before + place AS number"), metrics["rows"]


def permute(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a seeded permutation of the integers 0 to `count` - 1.

    The Feistel domain size is the smallest perfect square >= `count` (Black and Rogaway, 2002).
    Out-of-range values are permuted again until they are in range (cycle walking), which takes at
    most one step per unused domain value. A walk longer than `MAX_CYCLE_WALK_STEPS` has a
    probability below 1e-50, and fails the job rather than misplacing a row.
    """
    radix = isqrt(max(count, 1) - 1) + 1

    def apply_round(value: Column, round_key: Column) -> Column:
        low = value % radix
        high = call_function("div", value, lit(radix))
        return (
            low * radix
            + (high + pmod(xxhash64(lit(seed), round_key, low), lit(radix))) % radix
        )

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_round)

    return aggregate(
        array_repeat(lit(0), min(radix * radix - count, MAX_CYCLE_WALK_STEPS)),
        apply_feistel(index.cast("long")),
        lambda value, _: when(value < count, value).otherwise(apply_feistel(value)),
        lambda value: when(value < count, value).otherwise(
            raise_error("Unfinished walk")
        ),
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order: Sequence[str | Column] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous 0-based `slot`. Shard sizes differ by at most one.

    Every row gets a unique position regardless of its values: nulls sort first in `order`, and tied
    rows get the same set of positions on every run. Existing `shard` or `slot` columns are
    overwritten. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, row_count = add_row_numbers(df, order)
    permuted = numbered.select(
        "row", permute(col("number"), row_count, seed).alias("position")
    )
    row = (
        col("row")
        .withField("shard", (col("position") % num_shards).cast("int"))
        .withField("slot", expr(f"position DIV {num_shards:d}"))
    )
    return permuted.select(row.alias("row")).select(inline(array("row")))


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write the output of `assign_shards` to a new location, partitioned by shard in slot order.

    A large shard is written by multiple tasks, and its file names sort in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(location)
