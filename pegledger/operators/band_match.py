"""A band join that finds the next row with a similar amount without comparing all pairs.

A plain range join on an address compares each of its left rows with each of its right rows. Here
both sides are first bucketed by time and amount. In a sparse bucket, a left row is compared with a
bounded number of right rows. Hot buckets are matched exactly using ranking and as-of joins, in
O(n log n) rows.
"""

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    log2,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from pegledger.operators.joins import union_all
from pegledger.operators.ordered import asof_join, scan
from pegledger.storage.scratch import materialize, materialize_with

_BANDS_PER_DOUBLING = 32


def join_first_in_band(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
    skew_threshold: int = 128,
) -> DataFrame:
    """Join each left row to the earliest right row with the same keys in its time and amount range.

    A right row matches if its `amount` is between the left row's `low` and `high`, and its time is
    from zero to `tolerance` later. Time ties are broken by the other right columns, in column
    order. The match is returned in the struct `output_col`, which is null if there is none. Left
    rows must be distinct and have positive bounds.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    time_slot = expr(f"unix_micros({time_col}) div {max(tolerance_us, 1)}")
    bucket_keys = [*keys, "_slot", "_band"]
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]

    left_bucketed = (
        left.select(*keys, time_col, struct("*").alias("_ask"))
        .withColumn("_slot", explode(array(time_slot, time_slot + 1)))
        .withColumn(
            "_band", explode_outer(sequence(_band("_ask.low"), _band("_ask.high")))
        )
        .drop(time_col)
    )
    right_bucketed = materialize(
        right.filter("amount > 0")
        .dropna(subset=[*keys, time_col])
        .withColumns(
            {
                "_slot": time_slot,
                "_band": _band("amount"),
                "_match": struct(time_col, *value_cols),
            }
        )
        .select(*bucket_keys, "_match")
    )
    hot_buckets, metrics = materialize_with(
        right_bucketed.groupBy(*bucket_keys)
        .count()
        .filter(col("count") > skew_threshold),
        cells=count("*"),
    )

    if metrics["cells"]:
        left_bucketed = materialize(left_bucketed)
        sparse_right = right_bucketed.join(hot_buckets, bucket_keys, "left_anti")
        sparse_matches = _direct_matches(
            left_bucketed, sparse_right, bucket_keys, time_col
        )
        hot_dfs = [
            df.join(hot_buckets, bucket_keys, "left_semi")
            for df in (left_bucketed, right_bucketed)
        ]
        matches = union_all(
            [sparse_matches, _ranked_matches(*hot_dfs, bucket_keys, time_col)]
        )
    else:
        matches = _direct_matches(left_bucketed, right_bucketed, bucket_keys, time_col)

    within_tolerance = (
        unix_micros(f"_match.{time_col}") - unix_micros(f"_ask.{time_col}")
        <= tolerance_us
    )
    first_match = F.min(when(within_tolerance, col("_match")))
    return (
        matches.groupBy("_ask")
        .agg(first_match.alias(output_col))
        .select("_ask.*", output_col)
    )


def _band(amount_col: str) -> Column:
    return floor(log2(amount_col) * _BANDS_PER_DOUBLING)


def _direct_matches(
    left: DataFrame, right: DataFrame, bucket_keys: list[str], time_col: str
) -> DataFrame:
    """Pair each left row with every matching right row in its bucket, or null if there is none."""
    conditions = [
        *(col(f"ask.{name}") == col(f"offer.{name}") for name in bucket_keys),
        col(f"_match.{time_col}") >= col(f"_ask.{time_col}"),
        col("_match.amount").between(col("_ask.low"), col("_ask.high")),
    ]
    pairs = left.alias("ask").join(
        right.alias("offer"), reduce(operator.and_, conditions), "left"
    )
    return pairs.select("_ask", "_match")


def _ranked_matches(
    left: DataFrame, right: DataFrame, bucket_keys: list[str], time_col: str
) -> DataFrame:
    """Return a small set of candidate matches per left row that includes the earliest match.

    Once a bucket's right rows are ranked by amount, each left row's band is a contiguous range of
    ranks. Any range decomposes into a few aligned blocks of 1, 2, 4, ... ranks, as in a segment
    tree. Every right row in those blocks is within the band, so only time remains to be matched.
    """
    events = union_all(
        [
            left.selectExpr(
                "*", "stack(2, _ask.low, -1, _ask.high, 1) AS (_at, _side)"
            ),
            right.withColumns({"_at": col("_match.amount"), "_side": lit(0)}),
        ]
    ).withColumn("_spread", F.hash("_ask", "_match"))
    running_count = {"_rank": (col("_side") == 0).cast("int")}
    ranked = materialize(
        scan(events, bucket_keys, ["_at", "_side", "_spread"], running=running_count)
    )

    right_blocks = (
        ranked.filter("_side = 0")
        .withColumn("_level", _explode_levels("_rank"))
        .withColumn("_block", expr("shiftright(_rank, _level)"))
        .select(*bucket_keys, "_level", "_block", f"_match.{time_col}", "_match")
    )
    # At each level, select the blocks at either end of the range whose parent extends outside it.
    left_blocks = (
        ranked.filter("_side != 0")
        .groupBy(*bucket_keys, "_ask")
        .agg(
            min_by("_rank", "_side").alias("_below"),
            max_by("_rank", "_side").alias("_last"),
        )
        .filter("_below < _last")
        .withColumn("_level", _explode_levels("_last - _below"))
        .withColumn("_first", expr("shiftright(_below, _level) + 1"))
        .withColumn("_stop", expr("shiftright(_last + 1, _level)"))
        .withColumn("_block", explode(array(_if_odd("_first"), _if_odd("_stop") - 1)))
        .filter("_first < _stop AND _block IS NOT NULL")
        .select(*bucket_keys, "_level", "_block", f"_ask.{time_col}", "_ask")
    )
    matched = asof_join(
        left_blocks,
        right_blocks,
        [*bucket_keys, "_level", "_block"],
        time_col,
        "_next",
        forward=True,
    )
    return matched.select("_ask", "_next._match")


def _explode_levels(size_expr: str) -> Column:
    return explode(expr(f"sequence(0, length(bin({size_expr})) - 1)"))


def _if_odd(column: str) -> Column:
    return when(col(column) % 2 == 1, col(column))
