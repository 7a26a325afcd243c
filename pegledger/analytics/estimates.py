"""Approximate aggregations using fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from pegledger.analytics.events import mentions
from pegledger.analytics.transfers import get_stablecoin_transfers
from pegledger.functions.amounts import to_tokens
from pegledger.functions.dates import trunc_to_month, period_starts
from pegledger.reports.users import extract_token_activity
from pegledger.sources import Sources
from pegledger.storage.scratch import new_scratch_location
from pegledger.storage.table import Table

# 2^15 one-byte registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# The error in a frequent item's count is at most 3.5 / _TRACKED_ITEMS of the total count.
_TRACKED_ITEMS = 10_000
# Pre-aggregate into this many groups so that no single task merges a sketch from every input split.
_MERGE_GROUPS = 256


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user addresses per token and day."""
    # Hash first: the sketch ignores empty strings, which count as valid addresses here.
    sketch = hll_sketch_agg(xxhash64("user_address"), _HLL_PRECISION)
    return activity.groupBy("token", col("activity_date").alias("date")).agg(
        sketch.alias("users")
    )


def estimate_users_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time distinct users by merging daily sketches."""
    all_time = struct(
        lit("all").alias("grain"), col("first_date").alias("period_start")
    )
    return (
        sketches.withColumn(
            "first_date", F.min("date").over(Window.partitionBy("token"))
        )
        .select("token", "users", inline(array_append(period_starts("date"), all_time)))
        .groupBy("token", "grain", "period_start")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_active_users(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily user sketches to `target` and use them to estimate active users per period."""
    table = Table(spark, target or new_scratch_location(spark, "user-sketches"))
    table.replace(
        build_daily_user_sketches(extract_token_activity(Sources(spark, source_dir)))
    )
    return estimate_users_per_period(table.read())


def approx_transfer_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 stablecoin transfer amounts, in whole tokens."""
    keys = ["denom", "channel", "month"]
    quantiles = percentile_approx(
        to_tokens("amount"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        get_stablecoin_transfers(Sources(spark, source_dir))
        .withColumn("month", trunc_to_month())
        .groupBy(*keys)
        .agg(count("*").alias("transfers"), quantiles.alias("sizes"))
        .selectExpr(
            *keys, "transfers", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
        )
    )


def approx_busiest_addresses(
    spark: SparkSession, source_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Return accounts whose estimated share of event log mentions is at least `min_share`.

    Frequent-item sketches are built in a single scan, and only the sketches are shuffled.
    """
    merged_sketch = f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})"
    return (
        mentions(Sources(spark, source_dir))
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(address, {_TRACKED_ITEMS})").alias("sketch"),
            count("*").alias("mentions"),
        )
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch}, {ceil(1 / min_share)})"
            ).alias("busiest"),
            F.sum("mentions").alias("total_mentions"),
        )
        .selectExpr("inline(busiest) AS (address, approx_mentions)", "total_mentions")
        .filter(col("approx_mentions") >= col("total_mentions") * min_share)
    )
