"""Daily token volume by channel."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from pegledger.functions.amounts import (
    sum_columns,
    apply_to_parts,
    exact_column_name,
    sum_if,
)
from pegledger.operators.series import get_distinct_dates, running_total
from pegledger.sources import Sources
from pegledger.tokens import STABLECOINS, Token
from pegledger.tokens.flows import checked_total, compute_daily_flows
from pegledger.tokens.rules import tag_rules, with_token

TOTAL = exact_column_name("total_daily_volume")
CUMULATIVE = exact_column_name("cumulative_volume")


def build_date_spine(sources: Sources, token: Token) -> DataFrame:
    """Return the dates that have a block event. The report omits volume on all other dates."""
    return get_distinct_dates(sources.read("block_events", since=token.volume_since))


def compute_token_flows(
    sources: Sources, tokens: Sequence[Token] = STABLECOINS
) -> DataFrame:
    """Compute daily flows for multiple tokens with a `token` column, scanning each table once."""
    rules = [
        rule for token in tokens for rule in tag_rules(token.symbol, token.volume_rules)
    ]
    return with_token(compute_daily_flows(sources, rules))


def compute_channel_volumes(
    flows: DataFrame, token: Token, spine: DataFrame
) -> DataFrame:
    """Aggregate `compute_daily_flows` output into channel and total volumes per date in `spine`."""
    channel_filters = {
        exact_column_name(f"{channel}_volume"): col("rule").isin(
            [rule.name for rule in rules]
        )
        for channel, rules in token.channels.items()
    }
    aggs = (
        apply_to_parts(partial(sum_if, cond), "amount").alias(name)
        for name, cond in channel_filters.items()
    )
    return (
        spine.join(flows, "date", "left")
        .withColumn("amount", checked_total())
        .groupBy("date")
        .agg(*aggs)
        .withColumn(
            TOTAL, apply_to_parts(lambda *parts: sum_columns(parts), *channel_filters)
        )
    )


def with_cumulative_volume(volumes: DataFrame) -> DataFrame:
    """Set the cumulative volume column to the running total of daily volume."""
    return volumes.withColumn(CUMULATIVE, apply_to_parts(running_total, TOTAL))


def build_volume_report(sources: Sources, token: Token) -> DataFrame:
    """Build a token's daily report of per-channel, total and cumulative volume."""
    flows = compute_daily_flows(sources, token.volume_rules)
    return with_cumulative_volume(
        compute_channel_volumes(flows, token, build_date_spine(sources, token))
    )


def compute_volumes_for_days(
    sources: Sources, token: Token, days: Collection[date]
) -> DataFrame:
    """Compute channel volumes for the given days, including those without a block event.

    Scans are pruned to these days, and only the transaction outcomes they reference are shuffled.
    """
    exploded_dates = explode(lit(sorted(days)).cast("array<date>"))
    spine = sources.spark.range(1, numPartitions=1).select(exploded_dates.alias("date"))
    return compute_channel_volumes(
        compute_daily_flows(sources, token.volume_rules, days), token, spine
    )
