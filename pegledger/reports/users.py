"""Daily active, new and cumulative user counts per token."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
)

from pegledger.functions.addresses import is_native
from pegledger.operators.series import running_total
from pegledger.sources import Sources
from pegledger.tokens import STABLECOINS, Token
from pegledger.tokens.rules import Rule, apply_rules, tag_rules, with_token

USER_DAY = ("activity_date", "user_address")

_ACTIVITY_RENAMES = dict(zip(("date", "value"), USER_DAY))


def activity(
    sources: Sources,
    token: Token,
    rules: Sequence[Rule] | None = None,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Return one or more rows per rule match, with `rule`, `user_address` and `activity_date`."""
    rules = token.activity_rules if rules is None else rules
    return to_user_activity(
        apply_rules(sources, rules, transactions=transactions), token
    )


def extract_token_activity(
    sources: Sources, tokens: Sequence[Token] = STABLECOINS
) -> DataFrame:
    """Return `activity` for multiple tokens with a `token` column, parsing messages only once."""
    rules = [
        rule
        for token in tokens
        for rule in tag_rules(token.symbol, token.activity_rules)
    ]
    is_user = coalesce(*(when(col("token") == t.symbol, _is_user(t)) for t in tokens))
    return (
        with_token(apply_rules(sources, rules))
        .filter(is_user)
        .withColumnsRenamed(_ACTIVITY_RENAMES)
    )


def to_user_activity(matches: DataFrame, token: Token) -> DataFrame:
    """Convert rule matches to activity rows, keeping addresses that qualify as the token's users."""
    return matches.filter(_is_user(token)).withColumnsRenamed(_ACTIVITY_RENAMES)


def _is_user(token: Token) -> Column:
    return is_native("value") if token.native_users_only else isnotnull("value")


def user_days(activity_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per address and day, limiting skew from highly active addresses."""
    return activity_df.select(*USER_DAY).distinct()


def get_first_seen_dates(activity_df: DataFrame) -> DataFrame:
    """Return each address's earliest activity date as `first_seen_date`."""
    return activity_df.groupBy("user_address").agg(
        F.min("activity_date").alias("first_seen_date")
    )


def count_daily_active_users(activity_df: DataFrame) -> DataFrame:
    """Return the exact number of distinct addresses per `date`."""
    by_date = activity_df.groupBy(col("activity_date").alias("date"))
    return by_date.agg(count_distinct("user_address").alias("daily_active_users"))


def count_daily_new_users(activity_df: DataFrame) -> DataFrame:
    """Count the addresses first seen on each `date`."""
    by_date = get_first_seen_dates(activity_df).groupBy(
        col("first_seen_date").alias("date")
    )
    return by_date.agg(count("*").alias("new_users"))


def build_user_report(activity_df: DataFrame, *keys: str) -> DataFrame:
    """Compute exact active, new and cumulative user counts by day and `keys` in a single pass."""
    first_seen_date = F.min("activity_date").over(
        Window.partitionBy(*keys, "user_address")
    )
    daily_counts = (
        activity_df.select(*keys, *USER_DAY)
        .distinct()
        .withColumn("is_new", col("activity_date") == first_seen_date)
        .groupBy(*keys, col("activity_date").alias("date"))
        .agg(
            count("*").alias("daily_active_users"),
            count_if("is_new").alias("new_users"),
        )
    )
    return with_cumulative_users(daily_counts, *keys)


def with_cumulative_users(daily_counts: DataFrame, *keys: str) -> DataFrame:
    """Set `cumulative_users` to the running total of `new_users`."""
    return daily_counts.withColumn(
        "cumulative_users", running_total("new_users", *keys)
    )
