"""Operators for joining fact rows to successful transactions.

A transaction can appear at several block heights, and any row can be redelivered. However, nearly
every transaction has a single row, so pre-aggregating the table would shuffle it twice without
reducing its size. It is joined unaggregated, except for the few hot keys with very many rows. Those
are pre-aggregated to counts so that their duplicates do not cause join fan-out.

The transactions table grows with the facts, so it gets no broadcast hint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    unhex,
    when,
)

# Join keys for matching a fact row to a successful transaction row.
TX_ID_KEY = ("tx_id",)
TX_HEIGHT_KEY = ("tx_id", "block_height")

SUCCESS_CONDITION = "tx_code = 0"

# Sampling almost certainly detects a transaction with a thousand rows. Missing a hot key only
# affects performance: the sums are the same either way.
_PROBED_SHARE = 0.01
_MIN_SIGHTINGS = 3
_MAX_HOT_IDS = 1000


def successes(transactions: DataFrame, on: Sequence[str] = TX_HEIGHT_KEY) -> DataFrame:
    """Return successful transaction keys. Per key, `successes` sums to its successful row count."""
    success_keys = transactions.filter(SUCCESS_CONDITION).select(*on)
    sample_counts = (
        success_keys.select("tx_id")
        .sample(_PROBED_SHARE, seed=0)
        .groupBy("tx_id")
        .count()
    )
    hot_counts = (
        sample_counts.filter(col("count") >= _MIN_SIGHTINGS)
        .dropna()
        .orderBy(desc("count"))
    )
    unaggregated = success_keys.withColumn("successes", lit(1).cast("long"))
    if not (hot_ids := [row.tx_id for row in hot_counts.take(_MAX_HOT_IDS)]):
        return unaggregated
    is_hot = col("tx_id").isin(hot_ids)
    return unaggregated.filter(~is_hot).union(
        success_keys.filter(is_hot).groupBy(*on).count()
    )


def join_success_counts(
    facts: DataFrame, transactions: DataFrame, on: Sequence[str] = TX_HEIGHT_KEY
) -> DataFrame:
    """Return successful facts, with `successes` summing to the row count of a plain inner join."""
    return _join_preserving_column_order(facts, transactions, on, "inner")


def join_success_counts_by_height_rule(
    facts: DataFrame, transactions: DataFrame, match_height: Column
) -> DataFrame:
    """Like `join_success_counts`, but match on block height only where `match_height` is true.

    To use a single join, each transaction is replicated at a sentinel height that no block has.
    Facts that do not need a height match join on that sentinel.
    """
    sentinel_height = lit(-1)
    fact_height = when(match_height, col("block_height")).otherwise(sentinel_height)
    tx_heights = explode(array("block_height", sentinel_height))
    return join_success_counts(
        facts.withColumn("block_height", fact_height),
        transactions.withColumn("block_height", tx_heights),
    )


def filter_successful(
    facts: DataFrame, transactions: DataFrame, on: Sequence[str] = TX_HEIGHT_KEY
) -> DataFrame:
    """Filter to successful facts with a semi join, neither adding nor removing duplicates.

    Spark would repeat this join for each branch of a union. `join_success_counts` joins only once.
    """
    return _join_preserving_column_order(facts, transactions, on, "left_semi")


def add_success_count(
    facts: DataFrame,
    transactions: DataFrame,
    on: Sequence[str] = TX_HEIGHT_KEY,
    how: str = "inner",
) -> DataFrame:
    """Return each joined fact once, with `successes` counting its successful transaction rows."""
    facts_with_id = facts.withColumn("_row", monotonically_increasing_id())
    grouped = _join_preserving_column_order(
        facts_with_id, transactions, on, how
    ).groupBy(facts_with_id.columns)
    return grouped.agg(F.sum("successes").alias("successes")).drop("_row")


def settled(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return distinct facts that succeeded at their own height. Facts must include their row key.

    Deduplicating after the join reuses its partitioning, so the facts are shuffled once. The merge
    hint prevents a broadcast, as Spark greatly underestimates the size of facts parsed from JSON.
    """
    return (
        join_success_counts(facts.hint("merge"), transactions)
        .drop("successes")
        .distinct()
    )


def flag_settled(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add a `settled` flag indicating whether each fact succeeded at its own block height."""
    with_counts = add_success_count(facts, transactions, how="left")
    return with_counts.withColumn("settled", isnotnull("successes")).drop("successes")


def prune_to_height_range(transactions: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter transactions to the facts' block height range, allowing predicate pushdown.

    This avoids joining a few months of facts against the full transaction history.
    """
    min_height, max_height = facts.agg(
        F.min("block_height"), F.max("block_height")
    ).first()
    return transactions.filter(
        col("block_height").between(lit(min_height), lit(max_height))
    )


def with_packed_ids(rows: DataFrame) -> DataFrame:
    """Encode `tx_id` as binary. Encoded values are equal if and only if the original IDs are.

    IDs make up most of a success join's shuffle data, and shuffle compression does not shrink
    hashes. IDs in the chain's uppercase hex format pack into half their length. Any other ID keeps
    all its bytes, and a trailing tag byte distinguishes the two encodings.
    """
    tx_id, decoded = col("tx_id"), unhex("tx_id")
    packed = when(F.hex(decoded) == tx_id, concat(decoded, lit(b"\x00")))
    return rows.withColumn(
        "tx_id", packed.otherwise(concat(tx_id.cast("binary"), lit(b"\x01")))
    )


def _join_preserving_column_order(
    facts: DataFrame, transactions: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join facts to success counts, preserving the facts' column order."""
    success_counts = successes(transactions, on).withColumnsRenamed(
        {key: f"_{key}" for key in on}
    )
    join_conditions = [col(key) == col(f"_{key}") for key in on]
    return facts.join(success_counts, join_conditions, how).drop(
        *(f"_{key}" for key in on)
    )
