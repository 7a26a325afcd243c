"""Weighted mixing of sources, with a cap on how much a small source is upsampled.

Targets are allocated by capped water-filling. A source contributes all its documents once per full
epoch of its target. For the remaining fraction, documents are sampled in a seeded order until the
target is met. This is off by at most half a document, whereas Bernoulli sampling could be off by
many.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pegledger.functions.amounts import or_zero, sum_if
from pegledger.llm.runtime import stage
from pegledger.llm.texts import NON_WHITESPACE_PATTERN
from pegledger.operators.ordered import scan

type Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `weighting` adds a `weight` column to a table with one row per `source`.

    The target size is `budget` times the corpus word count, capped by what `max_epochs` allows.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for each unlisted source."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", isnull("source"))
        ranked = scan(flagged, [], ["is_null", "source"], running={"rank": lit(1)})
        weight = lit(list(weights))[((col("rank") - 1) % len(weights)).cast("int")]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`, based on its `source_size` and `weight`.

    The budget is allocated by weight. Sources above their cap are clamped and the excess is
    redistributed among the rest, until none exceeds its cap. Each iteration collects three scalars
    to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_clamped = cap <= level * weight
        total_size, clamped_size, unclamped_weight = sources.agg(
            F.sum("source_size"), sum_if(is_clamped, cap), sum_if(~is_clamped, weight)
        ).first()
        next_level = (
            (budget * total_size - clamped_size) / unclamped_weight
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input `row` as a struct, with its `size` in words and its `copies` in the mix.

    `source_size` and `target` refer to the row's source; null is treated as its own source. A null
    or empty text has size 0 and is never sampled. Rows with the same source, id and text are each
    counted and get the same number of copies. Texts are never truncated, and other columns may
    have any name. Empty input returns no rows. The result does not depend on row order or
    partitioning.
    """
    sized_docs = docs.select(
        struct("*").alias("row"),
        # Wrap the join key in a struct to make the join null-safe.
        struct("source").alias("origin"),
        or_zero(regexp_count("text", lit(NON_WHITESPACE_PATTERN)))
        .cast("long")
        .alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )
    copies = col("epochs") + expr("IF(draw <= last_draw, 1, 0)")
    return sized_docs.join(_build_sampling_plan(sized_docs, config), "origin").select(
        "row",
        "size",
        "source_size",
        "target",
        when(col("size") > 0, copies).otherwise(0).cast("int").alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each input row, unchanged, the number of times given by `compute_copy_counts`."""
    return compute_copy_counts(docs, config).select(
        inline(array_repeat("row", "copies"))
    )


def _build_sampling_plan(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full `epochs` and `last_draw`, the hash cutoff for one extra copy.

    The plan is materialized, so Spark broadcasts it only if its actual size allows, in which case
    no text is shuffled. A larger plan uses a shuffle join, where adaptive query execution splits
    skewed sources.
    """
    draws = stage(sized_docs.groupBy("origin", "draw").agg(F.sum("size").alias("size")))
    sources = stage(
        draws.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_targets(
        stage(config.weighting(sources)), config.budget, config.max_epochs
    )
    targets = targets.select(
        struct("source").alias("origin"),
        "source_size",
        "target",
        or_zero(floor(try_divide("target", "source_size"))).alias("epochs"),
    )
    cutoffs = (
        scan(draws, ["origin"], ["draw"], running={"so_far": col("size")})
        .join(targets, "origin")
        .filter("so_far - size / 2 < target - epochs * source_size")
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
    return stage(targets.join(cutoffs, "origin", "left"))
