"""Join and union helpers for DataFrames."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_BLOOM_FILTER_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_safe_join(
    fact_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to an aggregate with one row per key.

    Adaptive query execution (AQE) splits skewed partitions only when both sides of a join read
    directly from a shuffle. An aggregate is already partitioned by its keys, so it would not be
    shuffled again. Recomputing its join keys forces a shuffle. A small `agg_df` is still
    broadcast automatically.
    """
    rekeyed_df = agg_df.select(
        *(
            greatest(name, name).alias(f"_key_{name}") if name in keys else name
            for name in agg_df.columns
        )
    )
    join_condition = reduce(
        operator.and_, (col(key) == col(f"_key_{key}") for key in keys)
    )
    return fact_df.join(rekeyed_df, join_condition, how).drop(
        *(f"_key_{key}" for key in keys)
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, allowing false positives, without shuffling `df`.

    Applied before a join, it makes the shuffle scale with the batch instead of the full history.
    The Bloom filter has one row per 64-bit word, so the broadcast is capped at about 2 million rows
    regardless of the number of keys. With 15 million keys, the false positive rate is 3%.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, _BLOOM_FILTER_WORDS)
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (34, 40, 46, 52)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
