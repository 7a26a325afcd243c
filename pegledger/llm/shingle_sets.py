"""Word n-gram (shingle) sets for documents, and the global ordering required by the prefix tree.

N-grams are compared by 64-bit hashes (truncated to 56 bits for ordering), and sets by 128 bits.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from pegledger.functions.amounts import or_zero
from pegledger.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sums,
)
from pegledger.llm.runtime import (
    ROW_KEY,
    Columns,
    row_key_join_condition,
    select_with_row_key,
    map_texts,
    stage,
)
from pegledger.llm.texts import (
    NON_WHITESPACE_PATTERN,
    WordBatch,
    shingle_hashes,
    utf8_values,
)
from pegledger.storage.scratch import discard

SET_KEY = ("digest", "checksum", "size")

_HASH_BITS = 56
_SUMMARY_SCHEMA = "doc_id long, text_hash long, digest long, checksum long, size long, probes array<long>"


def summarize_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `SET_KEY` and a DataFrame of the distinct non-empty shingle sets.

    Each set has a `node` ID and its `first` document. `may_link` is false if too many of its
    n-grams are unique to it. Counting these within a fixed hash range gives a lower bound, so there
    are no false negatives, and prunes most of a corpus with a third of the shuffle volume.
    """
    probe_fraction = min(float(2 * (1 - threshold)), 1.0)
    summaries = stage(
        map_texts(
            select_with_row_key(docs, "text"),
            partial(_summarize_batch, width, probe_fraction),
            _SUMMARY_SCHEMA,
        )
    )
    unique_shingle_counts = (
        summaries.select("digest", explode("probes").alias("gram"))
        .groupBy("gram")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
        .filter("digest = other")
        .groupBy("digest")
        .agg(count("*").alias("private"))
    )
    first_doc = F.min(struct(isnull("doc_id").alias("is_unnamed"), *ROW_KEY))
    has_digest_collision = count("*").over(Window.partitionBy("digest")) > 1
    is_candidate = col("size") - or_zero("private") >= min_overlap(threshold)
    shingle_sets = stage(
        summaries.filter("size > 0")
        .groupBy(*SET_KEY)
        .agg(first_doc.alias("first"))
        .join(unique_shingle_counts, "digest", "left")
        .select(
            *SET_KEY, "first", (is_candidate | has_digest_collision).alias("may_link")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    doc_set_keys = stage(summaries.drop("probes"))
    discard(summaries)
    return doc_set_keys, shingle_sets


def order_shingles_by_frequency(
    docs: DataFrame, shingle_sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the `node`, `size` and shared `grams` (rarest first) of each candidate set.

    An n-gram's leader is the smallest node ID containing it. Two similar sets share an n-gram in
    the larger set's probing prefix and the smaller set's shorter indexing prefix (Xiao et al.,
    2008). The leaders of these prefixes are a set's `buckets` and `indexed_buckets`. Near-duplicates
    share a few leaders across nearly all n-grams, which avoids replicating a set once per n-gram.

    `home` is the set's median leader (the majority leader, if there is one), and `commonness` is
    highest for the least edited member of a group.
    """
    candidates = shingle_sets.filter("may_link").select("node", "size", "first.*")
    texts = docs.select("doc_id", "text")
    texts = texts.join(candidates, row_key_join_condition(texts, candidates)).select(
        "node", "text"
    )
    texts = texts.dropDuplicates(["node"])
    all_shingles = stage(
        map_texts(texts, partial(_shingle_batch, width), "node long, grams array<long>")
    )
    postings = all_shingles.select("node", explode("grams").alias("gram"))
    shared_shingles = stage(
        postings.groupBy("gram")
        .agg(count("*").alias("holders"), F.min("node").alias("leader"))
        .filter("holders > 1")
    )
    log_frequency = least(floor(3 * log2("holders")), lit(127))
    rank = shiftleft(log_frequency, _HASH_BITS) + shiftrightunsigned(
        "gram", 64 - _HASH_BITS
    )
    ranked_shingles = (
        postings.join(shared_shingles, "gram")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct(rank.alias("rank"), "leader"))).alias(
                "listed"
            ),
            F.sum(log_frequency).alias("frequency"),
        )
    )
    shared_count = size("listed")
    leaders = col("listed.leader")

    def get_prefix_leaders(overlap_fraction: Fraction) -> Column:
        prefix_length = greatest(
            shared_count - min_overlap(overlap_fraction) + 1, lit(0)
        )
        return array_distinct(F.slice(leaders, 1, prefix_length.cast("int")))

    ordered_sets = stage(
        ranked_shingles.join(candidates, "node")
        .filter(shared_count >= min_overlap(threshold))
        .select(
            "node",
            "size",
            col("listed.rank").alias("grams"),
            get_prefix_leaders(threshold).alias("buckets"),
            get_prefix_leaders(2 * threshold / (1 + threshold)).alias(
                "indexed_buckets"
            ),
            sort_array(leaders)[shiftright(shared_count, 1)].alias("home"),
            (col("frequency") / col("size")).alias("commonness"),
        )
    )
    discard(all_shingles, shared_shingles)
    return ordered_sets


def min_overlap(share: Fraction) -> Column:
    """Compute `ceil(size * share)` using integer arithmetic."""
    return expr(
        f"(size * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the per-text offsets into them.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = WordBatch(utf8_values(texts), NON_WHITESPACE_PATTERN)
    padded_offsets = counts_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = shingle_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = run_start_mask(hashes, counts_to_parent_indices(counts))
    return hashes[is_run_start], counts_to_offsets(is_run_start)[offsets]


def _summarize_batch(width: int, share: float, rows: pa.RecordBatch) -> Columns:
    hashes, offsets = _distinct_shingles(rows["text"], width)
    is_probe = hashes >> 32 < int(share * 2**32)
    return {
        **{name: rows[name] for name in ROW_KEY},
        "digest": segment_sums(hashes, offsets).view(np.int64),
        "checksum": segment_sums(mix64(hashes), offsets).view(np.int64),
        "size": np.diff(offsets),
        "probes": to_list_array(
            hashes[is_probe].view(np.int64), segment_sums(is_probe, offsets)
        ),
    }


def _shingle_batch(width: int, rows: pa.RecordBatch) -> Columns:
    hashes, offsets = _distinct_shingles(rows["text"], width)
    return {
        "node": rows["node"],
        "grams": to_list_array(hashes.view(np.int64), np.diff(offsets)),
    }
