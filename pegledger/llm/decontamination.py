"""Benchmark decontamination: keep documents that contain benchmark items out of training data.

Every item-sized window of every text gets a SimHash fingerprint. Multi-index hashing finds all
windows within a Hamming radius of an item, and these are verified by weighted Jaccard similarity
over shingles. Case and ASCII punctuation are ignored. The search does not shuffle document text.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, octet_length, struct

from pegledger.functions.amounts import or_zero
from pegledger.llm.benchmark_index import BenchmarkIndex, MatchCriteria
from pegledger.llm.runtime import (
    ROW_KEY,
    Columns,
    filter_texts,
    row_key_join_condition,
    select_with_row_key,
    map_texts,
    stage,
    stage_with_metrics,
)
from pegledger.llm.texts import utf8_values
from pegledger.operators.joins import union_all
from pegledger.operators.ordered import scan

PART_BYTES = 4 << 20

_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, first_word long, similarity double"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `first_word` and `similarity` for each matching document (`ROW_KEY`) and `item_id`.

    The whole benchmark is searched regardless of size. It is broadcast in parts of at most
    `part_bytes` plus one item, and each part requires one pass over the documents.

    Null or empty texts never match. Null items are skipped, as are items shorter than one shingle,
    which would cause false positives. Duplicate documents or items produce one row, and ties go to
    the earliest window. Texts are never truncated, and other columns are ignored. If either input
    is empty, no rows are returned.
    """
    return _find_matches(docs, _split_benchmark(benchmark, part_bytes), criteria)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag, `n_items` and maximum `similarity`.

    Clean documents have similarity 0. See `find_benchmark_items` for edge cases.
    """
    match_stats = stage(
        find_benchmark_items(docs, benchmark, criteria)
        .groupBy(struct(*ROW_KEY).alias("row"))
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    row_keys = select_with_row_key(docs).select(struct(*ROW_KEY).alias("row"))
    return row_keys.join(match_stats, "row", "left").select(
        "row.doc_id",
        isnotnull("n_items").alias("contaminated"),
        *(or_zero(name).alias(name) for name in ("n_items", "similarity")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_items` and return the rest unchanged.

    If the benchmark fits in one part, rows are filtered in a single pass without a shuffle.
    Otherwise, matches are computed per part and removed with an anti join.
    """
    parts = _split_benchmark(benchmark, part_bytes)
    if len(parts) == 1:
        return filter_texts(
            docs, partial(_is_clean, _broadcast_index(parts[0], criteria))
        )
    matched_keys = stage(_find_matches(docs, parts, criteria).select(*ROW_KEY))
    return docs.join(
        matched_keys, row_key_join_condition(docs, matched_keys), "left_anti"
    )


def _find_matches(
    docs: DataFrame, parts: Sequence[DataFrame], criteria: MatchCriteria
) -> DataFrame:
    texts = select_with_row_key(docs, "text")
    matches = []
    for items in parts:
        part = _broadcast_index(items, criteria)
        matches.append(
            stage(map_texts(texts, partial(_search_batch, part), _MATCH_SCHEMA))
        )
        part.destroy()
    return union_all(matches).distinct()


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate benchmark items and split them by size. Always returns at least one part."""
    item_bytes = or_zero(octet_length("text")) + 8
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    running_totals = scan(items, [], ["item_id", "text"], running={"total": item_bytes})
    parts, metrics = stage_with_metrics(
        running_totals.withColumn(
            "part", floor((col("total") - item_bytes) / part_bytes)
        ),
        last=or_zero(F.max("part")),
    )
    return [
        parts.filter(col("part") == part_idx) for part_idx in range(metrics["last"] + 1)
    ]


def _broadcast_index(items: DataFrame, criteria: MatchCriteria) -> Broadcast:
    """Build the index for one benchmark part and broadcast it with the item ids."""
    part = items.toArrow()
    index = BenchmarkIndex(_to_lowercase_bytes(part["text"]), criteria)
    return items.sparkSession.sparkContext.broadcast(
        (part["item_id"].to_pylist(), index)
    )


def _is_clean(part: Broadcast, texts: pa.Array) -> np.ndarray:
    _, index = part.value
    doc_idx, *_ = index.search(_to_lowercase_bytes(texts))
    return np.bincount(doc_idx, minlength=len(texts)) == 0


def _search_batch(part: Broadcast, rows: pa.RecordBatch) -> Columns:
    item_ids, index = part.value
    doc_idx, item_idx, first_words, similarities = index.search(
        _to_lowercase_bytes(rows["text"])
    )
    return {
        **{name: rows[name].take(doc_idx) for name in ROW_KEY},
        "item_id": [item_ids[i] for i in item_idx],
        "first_word": first_words,
        "similarity": similarities,
    }


def _to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return utf8_values(pc.utf8_lower(texts))
