"""Exact substring deduplication using a distributed sparse suffix array.

Shuffling every suffix with its prefix would move hundreds of times the corpus size. Instead, each
window of text is represented by one suffix that starts inside it, its anchor (see `suffix_sort`).

1. Anchors with a unique prefix cannot be part of a duplicate, and are filtered out by hash.
2. The remaining suffixes are range-partitioned by prefix using sampled boundaries. Each suffix
   carries the text segment (`stretch`) that covers the windows it represents.
3. Each partition is sorted by multikey quicksort, in buckets of at most `bucket_suffixes`, and
   adjacent duplicates are marked for removal.
4. A boundary may split suffixes with the same prefix. This handles skew: a passage found in a third
   of all documents is spread over many tasks. The windows at both ends of each bucket are
   therefore also compared across buckets.

Hash collisions can only add candidates. A byte is removed only after a full window comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)

from pegledger.llm.arrays import (
    to_list_array,
    merge_spans,
    counts_to_parent_indices,
    run_start_mask,
    mix64,
)
from pegledger.llm.runtime import (
    ROW_KEY,
    Columns,
    row_key_join_condition,
    select_with_row_key,
    map_partitions,
    map_texts,
    stage,
)
from pegledger.llm.suffix_sort import (
    find_anchored_spans,
    duplicate_mask,
    multikey_quicksort,
)
from pegledger.llm.texts import TextBatch, utf8_values
from pegledger.storage.scratch import discard

SUFFIXES_PER_BUCKET = 100_000
WINDOW_BATCH_SIZE = 200_000
WINDOWS_PER_CHUNK = 1 << 17

_SUFFIX_SCHEMA = """
    doc_id long, text_hash long, start int, stop int, is_repeated boolean, anchor int,
    stretch binary"""
_MATCH_SCHEMA = "doc_id long, text_hash long, start int, stop int, window binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


@dataclass(frozen=True)
class _WindowConfig:
    """Byte lengths of a window and of the prefix (`lead`) used to partition suffixes."""

    window: int
    lead: int


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans`, and the `kept`
    bytes. `text` is `kept` decoded, with U+FFFD where a removal split a character. All occurrences
    are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows
    count as separate occurrences. IDs may be null or non-unique, long texts are never truncated,
    and other columns are ignored. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte")
    sizes = _WindowConfig(min_bytes, (min_bytes + 1) // 2)
    suffixes = _find_candidate_suffixes(docs, sizes)
    prefix = substring("stretch", col("anchor") + 1, sizes.lead)
    salt = xxhash64("stretch")
    partitioned = suffixes.repartitionByRange(prefix, salt, "doc_id", "start")
    # Keep equal prefixes adjacent so a partition of any size can be processed bucket by bucket.
    partitioned = partitioned.sortWithinPartitions(xxhash64(prefix))
    find_duplicates = partial(_find_partition_duplicates, sizes, bucket_suffixes)
    matches = stage(map_partitions(partitioned, find_duplicates, _MATCH_SCHEMA))
    discard(suffixes)

    # Each bucket emits a window at most once, so rows per window are bounded by the bucket count.
    cross_bucket_matches = (
        matches.filter("window IS NOT NULL")
        .withColumn("buckets", count("*").over(Window.partitionBy("window")))
        .filter("buckets > 1")
        .drop("buckets")
    )
    removal_spans = stage(
        _collect_spans(
            matches.filter("window IS NULL").union(cross_bucket_matches), *ROW_KEY
        )
    )
    discard(matches)
    texts = select_with_row_key(docs, "text").drop("text_hash")
    texts_with_spans = texts.join(
        removal_spans, row_key_join_condition(texts, removal_spans), "left"
    )
    deduplicated = map_texts(
        texts_with_spans.select(texts["doc_id"], "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_candidate_suffixes(docs: DataFrame, sizes: _WindowConfig) -> DataFrame:
    """Return the anchored suffixes whose prefix may occur more than once."""
    chunks = _split_into_chunks(docs, sizes.window)
    anchors = stage(
        map_texts(
            chunks.select("owner", "text"),
            partial(_hash_anchors, sizes),
            "owner long, start int, stop int, lead long, anchors int",
        )
    )
    duplicate_prefixes = stage(
        anchors.groupBy("lead")
        .agg(F.sum("anchors").alias("n"))
        .filter("n > 1")
        .select("lead")
    )
    candidate_spans = stage(
        _collect_spans(anchors.join(duplicate_prefixes, "lead", "left_semi"), "owner")
    )
    discard(anchors, duplicate_prefixes)
    suffixes = stage(
        map_texts(
            chunks.join(candidate_spans, "owner"),
            partial(_extract_suffixes, sizes),
            _SUFFIX_SCHEMA,
        )
    )
    discard(candidate_spans)
    return suffixes


def _split_into_chunks(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping, bounded-size chunks, with each window in exactly one chunk."""
    texts = select_with_row_key(
        docs.filter(octet_length("text") >= window_size), col("text").cast("binary")
    )
    offsets = sequence(lit(0), length("text") - window_size, lit(WINDOWS_PER_CHUNK))
    return texts.withColumn("offset", explode(offsets)).withColumns(
        {
            "text": substring(
                "text", col("offset") + 1, WINDOWS_PER_CHUNK + window_size - 1
            ),
            "owner": xxhash64(*ROW_KEY, "offset"),
        }
    )


def _collect_spans(df: DataFrame, *keys: str) -> DataFrame:
    """Collect the distinct spans for each key. The span count is bounded by the document length."""
    return df.groupBy(*keys).agg(collect_set(struct("start", "stop")).alias("spans"))


def _hash_anchors(sizes: _WindowConfig, rows: pa.RecordBatch) -> Columns:
    """Hash each anchor's prefix, collapsing runs of equal hashes (periodic text) into one row."""
    texts = TextBatch(utf8_values(rows["text"]))
    starts, stops, anchors = find_anchored_spans(texts, sizes.window, sizes.lead)
    prefix_hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, sizes.lead, 8):
        prefix_hashes = mix64(
            prefix_hashes + texts.load(anchors + offset, sizes.lead - offset)
        )
    text_indices = texts.text_at(starts)
    run_starts = np.flatnonzero(run_start_mask(text_indices, prefix_hashes))
    run_lengths = np.diff(run_starts, append=len(prefix_hashes))
    text_starts = texts.starts[text_indices[run_starts]]
    return {
        "owner": rows["owner"].take(text_indices[run_starts]),
        "start": starts[run_starts] - text_starts,
        "stop": stops[run_starts + run_lengths - 1] - text_starts,
        "lead": prefix_hashes[run_starts].view(np.int64),
        "anchors": run_lengths,
    }


def _extract_suffixes(sizes: _WindowConfig, rows: pa.RecordBatch) -> Columns:
    """Extract anchored suffixes from the candidate spans, collapsing consecutive equal segments."""
    texts = TextBatch(utf8_values(rows["text"]))
    span_starts, span_stops = _merge_spans(texts, rows["spans"])
    span_texts = TextBatch(texts.cut(span_starts, span_stops))
    starts, stops, anchors = find_anchored_spans(span_texts, sizes.window, sizes.lead)
    span_indices = span_texts.text_at(starts)
    lengths = stops - starts

    is_run_start = run_start_mask(span_indices, lengths, anchors - starts)
    candidates = np.flatnonzero(~is_run_start)
    is_run_start[candidates] = ~span_texts.equal(
        starts[candidates], starts[candidates - 1], lengths[candidates]
    )
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(starts))

    span_indices = span_indices[run_starts]
    text_indices = texts.text_at(span_starts)[span_indices]
    shift = (
        span_starts[span_indices]
        - texts.starts[text_indices]
        - span_texts.starts[span_indices]
    )
    shift += rows["offset"].to_numpy()[text_indices]
    return {
        **{name: rows[name].take(text_indices) for name in ROW_KEY},
        "start": starts[run_starts] + shift,
        "stop": stops[run_starts + run_lengths - 1] + shift,
        "is_repeated": run_lengths > 1,
        "anchor": (anchors - starts)[run_starts],
        "stretch": span_texts.cut(starts[run_starts], stops[run_starts]),
    }


def _find_partition_duplicates(
    sizes: _WindowConfig, bucket_suffixes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows in _rebatch(bucket_suffixes, batches):
        bucket = _SuffixBucket(rows, sizes)
        yield bucket.repeated_stretches()
        yield from bucket.compare_windows()


def _rebatch(
    batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        while len(batch) >= (remaining := batch_size - sum(map(len, buffer))):
            yield pa.concat_batches([*buffer, batch[:remaining]])
            buffer, batch = [], batch[remaining:]
        buffer.append(batch)
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


class _SuffixBucket:
    """A slice of the suffix array, with suffixes grouped by prefix.

    Emits spans to remove, plus boundary spans with their `window` bytes for cross-bucket matching.
    """

    def __init__(self, rows: pa.RecordBatch, sizes: _WindowConfig):
        self._window = sizes.window
        self._keys = rows.select(ROW_KEY)
        self._starts = rows["start"].to_numpy()
        self._stops = rows["stop"].to_numpy()
        self._anchors = rows["anchor"].to_numpy()
        self._texts = texts = TextBatch(utf8_values(rows["stretch"]))

        prefix_order, is_group_start = multikey_quicksort(
            texts,
            texts.starts + self._anchors,
            np.full(len(texts), sizes.lead),
            np.arange(len(texts)) == 0,
        )
        segment_order, is_run_start = multikey_quicksort(
            texts, texts.starts[prefix_order], texts.sizes[prefix_order], is_group_start
        )
        self._order = prefix_order[segment_order]
        is_periodic = rows["is_repeated"].to_numpy(zero_copy_only=False)[self._order]
        self._is_repeated = duplicate_mask(is_run_start) | is_periodic

        # Compare individual windows only if a group has differing segments that are not all marked
        # for removal, or if it may continue in another partition or another bucket of this one.
        group_ids = np.cumsum(is_group_start) - 1
        is_unresolved = (np.bincount(group_ids, is_run_start) > 1) & (
            np.bincount(group_ids, ~self._is_repeated) > 0
        )
        is_boundary_row = np.isin(self._order, [0, len(texts) - 1])
        self._boundary_groups = np.append(
            group_ids[[0, -1]], group_ids[is_boundary_row]
        )
        is_unresolved[self._boundary_groups] = True
        needs_comparison = is_run_start & is_unresolved[group_ids]
        self._compared = self._order[needs_comparison]
        self._groups = group_ids[needs_comparison]
        self._offsets = sizes.window - sizes.lead + 1

    def repeated_stretches(self) -> Columns:
        """Return the spans of segments that are duplicated in full."""
        rows = self._order[self._is_repeated]
        return self._findings(rows, self._starts[rows], self._stops[rows])

    def compare_windows(self) -> Iterator[Columns]:
        """Sort the windows of distinct segments and yield boundary windows and duplicate spans."""
        min_offsets, max_offsets = np.full(
            (2, len(self._texts)), [[self._offsets], [-1]]
        )
        for rows, offsets, is_run_start, is_at_boundary in self._sorted_windows():
            is_duplicate = duplicate_mask(is_run_start)
            np.minimum.at(min_offsets, rows[is_duplicate], offsets[is_duplicate])
            np.maximum.at(max_offsets, rows[is_duplicate], offsets[is_duplicate])
            rows = rows[is_run_start & is_at_boundary]
            offsets = offsets[is_run_start & is_at_boundary]
            buffer_starts = self._texts.starts[rows] + offsets
            starts = self._starts[rows] + offsets
            windows = self._texts.cut(buffer_starts, buffer_starts + self._window)
            yield self._findings(rows, starts, starts + self._window) | {
                "window": windows
            }
        # All windows in a segment overlap, so its first and last duplicates cover those in between.
        rows = np.flatnonzero(max_offsets >= 0)
        starts = self._starts[rows]
        yield self._findings(
            rows, starts + min_offsets[rows], starts + max_offsets[rows] + self._window
        )

    def _sorted_windows(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted windows in bounded batches, as row indices and offsets within a segment.

        Equal windows have the same group and the same distance to their anchor, so they can be
        batched by distance.
        """
        anchors = self._anchors[self._compared]
        texts = self._texts
        max_offsets = texts.sizes[self._compared] - self._window
        step = max(WINDOW_BATCH_SIZE // len(anchors), 1)
        for min_distance in range(0, self._offsets, step):
            offset_grid = (
                anchors
                - np.arange(min_distance, min(min_distance + step, self._offsets))[
                    :, None
                ]
            )
            distances, segment_indices = np.nonzero(
                (offset_grid >= 0) & (offset_grid <= max_offsets)
            )
            rows = self._compared[segment_indices]
            offsets = offset_grid[distances, segment_indices]
            group_ids = self._groups[segment_indices]
            order, is_run_start = multikey_quicksort(
                texts,
                texts.starts[rows] + offsets,
                np.full(len(rows), self._window),
                run_start_mask(distances, group_ids),
            )
            yield rows[order], offsets[order], is_run_start, np.isin(
                group_ids, self._boundary_groups
            )

    def _findings(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> dict:
        keys = {name: self._keys[name].take(rows) for name in ROW_KEY}
        return keys | {
            "start": starts,
            "stop": stops,
            "window": pa.nulls(len(rows), pa.binary()),
        }


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    values = utf8_values(rows["text"])
    texts = TextBatch(values)
    starts, stops = _merge_spans(texts, rows["spans"])
    text_indices = texts.text_at(starts)
    span_counts = np.bincount(text_indices, minlength=len(texts))
    for text_index, first_span in zip(*np.unique(text_indices, return_index=True)):
        span_slice = slice(first_span, first_span + span_counts[text_index])
        gap_starts = np.append(texts.starts[text_index], stops[span_slice])
        values[text_index] = b"".join(
            texts.cut(
                gap_starts, np.append(starts[span_slice], texts.stops[text_index])
            )
        )
    text_starts = texts.starts[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": texts.sizes,
        "spans": to_list_array(spans, span_counts),
        "kept": values,
    }


def _merge_spans(
    texts: TextBatch, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's overlapping spans and return them as batch-relative offsets."""
    text_starts = texts.starts[
        counts_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    ]
    text_stops = texts.stops[texts.text_at(text_starts)]
    starts, stops = (
        text_starts + field.to_numpy() for field in spans.flatten().flatten()
    )
    return merge_spans(np.minimum(starts, text_stops), np.minimum(stops, text_stops))
