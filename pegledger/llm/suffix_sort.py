"""Minimizer-based suffix selection and in-memory suffix sorting within a single task."""

from typing import NamedTuple

import numpy as np

from pegledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from pegledger.llm.texts import TextBatch

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_DIGIT_BYTES = 7


class AnchoredSpans(NamedTuple):
    """Byte spans of a text batch, where all windows within a span share the same anchor."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def find_anchored_spans(
    texts: TextBatch, window_size: int, prefix_len: int
) -> AnchoredSpans:
    """Assign every window of `window_size` bytes within a text to exactly one span.

    A window's anchor is its minimizer: the leftmost position with the lowest k-gram hash among
    those at least `prefix_len` bytes from the window's end. It depends only on the window's content,
    so identical windows have anchors at the same offset, and the suffixes there share a prefix.
    """
    if not (texts.sizes >= window_size).any():
        return AnchoredSpans(*np.zeros((3, 0), np.int64))
    change_points, anchors = _find_minimizers(
        texts, window_size - prefix_len + 1, min(prefix_len, 8)
    )
    window_stops = np.maximum(texts.stops - window_size + 1, texts.starts)
    boundaries = np.sort(
        np.concatenate([change_points[1:], texts.starts, window_stops])
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    is_valid = (starts < stops) & (starts < window_stops[texts.text_at(starts)])
    starts, stops = starts[is_valid], stops[is_valid]
    return AnchoredSpans(
        starts,
        stops + window_size - 1,
        anchors[change_points.searchsorted(starts, "right") - 1],
    )


def multikey_quicksort(
    texts: TextBatch, starts: np.ndarray, sizes: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort byte spans lexicographically within each run marked by `is_run_start`.

    Returns the sort indices and a mask marking where each run of equal spans starts in that order.

    Uses Bentley and Sedgewick's three-way partitioning, one digit at a time: only the partition
    equal to the pivot advances to the next digit. Each iteration is vectorized across all
    unfinished runs, and first skips each run's common prefix.
    """
    order = np.arange(len(starts))
    is_run_start = is_run_start.copy()
    depths = np.zeros(len(starts), np.int64)
    rng = np.random.default_rng(0)
    active = np.flatnonzero(duplicate_mask(is_run_start))
    while len(active):
        run_starts = np.flatnonzero(is_run_start[active])
        run_lengths = np.diff(run_starts, append=len(active))
        run_ids = counts_to_parent_indices(run_lengths)
        span_ids = order[active]
        pivots = (run_starts + rng.integers(run_lengths))[run_ids]

        positions = starts[span_ids] + depths[span_ids]
        remaining = sizes[span_ids] - depths[span_ids]
        prefix_lengths = np.minimum(
            texts.shared_bytes(positions, positions[pivots]), remaining
        )
        skipped = np.minimum.reduceat(prefix_lengths, run_starts)[run_ids]
        digits = _read_sort_keys(texts, positions + skipped, remaining - skipped)
        buckets = (digits >= digits[pivots]).astype(np.int64) + (
            digits > digits[pivots]
        )
        depths[span_ids] += skipped + _DIGIT_BYTES * (buckets == 1)

        bucket_sizes = np.bincount(3 * run_ids + buckets, minlength=3 * len(run_starts))
        bucket_starts = counts_to_offsets(bucket_sizes)[:-1]
        permutation = np.empty(len(active), np.int64)
        for bucket in range(3):
            permutation[
                concat_ranges(bucket_starts[bucket::3], bucket_sizes[bucket::3])
            ] = np.flatnonzero(buckets == bucket)
        order[active] = span_ids[permutation]
        is_run_start[active[bucket_starts[bucket_sizes > 0]]] = True
        is_exhausted = (buckets == 1) & (remaining - skipped <= _DIGIT_BYTES)
        active = active[
            duplicate_mask(is_run_start[active]) & ~is_exhausted[permutation]
        ]
    return order, is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run of two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def _read_sort_keys(
    texts: TextBatch, positions: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Read the next seven bytes as a big-endian key whose low byte encodes whether the span ends."""
    length_tag = np.minimum(remaining, _DIGIT_BYTES + 1).view(np.uint64)
    return (
        texts.load(positions, np.minimum(remaining, _DIGIT_BYTES)).byteswap()
        | length_tag
    )


def _find_minimizers(
    texts: TextBatch, num_grams: int, gram_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the minimizer of `num_grams` k-grams changes, and its new positions."""
    change_points, anchors = [], []
    for chunk_start in range(0, len(texts.octets) - num_grams + 1, _CHUNK_SIZE):
        grams = texts.octets[
            chunk_start : chunk_start + _CHUNK_SIZE + num_grams - 1
        ] << 8 * (8 - gram_bytes)
        min_hashes = (grams ^ (grams >> 29)) * GOLDEN_RATIO_64 & ~_POSITION_MASK
        min_hashes |= np.arange(chunk_start, chunk_start + len(grams), dtype=np.uint64)
        width = 1
        while width < num_grams:
            step = min(width, num_grams - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        change_points.append(chunk_start + run_starts)
        anchors.append((min_hashes[run_starts] & _POSITION_MASK).view(np.int64))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    is_new_anchor = run_start_mask(anchors)
    return change_points[is_new_anchor], anchors[is_new_anchor]
