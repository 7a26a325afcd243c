"""Sliding-window SimHash fingerprints and Hamming distance search."""

from itertools import combinations

import numpy as np

from pegledger.llm.arrays import counts_to_offsets, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16


class SlidingFingerprints:
    """Computes the 64-bit SimHash of every sliding window over a sequence of feature hashes.

    Bit counts are stored as prefix sums, so a window of any size costs one subtraction. Several
    counters are packed into each machine word. Their carries cancel in the subtraction as long as a
    window's counts fit the counter type, which is why `max_window_size` must be known up front.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(np.append(np.uint64(0), features).view(np.uint8)).reshape(
            -1, 64
        )
        self._totals = np.cumsum(
            bits.astype(self._counter, copy=False).view(np.uint64), axis=0
        )

    def of_size(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every full window of `window_size` features."""
        counts = (self._totals[window_size:] - self._totals[:-window_size]).view(
            self._counter
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance `radius` of a query.

    Uses multi-index hashing (Norouzi et al., 2012) with four blocks. If two fingerprints differ in
    at most `radius` bits, at least one block differs in at most `radius // 4`. Each block's table
    indexes a fingerprint under every value within that distance, so one lookup per block suffices.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = [
            sum(1 << bit for bit in bits)
            for distance in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), distance)
        ]
        self._tables = []
        for block_values in _split_fingerprints(fingerprints):
            keys = (block_values[:, None] ^ np.array(flip_masks, np.uint16)).ravel()
            counts = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matching pairs. Pairs may be repeated."""
        pairs = []
        for block_values, (is_occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(block_values))
            keys = block_values[query_indices].astype(np.int64)
            counts = offsets[keys + 1] - offsets[keys]
            query_indices = np.repeat(query_indices, counts)
            candidates = entries[concat_ranges(offsets[keys], counts)]
            is_match = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                <= self._radius
            )
            pairs.append((query_indices[is_match], candidates[is_match]))
        return tuple(np.concatenate(index_arrays) for index_arrays in zip(*pairs))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
