"""Text batches stored as one contiguous byte array, for vectorized word splitting and hashing."""

import re
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pegledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    to_binary_array,
    counts_to_parent_indices,
    concat_ranges,
    mix64,
)

# Two definitions of a word, valid as both Python and Spark regexes: a run without ASCII whitespace,
# and a run of lowercase letters, digits and non-ASCII characters.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

STRIDE = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each string in a column. Nulls become empty byte strings."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class TextBatch:
    """Byte strings concatenated into `data`, with a newline before and after each."""

    def __init__(self, values: Sequence[bytes]):
        self.data = b"\n".join([b"", *values, b"\n" * STRIDE])
        self.sizes = np.fromiter(map(len, values), np.int64, len(values))
        self.starts = counts_to_offsets(self.sizes + 1)[:-1] + 1
        self.stops = self.starts + self.sizes
        self.bytes = np.frombuffer(self.data, np.uint8)
        # Overlapping uint64 view of the eight bytes starting at each position.
        self.octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def __len__(self) -> int:
        return len(self.sizes)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last text that starts at or before each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        return [
            self.data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian integer."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span. Spans must be non-empty."""
        chunk_counts = (sizes + 7) >> 3
        offsets = 8 * concat_ranges(0, chunk_counts)
        remaining = np.repeat(sizes, chunk_counts) - offsets
        terms = (
            self.load(np.repeat(starts, chunk_counts) + offsets, remaining)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.add.reduceat(mix64(terms), counts_to_offsets(chunk_counts)[:-1])

    def shared_bytes(self, starts: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at `STRIDE - 1`."""
        windows = sliding_window_view(self.bytes, STRIDE)
        is_mismatch = windows[starts] != windows[other_starts]
        is_mismatch[:, -1] = True
        return is_mismatch.argmax(axis=1)

    def equal(
        self, starts: np.ndarray, other_starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compare the spans of the given sizes at `starts` and `other_starts` for byte equality."""
        is_equal = np.ones(len(starts), bool)
        for offset in range(0, sizes.max(initial=0), 8):
            active = np.flatnonzero(is_equal & (sizes > offset))
            remaining = sizes[active] - offset
            left, right = (
                self.load(pos[active] + offset, remaining)
                for pos in (starts, other_starts)
            )
            is_equal[active] = left == right
        return is_equal


class WordBatch:
    """A batch of texts split into words, with ASCII letters lowercased.

    `pattern` must be one repeated character class that treats all non-ASCII characters the same.
    """

    def __init__(self, values: Sequence[bytes], pattern: str):
        self._texts = TextBatch([value.lower() for value in values])
        self._inside = np.frombuffer(
            self._texts.data.translate(_build_word_byte_table(pattern)), bool
        )
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.sizes = boundaries[1::2] - self._starts
        self.bounds = np.append(
            np.searchsorted(self._starts, self._texts.starts), len(self.sizes)
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._texts.hashes(self._starts, self.sizes)

    def column(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self._texts.bytes[self._inside], counts_to_offsets(self.sizes)
        )


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash the `shingle_size` words starting at each position, zero-padding past the end."""
    padded = np.append(word_hashes, np.zeros(shingle_size - 1, np.uint64))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    return mix64(hashes)


@cache
def _build_word_byte_table(pattern: str) -> bytes:
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))
