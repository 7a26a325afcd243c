"""A cache of token ids for text pieces that a task has already seen.

Flat arrays hold three times as many pieces as a dictionary of the same size, and support batch
lookups without creating a Python object per piece.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pegledger.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    from_binary_array,
    to_list_array,
    concat_ranges,
)
from pegledger.llm.texts import TextBatch

# Space preallocated per piece, on average.
_SLOTS_EACH, _BYTES_EACH, _IDS_EACH = 3, 12, 6


class PieceCache:
    """A fixed-memory cache of up to `capacity` pieces and their token ids.

    Each piece hashes to two candidate slots. The hash only selects the slots: a cache hit requires
    the bytes to match. Entry 0 is the empty piece, and is the sentinel for a cache miss.
    """

    def __init__(self, capacity: int, highest_id: int):
        self._slots = np.zeros(_SLOTS_EACH * capacity, np.int32)
        self._bytes = np.zeros(_BYTES_EACH * capacity, np.uint8)
        self._ids = np.zeros(_IDS_EACH * capacity, np.min_scalar_type(highest_id))
        self._byte_bounds = np.zeros(capacity + 2, np.int64)
        self._id_bounds = np.zeros(capacity + 2, np.int32)
        self._entries = 1

    def get(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each piece's ids, or an empty list on a cache miss. Pieces must be non-empty."""
        cached_pieces = to_binary_array(
            self._bytes, self._byte_bounds[: self._entries + 1]
        )
        entries = np.zeros(len(pieces), np.int32)
        for slots in self._slots_of(pieces):
            missing = np.flatnonzero(entries == 0)
            candidates = self._slots[slots[missing]]
            is_hit = pc.equal(cached_pieces.take(candidates), pieces.take(missing))
            entries[missing] = candidates * is_hit.to_numpy(zero_copy_only=False)
        starts = self._id_bounds[entries]
        counts = self._id_bounds[entries + 1] - starts
        return to_list_array(
            self._ids[concat_ranges(starts, counts)].astype(np.uint32), counts
        )

    def add(self, pieces: pa.LargeBinaryArray, ids: pa.ListArray) -> None:
        """Cache new pieces. If they do not fit, skip them and evict entries for future batches."""
        data, byte_offsets = from_binary_array(pieces)
        start = self._entries
        stop = self._entries + len(pieces)
        byte_offsets = self._byte_bounds[start] + byte_offsets
        id_offsets = self._id_bounds[start] + counts_to_offsets(
            ids.value_lengths().to_numpy()
        )
        if (
            stop >= len(self._id_bounds)
            or byte_offsets[-1] > len(self._bytes)
            or id_offsets[-1] > len(self._ids)
        ):
            self._forget_latest()
            return
        self._bytes[byte_offsets[0] : byte_offsets[-1]] = data
        self._ids[id_offsets[0] : id_offsets[-1]] = ids.flatten().to_numpy()
        self._byte_bounds[start : stop + 1] = byte_offsets
        self._id_bounds[start : stop + 1] = id_offsets
        self._entries = stop

        # Use a free slot if there is one; otherwise replace the newer of the two entries.
        slot_a, slot_b = self._slots_of(pieces)
        entry_a = self._slots[slot_a]
        entry_b = self._slots[slot_b]
        use_slot_a = (entry_a == 0) | ((entry_b > 0) & (entry_a > entry_b))
        self._slots[np.where(use_slot_a, slot_a, slot_b)] = np.arange(start, stop)

    def _forget_latest(self) -> None:
        """Evict the newest quarter of the entries, since frequent pieces tend to be seen early."""
        self._entries -= self._entries // 4
        self._slots[self._slots >= self._entries] = 0

    def _slots_of(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        data, offsets = from_binary_array(pieces)
        texts = TextBatch([data.tobytes()])
        hashes = texts.hashes(texts.starts[0] + offsets[:-1], np.diff(offsets))
        return hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)
