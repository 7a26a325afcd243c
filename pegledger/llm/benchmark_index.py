"""In-memory index of a size-limited benchmark part, for finding its items in document batches."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pegledger.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from pegledger.llm.simhash import HammingIndex, SlidingFingerprints
from pegledger.llm.texts import WORD_PATTERN, WordBatch, shingle_hashes

_WINDOW_BATCH_SIZE = 1 << 15
_SHINGLE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document window to a benchmark item.

    A window is a candidate if its 64-bit fingerprint is within Hamming distance `radius` of the
    item's. The candidate, shifted by up to `slack` words, must then reach `min_similarity`. Exact
    copies have the same fingerprint and are always found. A larger radius finds more edited copies.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    slack: int = 1


class ShingledText:
    """Tokenized texts with the hash and weight of the shingle starting at each word.

    A shingle's weight is the total byte length of its words, so sequences of short, common words
    count for less than sequences of long, distinctive ones.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        self.words = WordBatch(texts, WORD_PATTERN)
        self._width = width
        self.hashes = shingle_hashes(self.words.hashes, width)
        cumulative_bytes = counts_to_offsets(self.words.sizes)
        self.weights = cumulative_bytes[width:] - cumulative_bytes[:-width]

    def within(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and position of each shingle within the given word ranges."""
        counts = np.maximum(stops - starts - self._width + 1, 0)
        return counts_to_parent_indices(counts), concat_ranges(starts, counts)


def window_size(word_count: int) -> int:
    """Truncate an item's word count to its four highest bits, reducing it by less than a ninth.

    This lets items of similar length share one pass over a document. Each item is indexed by both
    its first and its last window of this size.
    """
    dropped_bits = max(word_count.bit_length() - 4, 0)
    return word_count >> dropped_bits << dropped_bits


class BenchmarkIndex:
    """Fingerprint and shingle index of benchmark items. Skips items shorter than one shingle."""

    def __init__(self, texts: Sequence[bytes], criteria: MatchCriteria):
        self._criteria = criteria
        items = ShingledText(texts, criteria.shingle_words)
        words = items.words
        self._lengths = words.counts

        item_idx, positions = items.within(words.bounds[:-1], words.bounds[1:])
        self._keys, key_idx = np.unique(
            _keys(item_idx, items.hashes[positions]), return_inverse=True
        )
        self._key_weights = np.bincount(key_idx, items.weights[positions])
        self._item_weights = np.bincount(item_idx, items.weights[positions], len(texts))

        by_size = defaultdict(list)
        for item in np.flatnonzero(words.counts >= criteria.shingle_words):
            item_hashes = words.hashes[words.bounds[item] : words.bounds[item + 1]]
            size = window_size(len(item_hashes))
            fingerprints = SlidingFingerprints(item_hashes, size).of_size(size)
            by_size[size] += [
                (fingerprints[i], item, i) for i in {0, len(item_hashes) - size}
            ]
        self._by_size = {}
        for size, entries in by_size.items():
            fingerprints, entry_items, offsets = map(np.array, zip(*entries))
            self._by_size[size] = (
                HammingIndex(fingerprints, criteria.radius),
                entry_items,
                offsets,
            )

    def search(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Return the text index, item index, first word and similarity of each pair's best match."""
        docs = ShingledText(texts, self._criteria.shingle_words)
        candidates = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._candidates(docs.words)], axis=1
        )
        doc_idx, item_idx, starts = np.unique(candidates, axis=1)
        doc_starts = docs.words.bounds[doc_idx]
        doc_stops = docs.words.bounds[doc_idx + 1]
        stops = np.minimum(starts + self._lengths[item_idx], doc_stops)
        starts = np.maximum(starts, doc_starts)

        scores = np.zeros(len(item_idx))
        batch_starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(stops - starts)[1:] // _SHINGLE_BATCH_SIZE)
        )
        for batch in np.split(np.arange(len(item_idx)), batch_starts)[1:]:
            scores[batch] = self._similarities(
                docs, item_idx[batch], starts[batch], stops[batch]
            )
        order = np.lexsort((starts, -scores, item_idx, doc_idx))
        best = order[run_start_mask(doc_idx[order], item_idx[order])]
        best = best[scores[best] >= self._criteria.min_similarity]
        return doc_idx[best], item_idx[best], (starts - doc_starts)[best], scores[best]

    def _candidates(self, words: WordBatch) -> Iterator[np.ndarray]:
        """Yield candidates as stacked arrays of text indices, item indices and start positions."""
        max_size = max(self._by_size, default=1)
        slack = self._criteria.slack
        for batch_start in range(0, len(words.hashes), _WINDOW_BATCH_SIZE):
            features = words.hashes[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + max_size - 1
            ]
            sliding = SlidingFingerprints(features, max_size)
            for size, (index, item_idx, offsets) in self._by_size.items():
                windows, entries = index.search(
                    sliding.of_size(size)[:_WINDOW_BATCH_SIZE]
                )
                if len(windows):
                    windows += batch_start
                    doc_idx = words.owners[windows]
                    starts = windows - offsets[entries]
                    is_same_doc = doc_idx == words.owners[windows + size - 1]
                    for shift in range(-slack, slack + 1):
                        yield np.stack([doc_idx, item_idx[entries], starts + shift])[
                            :, is_same_doc
                        ]

    def _similarities(
        self,
        docs: ShingledText,
        item_idx: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of each window and item as shingle multisets."""
        windows, positions = docs.within(starts, stops)
        keys = _keys(item_idx[windows], docs.hashes[positions])
        weights = docs.weights[positions]
        key_idx = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        is_shared = self._keys[key_idx] == keys
        pairs, pair_idx = np.unique(
            windows[is_shared] * len(self._keys) + key_idx[is_shared],
            return_inverse=True,
        )
        pair_windows, pair_key_idx = np.divmod(pairs, len(self._keys))
        min_weights = np.minimum(
            np.bincount(pair_idx, weights[is_shared]), self._key_weights[pair_key_idx]
        )
        intersection = np.bincount(pair_windows, min_weights, len(item_idx))
        total_weights = (
            np.bincount(windows, weights, len(item_idx)) + self._item_weights[item_idx]
        )
        return intersection / (total_weights - intersection)


def _keys(item_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes ^ mix64(item_idx.astype(np.uint64))
