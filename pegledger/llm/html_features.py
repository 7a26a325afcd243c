"""Build a feature vector for each block of a page from its tag path, words and layout."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from pegledger.llm.html_blocks import NAME_BITS, ROLE_BITS, Block
from pegledger.llm.texts import WORD_PATTERN, WordBatch

WORD_BUCKETS = 64

_NUM_LAYOUT_FEATURES = 15


def extract_block_features(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the number of blocks in each page."""
    blocks = list(chain.from_iterable(pages))
    words = WordBatch([block.text.encode() for block in blocks], WORD_PATTERN)
    layout = np.array(
        [row for page in pages for row in _layout_features(page)]
    ).reshape(-1, _NUM_LAYOUT_FEATURES)
    features = (
        _path_features(blocks),
        _hashed_word_features(words),
        layout,
        np.log1p(words.counts)[:, None] / 2 - 1,
    )
    lengths = np.array([len(page) for page in pages], np.int64)
    return np.concatenate(features, axis=1, dtype=np.float32), lengths


def _path_features(blocks: Sequence[Block]) -> np.ndarray:
    """Unpack the `path`, `names` and `roles` bitmasks of each block's element into features."""
    masks = np.array(
        [(b.element.path, b.element.names, b.element.roles) for b in blocks], "<u8"
    )
    num_bits = 2 * NAME_BITS + len(ROLE_BITS)
    return np.unpackbits(
        masks.reshape(-1, 3).view(np.uint8), 1, num_bits, bitorder="little"
    )


def _hashed_word_features(words: WordBatch) -> np.ndarray:
    """Return the fraction of each block's words in each hash bucket."""
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).view(
        np.int64
    )
    weights = 1 / words.counts[words.owners]
    return np.bincount(flat_indices, weights, len(words.counts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )


def _layout_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's link density, punctuation, position, ancestor text and role features."""
    max_parent_chars = (
        max((block.element.parent.prose for block in page), default=0) or 1
    )
    chars_by_container = Counter()
    for block in page:
        chars_by_container[block.element.fence] += len(block.text) - block.link_chars
    total_chars = chars_by_container.total() or 1
    prev_depth = 0
    for index, (text, element, link_chars, ancestor_depth) in enumerate(page):
        parent = element.parent
        yield (
            2 * link_chars / len(text),
            text[-1] in ".!?",
            2 * ("©" in text),
            min(prev_depth - ancestor_depth, 4) / 2,
            min(element.depth - ancestor_depth, 4) / 2,
            prev_depth - ancestor_depth <= 1 and element.depth - ancestor_depth <= 1,
            parent.prose / max_parent_chars,
            parent.prose == max_parent_chars,
            (parent.parent or parent).prose / max_parent_chars,
            index / len(page),
            index == len(page) - 1,
            # A boilerplate role is a strong signal, unless its element wraps the whole page.
            3 * bool(element.fence and chars_by_container[None]),
            bool(element.fence and not chars_by_container[None]),
            chars_by_container[element.fence] / total_chars,
            3 * bool(not element.fence and element.path & ROLE_BITS["content"]),
        )
        prev_depth = element.depth
