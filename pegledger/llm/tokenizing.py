"""Batch encoding of texts into token ids using a `tokenizers` JSON definition."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pegledger.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    from_binary_array,
    to_list_array,
)
from pegledger.llm.piece_cache import PieceCache

# About 64 MB per worker, assuming two-byte token ids.
PIECE_CACHE_CAPACITY = 1_400_000

_PIECE_BATCH_SIZE = 256
_SPACE = ord(" ")
# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts in full. Adds no special tokens and treats any in the input as plain text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        return self._run([text.decode() for text in texts], is_pretokenized=False)

    def _run(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, _sizes(encodings)


class PieceEncoder(Encoder):
    """A caching encoder for plain byte-level BPE that produces the same ids several times faster.

    Such a tokenizer never merges a character with the whitespace after it, or a letter with a comma
    or period. Texts are split at those boundaries, and each distinct piece is tokenized only once.
    """

    def __init__(self, definition: str, cache_capacity: int = PIECE_CACHE_CAPACITY):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = _sizes(list(vocabulary))
        self._cache = PieceCache(cache_capacity, len(self._token_bytes) - 1)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data = b"".join(texts)
        text_offsets = counts_to_offsets(_sizes(texts))
        is_boundary = _word_boundary_mask(np.frombuffer(data + b" ", np.uint8))
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        id_offsets = ids.offsets.to_numpy()[piece_offsets.searchsorted(text_offsets)]
        return ids.flatten().to_numpy(), np.diff(id_offsets)

    def _ids_of(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Look up the token ids of distinct pieces, running the tokenizer on cache misses."""
        cached_ids = self._cache.get(pieces)
        is_miss = cached_ids.value_lengths().to_numpy() == 0
        if not is_miss.any():
            return cached_ids
        data, offsets = from_binary_array(pieces)
        first_byte = data[offsets[:-1]]
        last_byte = data[offsets[1:] - 1]
        is_word = (first_byte == _SPACE) & (last_byte > _SPACE) & (last_byte < 0x80)
        word_indices = np.flatnonzero(is_miss & is_word)
        miss_indices = np.append(word_indices, np.flatnonzero(is_miss & ~is_word))
        new_ids = self._learn(pieces.take(miss_indices), len(word_indices))
        indices = np.arange(len(pieces))
        indices[miss_indices] = len(pieces) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _learn(self, pieces: pa.LargeBinaryArray, num_words: int) -> pa.ListArray:
        """Encode and cache new pieces.

        The first `num_words` are concatenated for speed, since the tokenizer splits them again.
        """
        data, offsets = from_binary_array(pieces)
        joined_words = to_binary_array(
            data, np.append(offsets[:num_words:_PIECE_BATCH_SIZE], offsets[num_words])
        )
        batches = chain(
            batched(_to_strings(joined_words), 1),
            batched(_to_strings(pieces[num_words:]), _PIECE_BATCH_SIZE),
        )
        ids = np.concatenate(
            [self._run([batch], is_pretokenized=True)[0] for batch in batches]
        )
        new_ids = to_list_array(
            ids,
            np.diff(counts_to_offsets(self._token_bytes[ids]).searchsorted(offsets)),
        )
        self._cache.add(pieces, new_ids)
        return new_ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the fastest encoder that exactly matches a tokenizer. Cached per worker across tasks."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    return PieceEncoder(definition) if is_plain_byte_bpe else Encoder(definition)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines after a visible character, and commas and periods after a-z."""
    is_boundary = (data == _SPACE) | (data == ord("\n"))
    is_boundary[:2] = False
    positions = np.flatnonzero(is_boundary)
    prev_byte = data[positions - 1]
    second_prev_byte = data[positions - 2]
    is_boundary[positions] = (prev_byte > _SPACE) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, _UNICODE_SPACE_BYTES)
    )
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_boundary


def _sizes(values: Sequence) -> np.ndarray:
    return np.fromiter(map(len, values), np.int64, len(values))


def _to_strings(pieces: pa.LargeBinaryArray) -> list[str]:
    return pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
