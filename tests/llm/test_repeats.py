"""Tests for substring deduplication against a brute-force sliding-window count."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pegledger.llm.queries import repeated_passages
from pegledger.llm.repeats import WINDOWS_PER_CHUNK, remove_duplicate_substrings
from pegledger.llm.suffix_sort import find_anchored_spans, multikey_quicksort
from pegledger.llm.texts import TextBatch
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    table_rows,
)

ALPHABET = [b"a", b"b", b"\x00", b"\xff", b"\n", b"a" * 70]
SMALL_ALPHABET_TEXTS = st.lists(st.sampled_from(ALPHABET)).map(b"".join)


def brute_force_remove_repeats(data, window_size):
    """Yield (ID, removed span starts, removed span stops, remaining bytes) for each row."""
    texts = [(row[1] or "").encode() for row in data]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for row, text in zip(data, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                removed[i : i + window_size] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield row[0], bounds[::2], bounds[1::2], np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, data, window_size, **options):
    result = remove_duplicate_substrings(documents(spark, data), window_size, **options)
    actual = rows(result, "doc_id", "spans.start", "spans.stop", "kept")
    assert_same_rows(actual, brute_force_remove_repeats(data, window_size))


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_TEXTS, max_size=40))
def test_multikey_quicksort_sorts_and_finds_equal_runs(values):
    texts = TextBatch(values)
    order, is_run_start = multikey_quicksort(
        texts, texts.starts, texts.sizes, np.arange(len(values)) == 0
    )
    expected = sorted(values)
    assert [values[index] for index in order] == expected
    assert is_run_start.tolist() == [
        a != b for a, b in zip(expected, [None, *expected])
    ]


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_TEXTS), st.integers(1, 90))
def test_spans_cover_each_window_once_with_consistent_anchors(values, window_size):
    texts = TextBatch(values)
    anchor_offsets = {}
    seen = []
    for start, stop, anchor in zip(
        *find_anchored_spans(texts, window_size, (window_size + 1) // 2)
    ):
        for i in range(start, stop - window_size + 1):
            seen.append(i)
            assert (
                anchor_offsets.setdefault(texts.data[i : i + window_size], anchor - i)
                == anchor - i
            )
    window_starts = map(range, texts.starts, texts.stops - window_size + 1)
    assert seen == [i for starts in window_starts for i in starts]


def test_sample_matches_brute_force(spark, sample_dir):
    data = table_rows(sample_dir, "documents", "doc_id", "text")
    sizes = [len(text.encode()) for _, text in data]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(starts),
            sha256(remaining).hexdigest(),
        )
        for size, (doc_id, starts, _, remaining) in zip(
            sizes, brute_force_remove_repeats(data, 200)
        )
    ]
    assert_same_rows(rows(repeated_passages(spark, sample_dir)), expected)


def test_handles_edge_case_rows(spread_spark):
    assert_matches_brute_force(spread_spark, edge_case_rows(), 200)


def test_respects_minimum_length_and_document_boundaries(spark):
    text = prose(Random(1), 400).replace("é", "z")
    below_minimum = text[:199]
    at_minimum = text[300:500]
    split_text = text[600:900]
    texts = [f"1{below_minimum}2", f"3{below_minimum}4", f"5{at_minimum}6", at_minimum]
    texts += [split_text, split_text[:150], split_text[150:], "y" * 200, "z" * 201]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)


def test_finds_duplicates_across_chunk_boundaries(spark):
    text = prose(Random(3), 40_000).replace("é", "z")
    copies = [text[i : i + 200] for i in (WINDOWS_PER_CHUNK - 1, 2 * WINDOWS_PER_CHUNK)]
    assert_matches_brute_force(
        spark, list(enumerate([text, *copies, "x" * 300_000])), 200
    )


def test_finds_frequent_substring_across_buckets(spread_spark):
    rng = Random(2)
    common = prose(rng, 20)
    contexts = [prose(rng, 4) for _ in range(25)]
    template = "{} {} " + common + " {} {}"
    texts = [template.format(*rng.choices(contexts, k=4)) for _ in range(300)]
    original = prose(rng, 200)
    texts += [apply_random_edits(rng, original, 12) for _ in range(30)]
    assert_matches_brute_force(
        spread_spark, list(enumerate(texts)), 200, bucket_suffixes=60
    )


@pytest.mark.parametrize("size", [1, 13])
def test_handles_short_windows_over_small_alphabet(spark, size):
    rng = Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "c"])), size, bucket_suffixes=200
    )


def test_splitting_multibyte_character_produces_valid_utf8(spark):
    docs = documents(spark, [(1, "shared éa"), (2, "shared èb")])
    assert rows(remove_duplicate_substrings(docs, 5), "text") == [
        ("\ufffda",),
        ("\ufffdb",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(documents(spark, []))) == []
