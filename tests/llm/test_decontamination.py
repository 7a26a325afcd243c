"""Tests for sliding-window SimHash, the Hamming index and benchmark decontamination."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from pegledger.llm.benchmark_index import BenchmarkIndex, MatchCriteria
from pegledger.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from pegledger.llm.queries import benchmark_leaks
from pegledger.llm.simhash import HammingIndex, SlidingFingerprints
from tests.compare import assert_same_rows, create_df, plan_of, rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    table_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def similarity(left_words, right_words):
    left, right = (
        Counter(zip(*(words[i:] for i in range(5))))
        for words in (left_words, right_words)
    )

    def total_weight(shingles):
        return sum(
            len("".join(shingle).encode()) * count
            for shingle, count in shingles.items()
        )

    return total_weight(left & right) / total_weight(left | right)


@pytest.mark.parametrize("size", [1, 8, 255, 300])
def test_sliding_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    features[400:800] = features[0]
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        bits[start : start + size].sum(axis=0) * 2 > size
        for start in range(1001 - size)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    assert (
        SlidingFingerprints(features, size).of_size(size).tolist() == expected.tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    noise = np.packbits(rng.random((5000, 64)) < 0.08).view(np.uint64)
    queries = rng.choice(fingerprints, 5000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        set(zip(*HammingIndex(fingerprints, radius).search(queries)))
        == set(zip(*expected))
        != set()
    )


def test_finds_verbatim_items_of_varying_length_in_long_text():
    rng = Random(1)
    items = [prose(rng, length) for length in [*range(5, 80), 300, 9000]]
    text = " ".join(f"{prose(rng, 150)} {item}" for item in items)
    index = BenchmarkIndex([item.encode() for item in items], MatchCriteria())
    _, item_indices, word_offsets, similarities = index.search([text.encode()])
    assert (
        item_indices.tolist() == list(range(len(items))) and (similarities == 1).all()
    )
    words = text.split()
    assert [words[offset] for offset in word_offsets] == [
        item.split()[0] for item in items
    ]


def test_finds_most_near_duplicate_items_with_exact_similarity():
    rng = Random(2)
    items = [prose(rng, rng.randint(60, 120)) for _ in range(200)]
    texts = [
        f"{prose(rng, 30)} {apply_random_edits(rng, item, 1)} {prose(rng, 30)}"
        for item in items
    ]
    index = BenchmarkIndex([item.encode() for item in items], MatchCriteria())
    matches = list(zip(*index.search([text.encode() for text in texts])))
    assert len(matches) >= 0.95 * len(items)
    for text_index, item_index, start, score in matches:
        item_words = tokenize(items[item_index])
        assert text_index == item_index
        assert score == pytest.approx(
            similarity(
                tokenize(texts[text_index])[start : start + len(item_words)], item_words
            )
        )


def test_sample_leak_counts_match_substring_search(spark, sample_dir):
    items = [
        " ".join(tokenize(text))
        for (text,) in table_rows(sample_dir, "benchmark", "text")
    ]
    docs = table_rows(sample_dir, "documents", "doc_id", "text")
    texts = [(doc_id, " ".join(tokenize(text))) for doc_id, text in docs]
    expected = [(doc_id, sum(item in text for item in items)) for doc_id, text in texts]
    assert any(count for _, count in expected)
    assert_same_rows(
        rows(benchmark_leaks(spark, sample_dir), "doc_id", "n_items"), expected
    )


def test_handles_edge_case_rows_and_items_without_false_positives(spread_spark):
    item = prose(Random(3), 32)
    words, data = item.split(), edge_case_rows()
    reformatted_row = (60, ",\n".join(words).upper(), "a")
    same_fingerprint_row = (61, " ".join(sorted(words)), "a")
    split_item_rows = [(62, " ".join(words[:16]), "a"), (63, " ".join(words[16:]), "a")]
    long_text_row = data[6]
    duplicate_row = data[9]
    null_id_row = data[12]
    items = [
        (1, item),
        (1, item),
        (None, long_text_row[1][-400:]),
        (3, duplicate_row[1]),
    ]
    items += [(4, null_id_row[1]), (5, None), (6, ""), (7, "one")]
    data += [reformatted_row, same_fingerprint_row, *split_item_rows]
    docs = documents(spread_spark, data)
    benchmark = create_df(spread_spark, items, ITEM_SCHEMA)

    contaminated_rows = (reformatted_row, long_text_row, duplicate_row, null_id_row)
    flags = rows(flag_contaminated(docs.coalesce(1), benchmark), "doc_id", "n_items")
    assert_same_rows(flags, [(row[0], int(row in contaminated_rows)) for row in data])
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        rows(clean_df, "doc_id", "text", "source"),
        [r for r in data if r not in contaminated_rows],
    )


def test_benchmark_over_broadcast_limit_is_searched_in_chunks(spark):
    items = list(enumerate(prose(Random(seed), 20) for seed in range(9)))
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    matches_df = find_benchmark_items(
        documents(spark, items), benchmark, part_bytes=500
    )
    assert rows(matches_df, "doc_id", "item_id") == [(i, i) for i in range(9)]


def test_drop_contaminated_avoids_shuffle_with_many_matches(spread_spark):
    data = list(enumerate(prose(Random(seed), 20) for seed in range(12)))
    docs = documents(spread_spark, data)
    benchmark = create_df(spread_spark, data[:9], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs, benchmark)
    assert not re.search("Exchange|Join", plan_of(clean_df))
    assert rows(clean_df, "doc_id", "text") == data[9:]
    assert rows(drop_contaminated(docs, benchmark, part_bytes=500)) == rows(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    data = [(1, prose(Random(0), 20))]
    assert (
        rows(
            flag_contaminated(documents(spark, []), create_df(spark, data, ITEM_SCHEMA))
        )
        == []
    )
    flags_df = flag_contaminated(
        documents(spark, data), create_df(spark, [], ITEM_SCHEMA)
    )
    assert rows(flags_df) == [(1, False, 0, 0)]
    assert (
        rows(
            drop_contaminated(documents(spark, []), create_df(spark, data, ITEM_SCHEMA))
        )
        == []
    )
    clean_df = drop_contaminated(
        documents(spark, data), create_df(spark, [], ITEM_SCHEMA)
    )
    assert rows(clean_df, "doc_id", "text") == data
