"""Tests for the prefix-tree Jaccard similarity join against a brute-force all-pairs reference."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from pegledger.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from pegledger.llm.prefix_tree import OrderedSet, PrefixTree
from pegledger.llm.queries import near_duplicates
from tests.compare import assert_same_rows, plan_of, rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    table_rows,
    split_words,
)


def connected_components(sets, threshold):
    """Return, for each set, the indices in its connected component of the similarity graph."""
    components = [{index} for index in range(len(sets))]
    for a, b in combinations(range(len(sets)), 2):
        overlap = components[a] is not components[b] and len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return components


def shingles(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    count = max(len(words) - shingle_size + 1, bool(words))
    return {b" ".join(words[i : i + shingle_size]) for i in range(count)}


def brute_force_clusters(data, shingle_size, threshold):
    sets = [shingles(row[1], shingle_size) for row in data]
    for row, shingle_set, component in zip(
        data, sets, connected_components(sets, Fraction(str(threshold)))
    ):
        ids = [data[index][0] for index in component if data[index][0] is not None]
        yield row[0], len(shingle_set), min(ids, default=None)


def assert_matches_brute_force(spark, data, shingle_size, threshold, **options):
    result = find_near_duplicate_groups(
        documents(spark, data), shingle_size, threshold, **options
    )
    actual = rows(result, "doc_id", "n_shingles", "component_id")
    assert_same_rows(actual, brute_force_clusters(data, shingle_size, threshold))


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        max_size=25,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
)
def test_prefix_tree_components_match_brute_force(set_specs, threshold):
    sets = [
        grams | {(n, k) for k in range(n_unique)}
        for n, (grams, n_unique) in enumerate(set_specs)
    ]
    tree = PrefixTree(threshold)
    tree.add_all(
        OrderedSet(len(sets[n]), n, sorted(set_specs[n][0])) for n in range(len(sets))
    )
    component_ids = [tree.component(label) for label in range(len(sets))]
    components = [
        {n for n, other in enumerate(component_ids) if other == cid}
        for cid in component_ids
    ]
    assert components == connected_components(sets, threshold)


def test_sample_matches_brute_force(spark, sample_dir):
    data = table_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        rows(near_duplicates(spark, sample_dir)), brute_force_clusters(data, 4, 0.85)
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words, other_words = (prose(Random(seed), 23).split() for seed in (1, 2))
    at_threshold = [(50, " ".join(words)), (51, " ".join(words[:20]))]
    below_threshold = [
        (52, " ".join(other_words[:22])),
        (53, " ".join(other_words[:19])),
    ]
    assert_matches_brute_force(
        spark, edge_case_rows() + at_threshold + below_threshold, 4, 0.85
    )


def test_large_clusters_chains_and_templates_are_exact_with_small_blocks(spread_spark):
    rng = Random(3)
    dense_base, sparse_base, template, chain_text = (prose(rng, 120) for _ in range(4))
    texts = [apply_random_edits(rng, dense_base, rng.randint(0, 2)) for _ in range(150)]
    texts += [
        apply_random_edits(rng, sparse_base, rng.randint(1, 4)) for _ in range(60)
    ]
    texts += [f"{template} {prose(rng, rng.randint(10, 28))}" for _ in range(60)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(40)]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spread_spark, list(enumerate(texts)), 5, 0.8, block_load=9000
    )


def test_links_are_counted_once_across_cells(spread_spark):
    rng = Random(4)
    dense_base, template, chain_text = (prose(rng, 120) for _ in range(3))
    texts = [apply_random_edits(rng, dense_base, rng.randint(0, 3)) for _ in range(70)]
    texts += [f"{template} {prose(rng, rng.randint(5, 28))}" for _ in range(30)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(20)]
    data = [*edge_case_rows(), *enumerate(texts, 100)]
    sets = [shingles(row[1], 5) for row in data]
    similarities = [[] for _ in data]
    for a, b in combinations(range(len(data)), 2):
        overlap = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - overlap
        if overlap and 5 * overlap >= 4 * union_size:
            similarities[a].append(overlap / union_size)
            similarities[b].append(overlap / union_size)
    expected = [
        (row[0], len(scores), max(scores, default=None))
        for row, scores in zip(data, similarities)
    ]
    result = find_near_duplicate_groups(
        documents(spread_spark, data), block_load=9000, count_links=True
    )
    assert_same_rows(rows(result, "doc_id", "n_links", "best_similarity"), expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    data = edge_case_rows()
    docs = documents(spark, data)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    case_variant_idx = 4
    duplicate_row_idx = 9
    null_id_copy_idx = 13
    del data[null_id_copy_idx], data[duplicate_row_idx], data[case_variant_idx]
    assert_same_rows(rows(deduplicated, "doc_id", "text", "source"), data)


def test_tie_break_for_duplicate_id_and_text_is_order_independent(spark):
    duplicate_text, unique_text = (prose(Random(seed), 30) for seed in (1, 2))
    data = [
        *((1, duplicate_text, source) for source in ("a", None, "b", "c")),
        (2, unique_text, "a"),
    ]
    results = []
    for input_rows in (data, data[::-1]):
        docs = documents(spark, input_rows).withColumn(
            "tags", create_map(lit("in"), "source")
        )
        deduplicated = drop_near_duplicates(docs)
        assert deduplicated.dtypes == docs.dtypes
        results.append(rows(deduplicated, "doc_id", "source"))
    assert results[0] == results[1] and [doc_id for doc_id, _ in results[0]] == [1, 2]
    assert not re.search(r"hashpartitioning\(doc_id#\w+, text#", plan_of(deduplicated))


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
    assert (
        rows(find_near_duplicate_groups(documents(spark, []), count_links=True)) == []
    )
