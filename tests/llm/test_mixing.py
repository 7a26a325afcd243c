"""Tests for capped water-filling allocation and sampling to per-source targets."""

from collections import Counter, defaultdict
from random import Random

import pytest

from pegledger.llm.mixing import (
    MixConfig,
    compute_copy_counts,
    allocate_targets,
    mix_sources,
    named_weights,
)
from pegledger.llm.queries import TRAINING_MIX, mixture_shares
from pegledger.llm.queries_sql import SOURCE_SIZES
from tests.compare import assert_same_rows, create_df, plan_of, rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    query_documents,
    table_rows,
    split_words,
)


def targets_by_bisection(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            source: min(3 * sizes[source], level * weights[source]) for source in sizes
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


def max_target_error(shares):
    """Validate (source, size, target, copies) rows and return the maximum deviation from target.

    Each source's deviation is normalized by the size of its largest document.
    """
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for source, size, _, copies in shares:
        assert 0 <= copies <= 3
        sizes[source] += size
        sampled_sizes[source] += size * copies
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = targets_by_bisection(sizes)
    assert {source: target for source, _, target, _ in shares} == pytest.approx(targets)
    return max(
        abs(sampled_sizes[source] - targets[source]) / (max_doc_sizes[source] or 1)
        for source in sizes
    )


def test_allocation_redistributes_excess_until_no_source_exceeds_cap(spark):
    data = [("a", 10, 1), ("b", 100, 1), ("c", 890, 1), ("d", 0, 1), ("e", 50, 0)]
    sources = create_df(spark, data, "source string, source_size long, weight int")

    def get_targets(budget, max_epochs):
        return [
            t
            for _, t in rows(
                allocate_targets(sources, budget, max_epochs), "source", "target"
            )
        ]

    assert get_targets(budget=1, max_epochs=3) == [30, 300, 720, 0, 0]
    assert get_targets(budget=9, max_epochs=2) == [20, 200, 1780, 0, 0]


def test_sample_target_error_is_at_most_half_a_document(
    spark, spread_spark, sample_dir
):
    result = mixture_shares(spread_spark, sample_dir)
    assert "Python" not in plan_of(result) and "Arrow" not in plan_of(result)
    columns, expected = query_documents(SOURCE_SIZES, sample_dir)
    assert_same_rows(rows(result, *columns), expected)
    sources = dict(table_rows(sample_dir, "documents", "doc_id", "source"))
    shares = [
        (sources[i], *r) for i, *r in rows(result, "doc_id", "size", "target", "copies")
    ]
    assert max_target_error(shares) <= 0.5
    assert rows(result) == rows(mixture_shares(spark, sample_dir))


def test_mixing_preserves_edge_case_rows(spread_spark):
    data = [*edge_case_rows(), (40, None, "wordless")]
    docs = documents(spread_spark, data)
    columns = ("row.doc_id", "row.text", "row.source", "size", "target", "copies")
    copy_counts = rows(compute_copy_counts(docs, TRAINING_MIX), *columns)
    assert_same_rows(
        [row[:4] for row in copy_counts],
        [(*row, len(split_words(row[1]))) for row in data],
    )
    assert max_target_error([row[2:] for row in copy_counts]) <= 1
    mixed = mix_sources(docs, TRAINING_MIX)
    assert mixed.columns == docs.columns
    expected = [row[:3] for row in copy_counts for _ in range(row[-1])]
    assert_same_rows(rows(mixed, "doc_id", "text", "source"), expected)


def test_seed_changes_sample_but_preserves_named_weights(spark):
    rng = Random(0)
    docs = documents(spark, [(n, prose(rng, 10), "abc"[n % 3]) for n in range(300)])
    configs = [
        MixConfig(named_weights({"a": 5.0, "b": 1.0}), seed=seed) for seed in (0, 1)
    ]
    mixes = [rows(mix_sources(docs, config), "source", "doc_id") for config in configs]
    assert mixes[0] != mixes[1]
    assert all(
        Counter(source for source, _ in mix) == {"a": 250, "b": 50} for mix in mixes
    )


def test_empty_input_returns_empty_mix(spark):
    assert rows(mix_sources(documents(spark, []), TRAINING_MIX)) == []
