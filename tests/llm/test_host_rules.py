"""Tests for document-level and host-level quality rules."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pegledger.llm.host_rules import (
    TEXT_METRICS,
    drop_low_quality,
    fit_prior,
    evaluate_documents,
)
from pegledger.llm.queries import quality_verdicts
from pegledger.llm.queries_sql import QUALITY_MEASURES
from tests.compare import assert_same_rows, create_df, rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    query_documents,
    table_rows,
    split_words,
)


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_matches_reference_sql_and_keeps_good_documents(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    columns, expected = query_documents(QUALITY_MEASURES, sample_dir)
    assert_same_rows(rows(result, *columns), expected)
    kept_by_doc_id = dict(rows(result.filter("NOT base_failed"), "doc_id", "kept"))
    good_doc_ids = [
        i
        for i, quality in table_rows(sample_dir, "labels", "doc_id", "quality")
        if quality
    ]
    assert all(kept_by_doc_id.get(doc_id, True) for doc_id in good_doc_ids)
    assert result.filter("base_failed AND kept").isEmpty()


def test_computes_metrics_for_edge_case_rows(spread_spark):
    data = [
        *edge_case_rows(),
        (20, "a b c d a b c # e a b", "a"),
        (21, "a a a a", "a"),
        (22, "a a", "a"),
    ]
    result = evaluate_documents(documents(spread_spark, data))
    assert_same_rows(
        rows(result, "doc_id", *TEXT_METRICS),
        [(i, *compute_text_metrics(t)) for i, t, _ in data],
    )


def test_ngram_hash_collisions_in_long_text_are_not_counted_as_repeats(spark):
    text = " ".join(map(str, range(400_000)))
    assert rows(
        evaluate_documents(documents(spark, [(1, text)])), "n_repeat_words"
    ) == [(0,)]


def test_drops_large_low_quality_host_but_keeps_host_with_few_documents(spread_spark):
    rng = Random(1)
    counts_by_host = {f"site{n}": (20 - n % 7, n % 7) for n in range(30)}
    counts_by_host |= {"spam": (10, 90), "unlucky": (1, 2), None: (10, 90)}
    texts = [
        (prose(rng, num_words), host and f"https://{host}.example/{rng.random()}")
        for host, (num_good, num_bad) in counts_by_host.items()
        for num_words in [60] * num_good + [5] * num_bad
    ]
    docs = documents(spread_spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    result = evaluate_documents(docs, expr("try_parse_url(source, 'HOST')")).filter(
        "NOT failed"
    )
    kept_by_host = dict(rows(result, "host", "kept"))
    assert [host for host, is_kept in kept_by_host.items() if not is_kept] == [
        "spam.example"
    ]
    assert kept_by_host["unlucky.example"] and kept_by_host[None]


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts)))
    hosts = create_df(spark, zip(doc_counts, failures), "documents long, failures long")
    assert fit_prior(hosts, (2, 1000)) == pytest.approx((3, 9), rel=0.1)


def test_drop_low_quality_returns_passing_rows_unchanged(spread_spark):
    symbol_heavy_row = (30, prose(Random(2), 80).replace(" ", " | "), "a")
    docs = documents(spread_spark, [*edge_case_rows(), symbol_heavy_row])
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = [row for row in edge_case_rows() if len(set(split_words(row[1]))) >= 50]
    assert_same_rows(rows(filtered_df, "doc_id", "text", "source"), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(evaluate_documents(documents(spark, []))) == []
