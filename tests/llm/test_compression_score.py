"""Tests for the compression classifier, including evaluation on held-out labels."""

from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pegledger.llm.compression_score import calibrate, fit_classifier, score_quality
from pegledger.llm.queries import quality_scores
from tests.compare import assert_same_rows, create_df, rows
from tests.llm.corpus import documents, edge_case_rows, prose, table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    labels = dict(table_rows(large_dir, "labels", "doc_id", "quality"))
    held_out_df = quality_scores(spark, large_dir).filter("held_out")
    scored_rows = rows(held_out_df, "doc_id", "score", "predicted")
    y_true, scores, y_pred = np.array(
        [(labels[i], *r) for i, *r in scored_rows if i in labels]
    ).T
    assert all((y_pred[y_true == label] == label).mean() > 0.9 for label in (0, 1))
    assert ((scores - y_true) ** 2).mean() < 0.2 * y_true.var()
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_held_out_labels_do_not_affect_any_score(spark, sample_dir, tmp_path):
    labels = table_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        {"doc_id": i, "quality": q ^ (crc32(b"%d" % i) % 5 == 0)} for i, q in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    assert rows(quality_scores(spark, str(tmp_path))) == rows(
        quality_scores(spark, sample_dir)
    )


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.05, 5000)
    is_good = rng.random(5000) < 1 / (1 + np.exp(-40 * margins - 1))
    (slope,), intercept = calibrate(margins, is_good)
    assert (slope, intercept) == pytest.approx((40, 1), rel=0.1)


def test_end_of_long_text_affects_score(spark):
    rng = Random(0)
    texts = [
        prose(rng, 200).replace(" ", " " if n % 2 else "$$$ ### ") for n in range(80)
    ]
    labels = create_df(spark, [(n, n % 2) for n in range(80)], LABEL_SCHEMA)
    classifier = fit_classifier(documents(spark, enumerate(texts)), labels)
    clean_text = prose(rng, 20_000)
    noisy_text = clean_text + prose(rng, 60_000).replace(" ", "$$$ ### ")
    clean_score, noisy_score = classifier.scores(
        [clean_text.encode(), noisy_text.encode()]
    )
    assert clean_score > 0.5 > noisy_score


@pytest.mark.parametrize(
    "labels", [[], [(7, 1)], [(1, 0), (4, 0), (10, 1), (10, 0), (None, 1), (9, None)]]
)
def test_scores_edge_case_rows_regardless_of_labels(spread_spark, labels):
    docs = documents(spread_spark, edge_case_rows())
    scored_rows = rows(
        score_quality(
            docs, fit_classifier(docs, create_df(spread_spark, labels, LABEL_SCHEMA))
        )
    )
    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in edge_case_rows()]
    )
    assert all(0 <= score <= 1 if labels else score == 0.5 for _, score in scored_rows)


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        rows(
            score_quality(
                docs, fit_classifier(docs, create_df(spark, [(1, 1)], LABEL_SCHEMA))
            )
        )
        == []
    )
