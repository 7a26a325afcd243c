"""Test ML models for quality on held-out data, reproducibility and absence of target leakage."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pegledger.analytics.addresses import ROLES, address_profiles
from pegledger.learning import anomalies, churn, forecast, kinds, segments
from pegledger.learning.features import build_behaviour_features
from pegledger.reports.breakdowns_sql import USDC_ACTIVITY
from pegledger.reports.users import activity
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize
from pegledger.tokens import USDC
from tests.compare import assert_same_rows, create_df, rows, sql_rows
from tests.ledger import ANN, BOB, coin


def pairwise_auc(positive_scores: list[float], negative_scores: list[float]) -> float:
    differences = np.subtract.outer(positive_scores, negative_scores)
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


@pytest.fixture(scope="module")
def features(spark, large_dir):
    return materialize(build_behaviour_features(Sources(spark, large_dir)))


@pytest.fixture(scope="module")
def labels(spark, large_dir):
    return Sources(spark, large_dir).read("address_labels")


def test_segments_are_compact_and_independent_of_partitioning(spark, large_dir):
    profiles = materialize(address_profiles(spark, large_dir))
    result = rows(segments.segment(profiles))
    counts = np.array([row[1:] for row in rows(profiles, "address", *ROLES)])
    points = np.log1p(counts)
    cluster_ids = np.array([row[2] for row in result])
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]

    assert [row[1] for row in result] == counts.sum(axis=1).tolist()
    assert [row[3] for row in result] == pytest.approx(assigned_distances.tolist())
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(rows(segments.segment(profiles.repartition(3))), result)


def test_classifier_beats_majority_baseline_and_ignores_held_out_labels(
    features, labels
):
    result = rows(kinds.classify_addresses(features, labels))
    train_counts = Counter(kind for _, kind, split, *_ in result if split == "train")
    held_out = [(kind, pred) for _, kind, split, pred, _ in result if split == "test"]
    accuracy = np.mean([kind == pred for kind, pred in held_out])
    baseline = np.mean(
        [kind == train_counts.most_common(1)[0][0] for kind, _ in held_out]
    )
    assert len(held_out) >= 300 and accuracy >= baseline + 0.1
    assert all(
        pred in train_counts and 0 < confidence <= 1 for *_, pred, confidence in result
    )

    perturbed_labels = labels.withColumn(
        "kind", expr("IF(address RLIKE '[0-9]$' AND kind IS NOT NULL, 'other', kind)")
    )
    rerun = rows(kinds.classify_addresses(features.repartition(3), perturbed_labels))
    assert [row[3:] for row in rerun] == [row[3:] for row in result]


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_anomaly_scores_rank_bots_above_non_bots(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    # The other half of the large sample's labels was used for feature selection, so exclude it.
    holdout = "md5(address) >= '8'" if tables == "large_dir" else "true"
    query = f"SELECT address, kind IN ('farm', 'forwarder') FROM address_labels WHERE {holdout}"
    is_bot = dict(sql_rows(f"{query} AND kind IS NOT NULL", source_dir))
    scored = rows(anomalies.address_anomaly_scores(spark, source_dir))
    labelled = [(is_bot[row[0]], row[1], row[3]) for row in scored if row[0] in is_bot]
    bot_mask, scores, flagged_mask = map(np.array, zip(*labelled))

    assert len(scored) == address_profiles(spark, source_dir).count()
    assert np.mean([row[3] for row in scored]) == pytest.approx(0.02, abs=0.002)
    assert bot_mask[flagged_mask].mean() >= 2 * bot_mask.mean()
    assert pairwise_auc(scores[bot_mask], scores[~bot_mask]) > 0.7


def test_anomaly_scores_match_brute_force_tail_probabilities(spark):
    rng = Random(1)
    humans = [
        (f"person{n:03d}", rng.randrange(5), rng.randrange(3, 9)) for n in range(490)
    ]
    bots = [(f"bot{n}", 9, 1) for n in range(5)]
    data = [*bots, *humans, ("whale", 0, 80)]

    def surprisal(is_in_tail) -> float:
        return -np.log(np.mean([is_in_tail(*row[1:]) for row in data]))

    expected = [
        surprisal(lambda pace, _: pace >= row_pace)
        + surprisal(lambda _, size: size <= row_size)
        for _, row_pace, row_size in data
    ]
    features_df = create_df(spark, data, "address string, pace double, size double")
    scored = rows(anomalies.score_anomalies(features_df, {"pace": 1, "size": -1}))
    assert [row[1] for row in scored] == pytest.approx(expected)
    assert {row[0] for row in scored if row[3]} == {address for address, *_ in bots}


def test_churn_model_meets_auc_threshold_without_leakage(spark, large_dir):
    activity_df = activity(Sources(spark, large_dir), USDC)
    may = date(2025, 5, 1)
    result = rows(churn.user_churn_model(spark, large_dir))
    query = f"""
        SELECT user_address,
            count(DISTINCT activity_date) FILTER (last_day(activity_date) = '2025-05-31') AS in_may,
            NOT bool_or(last_day(activity_date) = '2025-06-30')
        FROM ({USDC_ACTIVITY}) GROUP BY ALL HAVING in_may > 0"""
    assert_same_rows([row[:3] for row in result], sql_rows(query, large_dir))
    churned, retained = (
        [row[3] for row in result if row[2] == label] for label in (True, False)
    )
    assert pairwise_auc(churned, retained) >= 0.65

    past_only = rows(
        churn.predict_churn(activity_df.filter("activity_date < '2025-06-01'"), may)
    )
    assert [row[3] for row in past_only] == [row[3] for row in result]


def test_forecast_beats_previous_day_baseline(spark, large_dir):
    result = rows(forecast.transfer_count_forecast(spark, large_dir))
    actual, baseline, predicted = np.array([row[3:] for row in result]).T
    assert len(result) == 30 * len({row[:2] for row in result}) and actual.sum() >= 1000
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() < abs(baseline - actual).sum()


def test_forecast_uses_only_prior_days(spark):
    rng, start = Random(2), date(2025, 1, 1)
    days = [start + timedelta(days=offset) for offset in range(60) if offset != 50]
    history = [("uusdc", "send", day, rng.randrange(20, 60)) for day in days]
    perturbed_history = [
        (*row[:3], row[3] + 500 * (row[2] >= days[55])) for row in history
    ]
    new_series = [("uusdn", "send", days[52], 9)]

    def run_backtest(data):
        counts = create_df(
            spark, data, "denom string, channel string, date date, actual bigint"
        )
        return rows(forecast.backtest(counts, days[45], start + timedelta(days=64)))

    result = run_backtest(history)
    rerun = run_backtest(perturbed_history + new_series)
    assert len(result) == len(rerun) == 20
    assert (result[5][3], result[6][4], result[-1][3]) == (0, 0, 0)
    assert [a[5] == b[5] for a, b in zip(result, rerun)] == [
        row[2] <= days[55] for row in result
    ]


def test_forecast_learns_weekly_seasonality_from_short_history(spark):
    days = [date(2025, 1, 6) + timedelta(days=offset) for offset in range(14)]
    history = [
        ("uusdc", "send", day, 10 if day.weekday() >= 5 else 100) for day in days
    ]
    counts = create_df(
        spark, history, "denom string, channel string, date date, actual bigint"
    )
    friday, saturday = (
        row[-1] for row in rows(forecast.backtest(counts, days[11], days[12]))
    )
    assert saturday < friday / 3


def test_models_handle_minimal_input(spark, ledger):
    ledger.tx("2025-05-10").send(ANN, BOB, coin(5))
    unlabelled = rows(kinds.address_kind_classifier(spark, ledger.write()))
    assert unlabelled == [
        (address, None, "unlabelled", None, None) for address in (ANN, BOB)
    ]

    source_dir = ledger.label(ANN, "saver").write()
    predicted = kinds.address_kind_classifier(spark, source_dir)
    assert rows(predicted, "predicted_kind", "confidence") == [("saver", 1.0)] * 2
    assert rows(segments.address_segments(spark, source_dir), "distance") == [
        (0,),
        (0,),
    ]
    assert rows(churn.user_churn_model(spark, source_dir)) == [(ANN, 1, True, 0.5)]
    assert (
        forecast.transfer_count_forecast(spark, source_dir)
        .filter("forecast >= 0")
        .count()
        == 30
    )
    assert anomalies.address_anomaly_scores(spark, source_dir).count() == 2
