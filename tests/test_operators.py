"""Test skew-resistant operators against brute-force implementations on data with one hot key."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, length, lit, zeroifnull

from pegledger.operators import checks, outcomes, series
from pegledger.operators.band_match import join_first_in_band
from pegledger.operators.joins import bloom_prefilter
from pegledger.operators.median import lower_median
from pegledger.operators.ordered import (
    RangePartitionedFrame,
    asof_join,
    scan,
    add_trailing_totals,
)
from tests.compare import assert_same_rows, create_df, rows

KEYS = ["hot"] * 12 + ["a", "z", None]


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(minutes=minute)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_scan_matches_native_window_functions(spread_spark, keys, descending):
    rng = Random(1)
    values = [rng.choice([None, 1, -7, 30]) for _ in range(400)]
    data = [
        (rng.choice(KEYS), n, v, n if n % 190 == 0 else None)
        for n, v in enumerate(values)
    ]
    df = create_df(spread_spark, data, "key string, place int, value int, rare int")
    window = Window.partitionBy(*keys).orderBy(desc("place") if descending else "place")
    expected = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    columns = {"running": {"total": col("value")}, "previous": {"before": col("rare")}}
    assert rows(scan(df, keys, ["place"], descending=descending, **columns)) == rows(
        expected
    )


def test_hot_key_is_distributed_across_all_partitions(spread_spark):
    skewed_df = spread_spark.range(5000).withColumn("key", lit("hot"))
    sizes = rows(
        RangePartitionedFrame(skewed_df, ["key"], ["id"])
        .rows.groupBy("_slice")
        .count(),
        "count",
    )
    assert len(sizes) == 5 and max(sizes) < (1500,)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_and_breaks_ties(spread_spark, forward):
    rng = Random(2)
    left = [(rng.choice(KEYS), rng.choice([*range(40), None])) for _ in range(200)]
    right = [(rng.choice(KEYS), rng.randrange(5, 35), n) for n in range(60)]

    def find_nearest_match(key, ts):
        if key is None or ts is None:
            return None
        candidates = [
            (t, n)
            for k, t, n in right
            if k == key and (t >= ts if forward else t <= ts)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    joined = asof_join(
        create_df(spread_spark, left, "key string, at int"),
        create_df(spread_spark, right, "key string, at int, serial int"),
        ["key"],
        "at",
        "match",
        forward,
    )
    expected = [(key, ts, find_nearest_match(key, ts)) for key, ts in left]
    assert_same_rows(rows(joined, "key", "at", "match.serial"), expected)


def test_trailing_totals_exclude_current_timestamp_and_include_lower_bound(
    spread_spark,
):
    rng = Random(3)
    data = [
        (rng.choice(KEYS), timestamp_at_minute(rng.randrange(50)), n)
        for n in range(300)
    ]
    span = timedelta(minutes=10)
    windows = [
        [v for k, t, v in data if k == key and ts - span <= t < ts]
        for key, ts, _ in data
    ]
    df = create_df(spread_spark, data, "key string, at timestamp, value bigint")
    assert_same_rows(
        rows(add_trailing_totals(df, ["key"], "at", "value", span)),
        [(*row, len(window), sum(window)) for row, window in zip(data, windows)],
    )


@pytest.mark.parametrize("crowded_above", [0, 20, 1000])
def test_band_join_is_exact_for_dense_and_sparse_cells(spread_spark, crowded_above):
    rng, max_delay = Random(4), timedelta(minutes=30)

    def make_event() -> tuple:
        return (
            rng.choice(KEYS),
            timestamp_at_minute(rng.randrange(100)),
            rng.randrange(1000, 1060),
        )

    left = [
        (*row, row[2] + rng.randrange(12), n)
        for n in range(300)
        for row in [make_event()]
    ]
    right = [
        (key, ts, n, amount) for n in range(500) for key, ts, amount in [make_event()]
    ]

    def find_first_match(key, ts, low, high):
        candidates = [
            (t, n)
            for k, t, n, amount in right
            if k == key and key and ts <= t <= ts + max_delay and low <= amount <= high
        ]
        return min(candidates)[1] if candidates else None

    matched = join_first_in_band(
        create_df(
            spread_spark,
            left,
            "key string, at timestamp, low int, high int, serial int",
        ),
        create_df(
            spread_spark, right, "key string, at timestamp, serial int, amount int"
        ),
        ["key"],
        "at",
        max_delay,
        "offer",
        crowded_above,
    )
    expected = [(serial, find_first_match(*row)) for *row, serial in left]
    assert rows(matched.selectExpr("serial", "offer.serial AS offered")) == expected


def test_lower_median_is_exact(spread_spark):
    rng = Random(5)
    groups = {
        "wide": [rng.randrange(1, 10**25) for _ in range(200)],
        "narrow": [10**20 + rng.randrange(90) for _ in range(301)],
        "equal": [7] * 50,
        "pair": [1, 1000],
    }
    data = [(name, value) for name, values in groups.items() for value in values]
    medians = lower_median(
        create_df(spread_spark, data, "key string, v decimal(38,0)"), ["key"], "v"
    )
    assert dict(rows(medians)) == {
        name: median_low(values) for name, values in groups.items()
    }


def test_success_joins_count_duplicates_without_fanout(spark):
    outcome_rows = [("a", 1, 0), ("a", 1, 0), ("a", 2, 5), ("b", 1, 5), ("c", 1, None)]
    transactions = create_df(
        spark, outcome_rows, "tx_id string, block_height int, tx_code int"
    )
    fact_rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)]
    facts = create_df(spark, fact_rows, "tx_id string, block_height int")
    joined_by_id = outcomes.add_success_count(facts, transactions, outcomes.TX_ID_KEY)
    assert rows(joined_by_id) == [("a", 1, 2), ("a", 1, 2), ("a", 2, 2)]
    assert rows(outcomes.settled(facts, transactions)) == [("a", 1)]
    flagged = outcomes.flag_settled(facts, transactions)
    assert rows(flagged) == [(*row, row == ("a", 1)) for row in fact_rows]


def test_join_avoids_cartesian_product_for_tx_id_at_many_heights(spread_spark):
    facts = spread_spark.range(20_000).selectExpr(
        "'hot' AS tx_id", "id AS block_height"
    )
    transactions = facts.withColumn("tx_code", lit(0))
    joined = outcomes.join_success_counts_by_height_rule(
        facts, transactions, expr("block_height % 2 = 0")
    )
    assert rows(joined.groupBy("successes").count()) == [(1, 10_000), (20_000, 10_000)]


def test_id_packing_halves_hex_hash_size(spark):
    ids = spark.range(50).selectExpr("upper(sha2(string(id), 256)) AS tx_id")
    assert set(rows(outcomes.with_packed_ids(ids).select(length("tx_id")))) == {(33,)}


@pytest.mark.parametrize("copies", [1, 2000])
def test_packed_ids_do_not_collide(spark, copies):
    # Synthetic IDs that would collide under naive hex decoding.
    ids = [
        "AB",
        "ab",
        "aB",
        "0AB",
        "00AB",
        "AB00",
        "AB ",
        "0xAB",
        "A",
        "0A",
        "41",
        "4101",
    ]
    ids += ["A\x00", "A\x01", "", "00", "01", "é", "C3A9"]
    facts = create_df(
        spark, [(tx_id, tx_id) for tx_id in [*ids, None]], "tx_id string, name string"
    )
    transactions = facts.selectExpr(
        "tx_id", f"explode(array_repeat(0, {copies})) AS tx_code"
    )
    packed = map(outcomes.with_packed_ids, (facts, transactions))
    joined = outcomes.join_success_counts(*packed, outcomes.TX_ID_KEY)
    assert rows(joined, "name", "successes") == [
        (tx_id, copies) for tx_id in sorted(ids)
    ]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spread_spark):
    keys_df = spread_spark.range(0, 200_000, 100)
    filtered_rows = rows(bloom_prefilter(spread_spark.range(200_000), keys_df, ["id"]))
    assert set(rows(keys_df)) <= set(filtered_rows) and len(filtered_rows) < 2010


def test_data_quality_checks_handle_nulls(spark):
    df = create_df(
        spark,
        [(value, "x") for value in (1, 1, 2, None, None)],
        "value int, other string",
    )
    assert checks.null_rows(df, "value").count() == 2
    assert rows(checks.repeated_values(df, "value")) == [(1, 2)]
    assert rows(checks.find_duplicate_keys(df, df.columns)) == [
        (None, "x", 2),
        (1, "x", 2),
    ]
    assert rows(checks.count_nulls(df)) == [("other", 5, 0), ("value", 5, 2)]


def test_fill_missing_periods_zero_fills_only_within_each_series(spark):
    data = [
        ("a", date(2025, 1, 1), 5),
        ("a", date(2025, 1, 4), 7),
        ("b", date(2025, 1, 9), 1),
    ]
    daily_df = create_df(spark, data, "key string, date date, n int")
    filled = defaultdict(list)
    for key, _, count in rows(series.fill_missing_periods(daily_df, "key")):
        filled[key].append(count)
    assert filled == {"a": [5, 0, 0, 7], "b": [1]}


def test_filter_after_latest_date_keeps_all_rows_when_target_is_empty(spark):
    daily_df = create_df(
        spark, [(date(2025, 1, day),) for day in (1, 2, 3)], "date date"
    )
    assert (
        series.filter_after_latest_date(
            daily_df, daily_df.filter("day(date) < 3")
        ).count()
        == 1
    )
    assert series.filter_after_latest_date(daily_df, daily_df.limit(0)).count() == 3
