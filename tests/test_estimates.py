"""Approximate aggregations stay within their stated error bounds of the exact results."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from pegledger.analytics import estimates
from pegledger.analytics.engagement_sql import USER_ACTIVITY
from pegledger.analytics.events_sql import ADDRESS_MENTIONS
from pegledger.analytics.transfers_sql import STABLECOIN_TRANSFERS
from tests.compare import rows, sql_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_five_percent(spark, source_dir):
    query = f"""
        SELECT token, grain, date_trunc(grain, activity_date)::DATE,
            count(DISTINCT activity_date), count(DISTINCT user_address)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({USER_ACTIVITY}))
        GROUP BY ALL
        UNION ALL
        SELECT token, 'all', min(activity_date), count(DISTINCT activity_date),
            count(DISTINCT user_address)
        FROM ({USER_ACTIVITY}) GROUP BY token"""
    estimated = rows(estimates.approx_active_users(spark, source_dir))
    for actual, exact in zip(
        estimated, sorted(sql_rows(query, source_dir)), strict=True
    ):
        assert actual[:4] == exact[:4]
        assert actual[4] == pytest.approx(exact[4], rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    activity_df = spark.range(600_000).selectExpr(
        "'usdc' AS token",
        "DATE '2025-03-03' + int(id % 2) AS activity_date",
        "string(id div 3) AS user_address",
    )
    sketches = estimates.build_daily_user_sketches(activity_df)
    register_bytes, header_bytes = 2**15, 40
    assert (
        rows(sketches.select(length("users"))) == [(register_bytes + header_bytes,)] * 2
    )
    for (user_count,) in rows(
        estimates.estimate_users_per_period(sketches), "approx_users"
    ):
        assert user_count == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    query = f"""
        SELECT denom, channel, date_trunc('month', block_timestamp)::DATE, list(amount)
        FROM ({STABLECOIN_TRANSFERS}) GROUP BY ALL ORDER BY ALL"""
    estimated = rows(estimates.approx_transfer_size_quantiles(spark, source_dir))
    for actual, (*group_key, amounts) in zip(
        estimated, sql_rows(query, source_dir), strict=True
    ):
        sizes = [float(amount) / 1e6 for amount in amounts]
        assert actual[:4] == (*group_key, len(sizes))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[4:]):
            assert estimate in sizes
            assert sum(size <= estimate for size in sizes) >= (quantile - 0.005) * len(
                sizes
            )
            assert sum(size < estimate for size in sizes) <= (quantile + 0.005) * len(
                sizes
            )


def assert_heavy_hitters(actual: list[tuple], exact: Counter) -> None:
    total = exact.total()
    reported = {address for address, *_ in actual}
    assert reported >= {
        address for address, count in exact.items() if count >= 0.005 * total
    }
    for address, estimate, total_mentions in actual:
        assert total_mentions == total and exact[address] >= 0.003 * total
        assert estimate == pytest.approx(exact[address], abs=0.001 * total)


def test_finds_heavy_hitter_addresses(spark, source_dir):
    exact = sql_rows(
        f"SELECT address, count(*) FROM ({ADDRESS_MENTIONS}) GROUP BY ALL", source_dir
    )
    actual = rows(estimates.approx_busiest_addresses(spark, source_dir))
    assert_heavy_hitters(actual, Counter(dict(exact)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, ledger):
    exact = Counter({f"home1n{i}": 1 for i in range(60_000)})
    exact.update({"home1hub": 30_000, "home1busy": 460, "home1calm": 260})
    ledger.tx("2025-03-01").event("message", *(("sender", a) for a in exact.elements()))
    assert_heavy_hitters(
        rows(estimates.approx_busiest_addresses(spark, ledger.write())), exact
    )
