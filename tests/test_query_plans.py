"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pegledger.analytics import addresses, balances, dashboards, engagement, transfers
from pegledger.explore import links
from pegledger.operators.outcomes import TX_ID_KEY, join_success_counts, settled
from pegledger.plans.replays import REPORTING_TIME
from pegledger.reports import supply, users, volume
from pegledger.session import configure
from pegledger.sources import Sources
from pegledger.tokens import STABLECOINS, USDC, USDN
from tests.compare import plan_of


def scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


@pytest.fixture
def sources(spread_spark, sample_dir):
    return Sources(spread_spark, sample_dir)


def test_snapshot_uses_single_scan_with_pushdown_and_column_pruning(sources):
    totals_df = supply.event_totals(sources, USDC.supply)
    plan = plan_of(supply.build_supply_snapshot(totals_df, USDC, REPORTING_TIME))
    assert scanned_tables(plan) == ["message_events"]
    assert re.search(r"PushedFilters: .*EqualTo\(attribute_key,amount\)", plan)
    assert not re.search(r"ReadSchema: .*tx_id", plan)


@pytest.mark.parametrize("token", STABLECOINS, ids=lambda token: token.symbol)
def test_reports_scan_messages_and_transactions_once_without_python_udfs(
    sources, token
):
    for report_df in (
        volume.build_volume_report(sources, token),
        users.build_user_report(users.activity(sources, token)),
    ):
        plan = plan_of(report_df)
        tables = scanned_tables(plan)
        assert tables.count("tx_messages") == tables.count("chain_transactions") == 1
        assert plan.count("parseJson") == 1
        assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange", plan)


@pytest.mark.parametrize("token", STABLECOINS, ids=lambda token: token.symbol)
def test_reports_shuffle_binary_ids_and_never_broadcast_all_transactions(
    spark, sample_dir, token
):
    sources = Sources(spark, sample_dir)
    for report_df in (
        volume.build_volume_report(sources, token),
        users.activity(sources, token),
    ):
        plan = plan_of(report_df)
        assert "SortMergeJoin Inner" in plan and "BroadcastHashJoin Inner" not in plan
        scanned_cols = re.findall(r"\) Scan parquet.*\nOutput .*?(tx_id#\d+)", plan)
        shuffled_cols = re.findall(r"\) Exchange\nInput .*?(tx_id#\d+)", plan)
        assert (
            scanned_cols
            and len(shuffled_cols) == 2
            and not set(scanned_cols) & set(shuffled_cols)
        )
        assert all(f"unhex({column}," in plan for column in scanned_cols)


def test_start_date_filters_are_pushed_down(sources):
    plan = plan_of(supply.build_full_ledger(sources, USDN))
    pushed_filters = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\(block_timestamp,2025-0", plan
    )
    assert len(pushed_filters) == len(scanned_tables(plan)) == 2


@pytest.mark.parametrize(
    "job", [transfers.all_token_daily_report, engagement.rolling_active_users]
)
def test_multi_metric_reports_use_single_scan(spread_spark, sample_dir, job):
    tables = scanned_tables(plan_of(job(spread_spark, sample_dir)))
    assert tables.count("cctp_transactions") == 1


@pytest.mark.parametrize(
    "job",
    [links.successful_swaps, links.settled_message_rows, transfers.token_transfers],
)
def test_successful_transaction_join_shuffles_each_side_once(
    spread_spark, sample_dir, job
):
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(job(spread_spark, sample_dir))))
        == 2
    )


def test_date_bounded_jobs_push_down_block_height_and_timestamp_filters(sources):
    for plan in map(
        plan_of, (addresses.get_adoption_steps(sources), users.activity(sources, USDN))
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(block_height,.*tx_code", plan
        )
        assert re.search(
            r"PushedFilters: (?=.*message_type).*OrEqual\(block_timestamp", plan
        )


def test_both_tokens_share_source_scans(sources, spread_spark, sample_dir):
    overview_dfs = [
        dashboards.token_daily_overview(spread_spark, sample_dir),
        volume.compute_token_flows(sources),
    ]
    for dfs, expected_scans in (
        ([engagement.user_activity(spread_spark, sample_dir)], 1),
        (overview_dfs, 2),
    ):
        tables = scanned_tables("".join(map(plan_of, dfs)))
        assert (
            tables.count("tx_messages")
            == tables.count("chain_transactions")
            == expected_scans
        )


def test_top_holders_are_limited_before_the_shuffle(spread_spark, sample_dir):
    plan = plan_of(balances.top_holders_monthly(spread_spark, sample_dir))
    assert re.search(r"row_number\(\), 100, Partial", plan)


def test_skewed_join_key_is_split_across_tasks(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS tx_id",
        "id % 1 AS block_height",
        "id AS message_index",
    )
    count_df = (
        settled(facts_df, facts_df.withColumn("tx_code", lit(0))).groupBy().count()
    )
    assert count_df.collect()[0][0] == 90_000
    assert "skew=true" in plan_of(count_df)
    joined_df = join_success_counts(
        facts_df, facts_df.withColumn("tx_code", lit(0)), TX_ID_KEY
    )
    assert tuple(joined_df.agg(count("*"), F.sum("successes")).first()) == (
        90_000,
        900_060_000,
    )
