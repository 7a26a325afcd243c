"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts.

The `awkward` ledger is shuffled, so duplicates and related rows arrive in different micro-batches.
"""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pegledger import chain
from pegledger.analytics.markets_sql import TRADES
from pegledger.analytics.vault_sql import VAULT_ACTIONS
from pegledger.catalog import STREAMS
from pegledger.plain_sql import STABLECOINS, UTC_TIME, settled
from pegledger.plans import builds_sql
from pegledger.plans.warehouse import Warehouse
from pegledger.sources import Sources
from pegledger.sources.schemas import INDEXED_TABLES
from pegledger.storage.table import partition_of
from pegledger.streaming.ingest import daily_event_counts
from pegledger.streaming.monitors import peg_alerts
from pegledger.streaming.runtime import Streams, run_available_now
from tests.compare import assert_matches_sql, assert_same_rows, rows, sql_rows
from tests.faults import stop_at_publish
from tests.ledger import ANN, write_rows

BATCH_BUILDS = {
    "usdc_supply": builds_sql.USDC_CIRCULATING_SUPPLY_DAILY,
    "usdn_supply": builds_sql.USDN_CIRCULATING_SUPPLY,
    "usdc_users": builds_sql.USDC_DAU,
    "usdn_users": builds_sql.USDN_DAU,
    "block_counts": builds_sql.block_counts("2000-01-01", 0),
}


def write_landing_batch(
    ledger, batch_index: int, num_batches: int, base_dir: Path | None = None
) -> Path:
    landing_dir = (base_dir or ledger.folder) / "landing"
    for name in INDEXED_TABLES:
        write_rows(
            name,
            ledger.rows[name][batch_index::num_batches],
            landing_dir / name / f"{batch_index}.parquet",
        )
    return landing_dir


@pytest.fixture(scope="module")
def fed(spark, awkward, awkward_dir, background, tmp_path_factory):
    """Return a function that gets a streaming job's output after three input batches.

    Each job restarts after two injected failures: one before a publish and one after.
    """

    def run_job(job: str, base_dir: Path):
        warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        table_name = "message_events" if job == "event_log" else f"live_{job}"
        for batch_index in range(3):
            landing_dir = str(write_landing_batch(awkward, batch_index, 3, base_dir))
            streams = Streams(spark, landing_dir, complete=Sources(spark, awkward_dir))
            if batch_index:
                fault = stop_at_publish(
                    warehouse.table(table_name), after=batch_index == 2
                )
                with fault, pytest.raises(StreamingQueryException, match="Stopped"):
                    run_available_now(STREAMS[job](streams, warehouse))
            run_available_now(STREAMS[job](streams, warehouse))
        return warehouse.read(table_name)

    futures = {
        job: background.submit(run_job, job, tmp_path_factory.mktemp(job))
        for job in STREAMS
    }
    return lambda job: futures[job].result()


@pytest.mark.parametrize("job", BATCH_BUILDS)
def test_streaming_report_matches_batch_build(fed, awkward_dir, job):
    assert_matches_sql(fed(job), BATCH_BUILDS[job], awkward_dir)


def test_event_log_ingests_each_row_exactly_once(fed, spark, awkward_dir):
    events_df = fed("event_log").drop("month")
    expected = rows(Sources(spark, awkward_dir).read("message_events").distinct())
    assert rows(events_df) == expected
    assert sum(
        count for (count,) in rows(daily_event_counts(events_df), "row_count")
    ) == len(expected)


def test_bridge_volume_counts_only_settled_transfers(fed, awkward_dir):
    expected_sql = f"""
        SELECT token_denom, date_trunc('hour', {UTC_TIME}), count(*), coalesce(sum(token_amount), 0)
        FROM {settled("bridge_transfers")} WHERE token_denom IN {STABLECOINS} GROUP BY ALL"""
    hourly_df = fed("bridge_volume").drop("month")
    assert_same_rows(rows(hourly_df), sql_rows(expected_sql, awkward_dir))


def test_vault_positions_count_each_action_once(fed, awkward_dir):
    expected_sql = f"""
        SELECT signer, count(*) FILTER (is_lock), count(*) FILTER (NOT is_lock),
            sum(if(is_lock, amount, -amount)), max(moment)
        FROM ({VAULT_ACTIONS}) GROUP BY signer"""
    positions_df = fed("vault_positions")
    assert_same_rows(rows(positions_df), sql_rows(expected_sql, awkward_dir))


def test_each_trade_counts_once_in_each_of_four_windows(fed, awkward_dir):
    totals_df = fed("peg_windows").selectExpr("sum(trades)", "sum(usdc)", "sum(usdn)")
    expected_sql = f"SELECT 4 * count(*), 4 * sum(usdc), 4 * sum(usdn) FROM ({TRADES})"
    assert rows(totals_df) == sql_rows(expected_sql, awkward_dir)


def test_late_trade_updates_four_sliding_windows(spark, ledger, warehouse):
    ledger.tx("2025-03-10 10:00").swap(ANN, 1005, "uusdc", 1000, "uusdn")
    ledger.repeat_last("swaps")
    ledger.tx("2025-03-10 09:59:59").swap(ANN, 1000, "uusdn", 1006, "uusdc")
    ledger.tx("2025-03-10 10:00", code=5).swap(ANN, 1, "uusdc", 1000, "uusdn")
    landing_dir = [
        str(write_landing_batch(ledger, batch_index, 3)) for batch_index in range(3)
    ][0]
    batch_sources = Sources(spark, ledger.write())
    streams = Streams(spark, landing_dir, complete=batch_sources, max_files_per_batch=1)
    run_available_now(STREAMS["peg_windows"](streams, warehouse))

    alerts = rows(peg_alerts(warehouse.read("live_peg_windows")))
    assert alerts[0] == (datetime(2025, 3, 10, 9), 1, 1.006, True)
    assert Counter(alert[1:] for alert in alerts[1:4]) == {(2, 1.0055, True): 3}
    assert alerts[4:] == [(datetime(2025, 3, 10, 10), 1, 1.005, False)]


def test_block_counts_do_not_rewrite_unaffected_partitions(spark, ledger, warehouse):
    ledger.evm(1, "2025-06-29").evm(2, "2025-06-30", count=2)
    folders = []
    for batch_index in range(2):
        run_available_now(
            STREAMS["block_counts"](
                Streams(spark, str(write_landing_batch(ledger, batch_index, 2))),
                warehouse,
            )
        )
        folders.append(set(warehouse.table("live_block_counts").current().folders))
    assert [partition_of(folder) for folder in folders[0] & folders[1]] == [
        "2025-06-29"
    ]


def test_supply_stream_fails_on_malformed_usdn_amount(spark, ledger, warehouse):
    # The amount is intentionally malformed.
    ledger.block_event("2025-03-10", chain.USDN_MINT_EVENT, amount='"n/a"')
    with pytest.raises(StreamingQueryException, match="Malformed amount"):
        run_available_now(
            STREAMS["usdn_supply"](
                Streams(spark, str(write_landing_batch(ledger, 0, 1))), warehouse
            )
        )
    assert not warehouse.table("live_usdn_supply").exists()
