"""Test incremental refreshes: preserved history, restatements and recovery from interruption."""

from datetime import date

import pytest

from pegledger import chain
from pegledger.functions.dates import utc
from pegledger.plans.incremental import restate_volume
from pegledger.plans.models import select_models
from pegledger.plans.run import RefreshOptions
from pegledger.plans.runner import RunFailedError, run_models
from pegledger.sources import Sources
from pegledger.tokens import USDC
from tests.compare import rows
from tests.faults import stop_at_publish
from tests.ledger import ANN, BOB, CAT, FOREIGN_ADDRESS, UNITS_PER_TOKEN, coin

LEDGER = "usdn_circulating_supply"


def run(warehouse, source_dir, name, run_time, **refresh):
    sources = Sources(warehouse.spark, source_dir).as_of(utc(run_time))
    models = select_models([name], with_upstream=True)
    run_models(sources, warehouse, models, utc(run_time), RefreshOptions(**refresh))


def read_balances(warehouse) -> dict[int, float]:
    return dict(
        rows(warehouse.read(LEDGER).selectExpr("day(date)", "total_circulating"))
    )


@pytest.fixture
def mints_dir(ledger):
    """Write two days of mints visible on March 2 at 08:00, a late mint for each, and a third day."""
    for block_time, amount, ingested_at in (
        ("2025-03-01", 100, None),
        ("2025-03-02", 21, None),
        ("2025-03-01", 1000, "2025-03-03"),
        ("2025-03-02 12:00", 5, None),
        ("2025-03-04", 7, None),
    ):
        ledger.block_event(
            block_time,
            chain.USDN_MINT_EVENT,
            ingested_at,
            amount=str(amount * UNITS_PER_TOKEN),
        )
    return ledger.write()


@pytest.mark.parametrize(
    ("refresh", "expected"),
    [
        ({}, {1: 100, 2: 121, 4: 128}),
        ({"reopen_days": 1, "new_rows_only": True}, {1: 100, 2: 126, 4: 133}),
        ({"reopen_days": 2}, {1: 1100, 2: 1126, 4: 1133}),
        ({"full": True}, {1: 1100, 2: 1126, 4: 1133}),
    ],
)
def test_running_balance_recovers_after_interrupted_publish(
    warehouse, mints_dir, refresh, expected
):
    run(warehouse, mints_dir, LEDGER, "2025-03-02 08:00", new_rows_only=True)
    with stop_at_publish(warehouse.table(LEDGER)), pytest.raises(RunFailedError):
        run(warehouse, mints_dir, LEDGER, "2025-03-05", **refresh)
    assert read_balances(warehouse) == {1: 100, 2: 121}
    for _ in range(2):
        run(warehouse, mints_dir, LEDGER, "2025-03-05", **refresh)
        assert read_balances(warehouse) == expected


def test_empty_ledger_is_fully_rebuilt(warehouse, mints_dir):
    run(warehouse, mints_dir, LEDGER, "2025-02-01")
    assert read_balances(warehouse) == {}
    run(warehouse, mints_dir, LEDGER, "2025-03-05")
    assert read_balances(warehouse) == {1: 1100, 2: 1126, 4: 1133}


def test_volume_is_restated_only_for_affected_days(spark, ledger, warehouse):
    late_ingest_time = "2025-04-01"
    for day in range(1, 6):
        block_time = f"2025-03-0{day}"
        ledger.block_event(block_time, ingested=late_ingest_time if day == 4 else None)
        ledger.tx(block_time, tx_id=f"day{day}", listed=day != 3).bridge(
            ANN, FOREIGN_ADDRESS, day * UNITS_PER_TOKEN
        )
    ledger.tx("2025-03-02", ingested=late_ingest_time).bridge(
        ANN, FOREIGN_ADDRESS, 20 * UNITS_PER_TOKEN
    )
    # This transaction result arrives late, with a block height on a different day from its transfer.
    ledger.tx("2025-03-20", tx_id="day3", ingested=late_ingest_time)
    ledger.block_event("2025-03-05", ingested=late_ingest_time)
    sources = Sources(spark, ledger.write())
    table = warehouse.table("volume")

    assert restate_volume(table, sources.as_of(utc("2025-03-10")), USDC) is None
    assert restate_volume(table, sources, USDC) == [
        date(2025, 3, day) for day in (2, 3, 4)
    ]
    assert restate_volume(table, sources, USDC) == []
    cumulative_volumes = [
        total for (total,) in rows(warehouse.read("volume"), "cumulative_volume")
    ]
    assert cumulative_volumes == [1, 23, 26, 30, 35]


@pytest.mark.parametrize(
    ("name", "denom"), [("usdc_dau", "uusdc"), ("usdn_dau", "uusdn")]
)
def test_late_rows_update_first_seen_dates_without_double_counting(
    ledger, warehouse, name, denom
):
    def read_user_counts():
        return [tuple(row[1:]) for row in rows(warehouse.read(name))]

    ledger.tx("2025-03-05").bridge(ANN, None, 1, denom).bridge(BOB, None, 1, denom)
    ledger.tx("2025-03-03", tx_id="slow", listed=False).send(CAT, None, coin(1, denom))
    ledger.tx("2025-03-03", tx_id="slow", ingested="2025-03-08")
    ledger.tx("2025-03-02", ingested="2025-03-08").bridge(ANN, None, 1, denom)
    ledger.tx("2025-03-05", ingested="2025-03-08").bridge(BOB, None, 1, denom)
    source_dir = ledger.write()
    expected = [(1, 1, 1), (1, 1, 2), (2, 1, 3)]

    run(warehouse, source_dir, name, "2025-03-06", new_rows_only=True)
    with stop_at_publish(warehouse.table(name)), pytest.raises(RunFailedError):
        run(warehouse, source_dir, name, "2025-03-08", new_rows_only=True)
    assert read_user_counts() == [(2, 2, 2)]
    for new_rows_only in (True, True, False, True):
        run(warehouse, source_dir, name, "2025-03-09", new_rows_only=new_rows_only)
        assert read_user_counts() == expected
    run(warehouse, source_dir, name, "2025-03-06", new_rows_only=True)
    assert read_user_counts() == [(2, 2, 2)]


def test_incremental_refresh_after_redelivery_matches_full_rebuild(ledger, warehouse):
    for block_time in ("2025-03-01", "2025-03-02", "2025-03-04"):
        tx = (
            ledger.block_event(block_time)
            .tx(block_time)
            .bridge(ANN, FOREIGN_ADDRESS, UNITS_PER_TOKEN)
        )
        tx.event(chain.USDC_MINT_EVENTS[0], amount=coin(UNITS_PER_TOKEN))
    metric_cols = {"usdc_daily_mints": "usdc_minted", "usdc_daily_vol": "ibc_volume"}

    def refresh_and_read(run_time):
        source_dir = ledger.write()
        for name in metric_cols:
            run(warehouse, source_dir, name, run_time, new_rows_only=True)
        return [
            [v for _, v in rows(warehouse.read(n), "date", c)]
            for n, c in metric_cols.items()
        ]

    assert refresh_and_read("2025-03-05") == [[1, 1, 1], [1, 1, 1]]
    for name, row_index in (
        ("message_events", 0),
        ("bridge_transfers", 1),
        ("chain_transactions", 2),
    ):
        ledger.rows[name].append(ledger.rows[name][row_index])
    assert (
        refresh_and_read("2025-03-06")
        == refresh_and_read("2025-03-07")
        == [[2, 1, 1], [1, 2, 2]]
    )


def test_full_refresh_rebuilds_last_seven_days_of_blocks(ledger, warehouse):
    name = "block_tx_counts_append"
    ledger.evm(1, "2025-06-20").evm(2, "2025-06-24").evm(
        2, "2025-06-24", ingested="2025-06-27"
    )
    source_dir = ledger.write()
    for run_time in ("2025-06-25", "2025-06-30"):
        run(warehouse, source_dir, name, run_time)
    assert rows(warehouse.read(name), "block_number", "total_tx_per_block") == [
        (1, 1),
        (2, 1),
    ]
    run(warehouse, source_dir, name, "2025-06-30", full=True)
    assert rows(warehouse.read(name), "block_number", "total_tx_per_block") == [(2, 2)]
