"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from pegledger import chain
from pegledger.cli import main
from tests.compare import rows
from tests.ledger import write_rows

MERGE_MODEL = "block_tx_counts_merge"


@pytest.fixture
def command(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_load_run_check_and_show(command, ledger, tmp_path, capsys):
    ledger.evm(41, "2025-06-30", count=3).evm(42, "2025-06-30", ingested="2025-07-01")
    loaded_dir = str(tmp_path / "loaded")
    assert main(["load", "--sources", ledger.write(), "--into", loaded_dir]) == 0
    run_args = [
        "run",
        "--sources",
        loaded_dir,
        "--select",
        MERGE_MODEL,
        "--run-time",
        "2025-06-30T08:00",
    ]
    assert command(*run_args, "--point-in-time") == 0
    assert command("check", "--select", MERGE_MODEL) == 0
    capsys.readouterr()
    assert command("show", MERGE_MODEL) == 0
    output = capsys.readouterr().out
    assert "|41 " in output and "|42 " not in output

    assert command(*run_args) == command("compact", MERGE_MODEL) == 0
    capsys.readouterr()
    assert command("unused", MERGE_MODEL, "--retention-days", 0) == 0
    replaced_partition, empty_write_dir = map(
        Path, capsys.readouterr().out.splitlines()
    )
    assert (
        replaced_partition.match("write=000001-*/block_date=2025-06-30")
        and replaced_partition.is_dir()
    )
    assert empty_write_dir.match("write=000002-*") and not list(
        empty_write_dir.rglob("*.parquet")
    )


def test_failures_return_nonzero_exit_code(command, ledger, capsys):
    # The amount is deliberately malformed.
    ledger.block_event("2025-03-10", chain.USDN_MINT_EVENT, amount="n/a")
    assert (
        command("run", "--sources", ledger.write(), "--select", "usdn_daily_mints") == 1
    )
    assert "Malformed amount" in capsys.readouterr().err
    assert command("check") == 1
    with pytest.raises(SystemExit):
        command("run", "--sources", ledger.write(), "--select", "no_such_model")


def test_analyse_writes_result_to_warehouse(command, ledger, warehouse):
    ledger.evm(1, "2025-06-30").evm(5, "2025-06-30")
    assert command("analyse", "missing_block_ranges", "--sources", ledger.write()) == 0
    assert rows(warehouse.read("missing_block_ranges"), "gap_start", "gap_end") == [
        (2, 4)
    ]


def test_analyse_writes_quarantined_messages_to_warehouse(command, ledger, warehouse):
    # The message is deliberately truncated.
    ledger.tx("2025-03-10").message(chain.SEND_MESSAGE, '{"from')
    assert command("analyse", "message_quarantine", "--sources", ledger.write()) == 0
    assert rows(warehouse.read("message_quarantine_details"), "message") == [
        ('{"from',)
    ]


def test_drift_compares_production_with_development(command, ledger, warehouse):
    for target in ("prod", "dev"):
        source_dir = ledger.block_event(
            "2025-03-10", chain.USDN_MINT_EVENT, amount="5"
        ).write()
        options = ["--select", "usdn_daily_mints", "--target", target]
        assert command("run", "--sources", source_dir, *options) == 0
    assert command("drift", *options) == 0
    assert rows(warehouse.read("model_drift"), "status") == [("changed",)]


def test_stream_processes_available_data_and_stops(
    command, ledger, warehouse, tmp_path
):
    transactions = ledger.evm(1, "2025-06-30", count=2).rows["evm_transactions"]
    write_rows(
        "evm_transactions",
        transactions,
        tmp_path / "evm_transactions" / "first.parquet",
    )
    path_args = ["--landing", tmp_path, "--sources", ledger.write()]
    assert command("stream", "block_counts", *path_args) == 0
    assert rows(warehouse.read("live_block_counts"), "total_tx_per_block") == [(2,)]
