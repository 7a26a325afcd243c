"""Test each audit against small hand-computed cases, including a row each filter must reject.

The malformed JSON and amounts are synthetic.
"""

from datetime import date

from pegledger import chain
from pegledger.quality import audits, message_shapes, quarantine, raw_tables
from tests.compare import assert_same_rows, rows
from tests.ledger import ANN, BOB, FOREIGN_ADDRESS, UNITS_PER_TOKEN, coin

AT, DAY = "2025-03-10", date(2025, 3, 10)
MINT = chain.USDC_MINT_EVENTS[1]
BURN = chain.USDC_BURN_EVENTS[0]


def test_not_null_check_flags_only_sql_nulls(spark, ledger):
    ledger.tx(AT).bridge("", "null", 1).bridge(None, " ", 1)
    result_df = raw_tables.source_not_null_check(
        spark, ledger.repeat_last("bridge_transfers").write()
    )
    assert rows(result_df.filter("NOT passed")) == [
        ("bridge_transfers", "sender", 3, 2, False)
    ]


def test_detects_duplicate_transaction_ids_and_event_keys(spark, ledger):
    ledger.tx(AT, tx_id="A")
    ledger.tx(AT, tx_id="a").event("message", sender=ANN, action="x")
    ledger.repeat_last("chain_transactions").repeat_last("message_events", 2)
    ledger.tx("2025-03-11", None, "a").event("message", sender=ANN)
    source_dir = ledger.write()
    assert rows(raw_tables.tx_id_unique_check(spark, source_dir)) == [("a", 3, 2, 2)]
    duplicate_keys_df = raw_tables.event_key_unique_check(spark, source_dir)
    assert rows(duplicate_keys_df.drop("block_height")) == [("a", 0, 1, 3)]


def test_reports_block_gaps_and_late_arrivals(spark, ledger):
    ledger.evm(1, AT, ingested="2025-03-09").evm(2, AT, ingested="2025-03-10 23:59")
    ledger.evm(2, "2025-03-11 23:59", ingested="2025-03-12").evm(
        6, AT, ingested="2025-03-14"
    )
    source_dir = ledger.write()
    gaps_df = raw_tables.missing_block_ranges(spark, source_dir)
    assert rows(gaps_df) == [(3, 5, 3, date(2025, 3, 11))]
    late_arrivals_df = raw_tables.late_arrival_profile(spark, source_dir).drop("source")
    assert rows(late_arrivals_df) == [(0, 2, 0.5), (1, 1, 0.75), (4, 1, 1)]


def test_event_amounts_are_quarantined_with_first_failure_reason(spark, ledger):
    tx = ledger.tx(AT, code=5).event("other", amount="n/a").event(MINT, address="n/a")
    for amount in (coin(5), {"amount": 5}, None, "[5]", {"amount": None}, coin(" 5")):
        tx.event(MINT, amount=amount)
    ledger.repeat_last("message_events")
    ledger.block_event(AT, chain.USDN_YIELD_EVENT, amount="n/a", yield_accrued='"1.5"')
    quarantined_df = quarantine.event_amount_quarantine(spark, ledger.write())
    assert rows(quarantined_df, "tx_id", "event_index", "reason") == [
        ("", 0, "not_digits"),
        ("tx0000", 4, "null_value"),
        ("tx0000", 5, "not_object"),
        ("tx0000", 6, "no_amount"),
        ("tx0000", 7, "not_digits"),
    ]


def test_messages_are_quarantined_with_first_failure_reason(spark, ledger):
    tx = ledger.tx(AT).send(ANN, BOB, coin(0)).message("/other", None)
    tx.message(chain.SEND_MESSAGE, None).message(
        chain.LOCK_MESSAGE, '{"signer": "x"},1] junk'
    )
    tx.send(ANN, 7, coin(1)).send(ANN, BOB).send(ANN, BOB, coin(1), coin(1, None))
    tx.message(
        chain.UNLOCK_MESSAGE, '{"signer": "x", "amount": 10000000000000000000.0}'
    )
    quarantined_df = quarantine.message_quarantine(
        spark, ledger.repeat_last("tx_messages").write()
    )
    reasons = [
        "null_message",
        "not_object",
        "no_party",
        "no_coins",
        "bad_coin",
        "bad_amount",
    ]
    assert rows(quarantined_df, "message_index", "reason") == list(
        enumerate(reasons, 2)
    )


def test_schema_profile_counts_each_json_path_once_per_message(spark, ledger):
    nested_json = r'{"a": [{"b": "1"}, {"b": -2.5e400}, {"b": "\":"}, []], "a[].b" : true, "C": null}'
    ledger.tx(AT, code=5).message("/t", nested_json)
    ledger.repeat_last("tx_messages")
    tx = ledger.tx("2025-03-12").message("/t", "{}").message("/u", "null")
    for invalid_json in (None, "", "{} {}", "NaN", '[{"k": 1, "\\u006b": 2}]'):
        tx.message("/u", invalid_json)
    later_date = date(2025, 3, 12)
    nested_paths = [
        ("$.C", "null"),
        ("$.a", "array"),
        ("$.a[]", "array"),
        ("$.a[]", "object"),
    ]
    nested_paths += [
        ("$.a[].b", json_type) for json_type in ("boolean", "number", "string")
    ]
    assert rows(message_shapes.message_schema_profile(spark, ledger.write())) == [
        ("/t", "$", "object", 2, DAY, later_date),
        *(("/t", *path, 1, DAY, DAY) for path in nested_paths),
        ("/u", "$", "null", 1, later_date, later_date),
        ("/u", "$", "unreadable", 5, later_date, later_date),
    ]


def test_transaction_link_audit_reports_each_status(spark, ledger):
    ledger.tx("2025-03-11", tx_id="moved")
    ledger.tx("2025-03-11", tx_id="twice")
    transactions = [ledger.tx(AT), ledger.tx(AT, listed=False), ledger.tx(AT, None)]
    for tx in (*transactions, ledger.tx(AT, 5, "moved"), ledger.tx(AT, 0, "twice")):
        tx.bridge(ANN, FOREIGN_ADDRESS, 1)
    audit_df = audits.transaction_link_audit(
        spark, ledger.repeat_last("bridge_transfers").write()
    )
    assert rows(audit_df, "status", "row_count", "counted_rows") == [
        ("failed", 1, 0),
        ("missing", 1, 0),
        ("multiplied", 2, 4),
        ("ok", 1, 1),
        ("other_height", 1, 1),
    ]


def test_reconciles_inbound_cctp_events_with_transfer_table(spark, ledger):
    for event_amount, table_amount in (('"5"', 5), ("5", 6), ("n/a", 5)):
        ledger.tx(AT).event(chain.CCTP_INBOUND_EVENT, amount=event_amount).cctp(
            "0x1", ANN, table_amount
        )
    ledger.tx(AT).event(chain.CCTP_INBOUND_EVENT, amount="5").cctp(
        ANN, "0x1", 5, "4", "0"
    )
    ledger.tx(AT, code=5).cctp("0x1", ANN, 5)
    ledger.tx(AT).cctp("0x1", ANN, 9, denom="uusdn").cctp("0x1", ANN, 5)
    source_dir = ledger.repeat_last("cctp_transactions").write()
    assert [
        row[2:] for row in rows(audits.cctp_source_reconciliation(spark, source_dir))
    ] == [
        (5, 5, "match"),
        (5, 6, "differ"),
        (None, 5, "unreadable"),
        (5, None, "event_only"),
        (None, 5, "table_only"),
    ]


def test_reconciles_reported_supply_with_valid_events_and_balances(spark, ledger):
    ledger.tx(AT).move(None, ANN, f"{100 * UNITS_PER_TOKEN}uusdc").event(
        MINT, amount=coin(100 * UNITS_PER_TOKEN)
    )
    ledger.tx(AT).event(MINT, amount=coin(20 * UNITS_PER_TOKEN, "ueuro")).event(
        MINT, address=coin(UNITS_PER_TOKEN)
    )
    ledger.tx(AT, code=5).event(MINT, amount=coin("n/a")).event(
        BURN, amount=coin(3 * UNITS_PER_TOKEN)
    )
    source_dir = ledger.repeat_last("message_events", 2).write()
    assert rows(audits.usdc_supply_audit(spark, source_dir)) == [
        (DAY, 111, -6, -3, 20, 100, 100)
    ]
    reconciliation_df = audits.supply_balance_reconciliation(spark, source_dir)
    assert rows(reconciliation_df) == [("uusdc", DAY, 111, 100, 11)]


def test_reports_volume_dropped_on_days_without_block_events(spark, ledger):
    ledger.block_event("2023-11-15").block_event("2023-11-18").block_event("2023-11-20")
    for day in (16, 18, 19, 21):
        ledger.tx(f"2023-11-{day}").bridge(
            ANN, FOREIGN_ADDRESS, UNITS_PER_TOKEN
        ).bridge(ANN, BOB, UNITS_PER_TOKEN, "uusdn")
    ledger.tx("2023-11-19", code=5).bridge(ANN, FOREIGN_ADDRESS, UNITS_PER_TOKEN)
    gap_rows = rows(audits.spine_gap_audit(spark, ledger.write()))
    assert gap_rows == [(date(2023, 11, 17), 0, 0), (date(2023, 11, 19), 1, 0)]


def test_failure_rates_exclude_unresolved_messages(spark, ledger):
    ledger.tx(AT, listed=False).message("/t", "{}")
    for code in (0, None, 5, 5, 3, 11, 11):
        ledger.tx(AT, code).message("/t", "{}")
    source_dir = (
        ledger.repeat_last("tx_messages").repeat_last("chain_transactions").write()
    )
    rates_df = audits.message_failure_rates(spark, source_dir)
    assert_same_rows(rows(rates_df), [(DAY, "/t", 1, 5, 2, 5 / 6, 5)])
