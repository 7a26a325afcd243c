"""Test core report business rules against hand-computed cases. Malformed amounts are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from pegledger import chain
from pegledger.chain import USDC_DENOM, USDN_DENOM
from pegledger.functions.amounts import in_tokens
from pegledger.plans import builds
from pegledger.reports import supply, users, volume
from pegledger.sources import Sources
from pegledger.tokens import USDC, USDN
from pegledger.tokens.activity import BridgeParty
from pegledger.tokens.flows import BridgeAmounts
from tests.compare import rows, rows_in_order
from tests.ledger import ANN, BOB, CAT, FOREIGN_ADDRESS, UNITS_PER_TOKEN, coin

DAY = "2025-03-10"
OLD_MINT, NEW_MINT = chain.USDC_MINT_EVENTS
OLD_BURN, NEW_BURN = chain.USDC_BURN_EVENTS


def get_volume_row(spark, ledger, token) -> dict:
    """Return the single volume report row for a ledger whose records all fall on `DAY`."""
    sources = Sources(spark, ledger.block_event(DAY).write())
    (row,) = in_tokens(volume.build_volume_report(sources, token)).collect()
    return row.asDict()


def user_counts(spark, ledger, token) -> list[tuple]:
    report_df = users.build_user_report(
        users.activity(Sources(spark, ledger.write()), token)
    )
    return [tuple(counts) for _, *counts in rows(report_df)]


def test_usdn_ledger_starts_at_launch_and_omits_inactive_days(spark, ledger):
    for block_time, amount in (
        ("2025-02-28 23:59:59", 999),
        ("2025-03-01", 100),
        ("2025-03-02", 50),
    ):
        ledger.block_event(
            block_time, chain.USDN_MINT_EVENT, amount=f'"{amount * UNITS_PER_TOKEN}"'
        )
    ledger.block_event(
        "2025-03-02", chain.USDN_YIELD_EVENT, yield_accrued=str(UNITS_PER_TOKEN)
    )
    ledger.tx("2025-03-02").event(
        chain.USDN_BURN_EVENT, amount=f'"{30 * UNITS_PER_TOKEN}"'
    )
    ledger.tx("2025-03-04", code=5).event(
        chain.USDN_BURN_EVENT, amount=f'"{20 * UNITS_PER_TOKEN}"'
    )
    assert rows_in_order(builds.usdn_circulating_supply(spark, ledger.write())) == [
        (datetime(2025, 3, 1), 100, 0, 0, 100, 100),
        (datetime(2025, 3, 2), 50, 30, 1, 21, 121),
        (datetime(2025, 3, 4), 0, 20, 0, -20, 101),
    ]


def test_snapshot_supply_is_null_when_event_type_is_missing(spark, ledger):
    for event_type, amount in ((OLD_MINT, 10), (NEW_MINT, 5), (OLD_BURN, 3)):
        ledger.tx(DAY).event(event_type, amount=coin(amount * UNITS_PER_TOKEN))
    total_cols = ("total_minted", "total_burned", "circulating_supply")
    incomplete_df = builds.usdc_circulating_supply(spark, ledger.write())
    assert rows(incomplete_df, *total_cols) == [(15, None, None)]
    ledger.tx(DAY, code=5).event(NEW_BURN, amount=coin(UNITS_PER_TOKEN, "ueuro"))
    assert rows(builds.usdc_circulating_supply(spark, ledger.write()), *total_cols) == [
        (15, 4, 11)
    ]


def test_malformed_usdc_amount_keeps_daily_row_without_affecting_totals(spark, ledger):
    ledger.tx(DAY).event(OLD_MINT, amount=coin("n/a"))
    sources = Sources(spark, ledger.write())
    midnight = datetime(2025, 3, 10)
    assert rows(in_tokens(supply.compute_flow_totals(sources, USDC, "minted"))) == [
        (midnight, None)
    ]
    assert rows(in_tokens(supply.build_full_ledger(sources, USDC))) == [
        (midnight, 0, 0, 0, 0)
    ]


def test_sums_amounts_up_to_and_beyond_38_digits(spark, ledger):
    ledger.tx(DAY).event(OLD_MINT, amount=coin("1e32")).event(
        OLD_MINT, amount=coin(5 * 10**37)
    )
    ledger.tx("2025-03-11").event(NEW_MINT, amount=coin("1e46"))
    mint_rows = rows(builds.usdc_daily_mints(spark, ledger.write()), "usdc_minted")
    assert [amount for (amount,) in mint_rows] == pytest.approx(
        [5.00001e31, 1e40], rel=1e-12
    )
    ledger.tx(DAY).bridge(ANN, FOREIGN_ADDRESS, 10**32).send(ANN, BOB, coin(10**37))
    row = get_volume_row(spark, ledger, USDC)
    assert (row["ibc_volume"], row["send_volume"]) == pytest.approx(
        (1e26, 1e31), rel=1e-12
    )


@pytest.mark.parametrize("huge", [10**25, 10**37])
def test_net_flow_preserves_precision_with_large_amounts(spark, ledger, huge):
    ledger.tx(DAY).event(OLD_MINT, amount=coin(huge + 1)).event(
        OLD_BURN, amount=coin(huge)
    )
    ledger_df = in_tokens(
        supply.build_full_ledger(Sources(spark, ledger.write()), USDC)
    )
    assert rows(ledger_df, "daily_net_flow") == [(0.000001,)]


def test_swap_volume_uses_usdc_leg_for_usdc_and_input_amount_for_usdn(spark, ledger):
    ledger.tx(DAY).swap(
        ANN, 10 * UNITS_PER_TOKEN, USDC_DENOM, 9 * UNITS_PER_TOKEN, USDN_DENOM
    )
    ledger.tx(DAY).swap(
        ANN, 5 * UNITS_PER_TOKEN, USDN_DENOM, 4 * UNITS_PER_TOKEN, USDC_DENOM
    )
    assert [
        get_volume_row(spark, ledger, token)["swap_volume"] for token in (USDC, USDN)
    ] == [14, 15]


def test_only_usdc_sends_require_two_distinct_native_addresses(spark, ledger):
    for receiver, amount in ((ANN, 1), (FOREIGN_ADDRESS, 2), (BOB, 4)):
        coins = (
            coin(amount * UNITS_PER_TOKEN, denom) for denom in (USDC_DENOM, USDN_DENOM)
        )
        ledger.tx(DAY).send(ANN, receiver, None, *coins)
    assert [
        get_volume_row(spark, ledger, token)["send_volume"] for token in (USDC, USDN)
    ] == [4, 7]


def test_volume_is_gross_and_counts_duplicates_on_both_join_sides(spark, ledger):
    ledger.tx(DAY).bridge(ANN, FOREIGN_ADDRESS, 3 * UNITS_PER_TOKEN, USDN_DENOM)
    ledger.repeat_last("chain_transactions").repeat_last("bridge_transfers", 2)
    for message_type in chain.VAULT_MESSAGES:
        ledger.tx(DAY).message(message_type, {"amount": str(5 * UNITS_PER_TOKEN)})
    row = get_volume_row(spark, ledger, USDN)
    assert (row["bridge_volume"], row["vault_volume"], row["total_daily_volume"]) == (
        18,
        10,
        28,
    )


def test_inbound_cctp_switches_source_at_cutover(spark, ledger):
    for block_time, event_amount, table_amount in (
        ("2024-10-31 23:59:59.999999", 1, 10),
        ("2024-11-01", 20, 2),
    ):
        tx = (
            ledger.block_event(block_time)
            .tx(block_time)
            .cctp("0xabc", ANN, table_amount * UNITS_PER_TOKEN)
        )
        tx.event(chain.CCTP_INBOUND_EVENT, amount=f'"{event_amount * UNITS_PER_TOKEN}"')
    report_df = builds.usdc_daily_vol(spark, ledger.write())
    assert rows_in_order(
        report_df.select("date", "cctp_volume", "cumulative_volume")
    ) == [
        (date(2024, 11, 1), 2, 3),
        (date(2024, 10, 31), 1, 1),
    ]


@pytest.mark.parametrize(
    ("token", "amount"),
    [
        (USDC, "5"),
        (USDC, coin(5)),
        (USDC, [coin("all")]),
        (USDN, [coin("", USDN_DENOM)]),
    ],
)
def test_malformed_send_raises_only_when_included_in_report(
    spark, ledger, token, amount
):
    body = {"from_address": ANN, "to_address": BOB, "amount": amount}
    for tx in (
        ledger.tx(DAY, code=5),
        ledger.tx(DAY, listed=False),
        ledger.tx("2025-03-11"),
    ):
        tx.message(chain.SEND_MESSAGE, body)
    ledger.tx(DAY).message(
        chain.SEND_MESSAGE, {**body, "to_address": FOREIGN_ADDRESS, "amount": "5"}
    )
    assert get_volume_row(spark, ledger, token)["cumulative_volume"] == 0

    ledger.tx(DAY).message(chain.SEND_MESSAGE, body)
    with pytest.raises(PySparkException, match=f"Malformed amount in send on {DAY}"):
        get_volume_row(spark, ledger, token)


def test_new_and_cumulative_user_counts_include_each_user_once(spark, ledger):
    for day, addresses in ((1, [ANN, ANN, BOB]), (2, [ANN]), (4, [BOB, CAT])):
        for address in addresses:
            ledger.tx(f"2025-03-0{day}").bridge(address, None, 1)
    assert user_counts(spark, ledger, USDC) == [(2, 2, 2), (1, 0, 2), (2, 1, 3)]


def test_user_activity_matches_first_coin_for_usdc_and_any_coin_for_usdn(spark, ledger):
    ledger.tx(DAY).send(ANN, BOB, coin(1, "ueuro"), coin(1, USDN_DENOM), coin(2))
    assert user_counts(spark, ledger, USDC) == []
    assert user_counts(spark, ledger, USDN) == [(2, 2, 2)]


def test_only_usdn_counts_foreign_addresses_and_failed_bridge_transfers(spark, ledger):
    ledger.tx(DAY, code=5).bridge(FOREIGN_ADDRESS, ANN, 1).bridge(
        FOREIGN_ADDRESS, ANN, 1, USDN_DENOM
    )
    assert user_counts(spark, ledger, USDC) == []
    assert user_counts(spark, ledger, USDN) == [(2, 2, 2)]


def test_new_token_requires_only_a_definition(spark, ledger):
    euro = replace(
        USDC,
        symbol="euro",
        denom="ueuro",
        channels={"bridge": (BridgeAmounts(name="bridge", denom="ueuro"),)},
        activity=(BridgeParty(name="receiver", denom="ueuro", party="receiver"),),
    )
    ledger.tx(DAY).bridge(FOREIGN_ADDRESS, ANN, 6 * UNITS_PER_TOKEN, "ueuro").bridge(
        FOREIGN_ADDRESS, BOB, UNITS_PER_TOKEN
    )
    assert get_volume_row(spark, ledger, euro)["bridge_volume"] == 6
    assert user_counts(spark, ledger, euro) == [(1, 1, 1)]


def test_dates_are_utc_regardless_of_session_time_zone(spark, ledger):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    ledger.tx("2025-03-10 23:30").bridge(ANN, None, 1)
    assert rows(builds.usdc_dau(session, ledger.write()), "date") == [
        (date(2025, 3, 10),)
    ]
