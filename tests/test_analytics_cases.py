"""Tests for each analytics job on small inputs with hand-computed expected results.

The inputs include a row that each filter must reject. The malformed JSON and amounts are synthetic.
"""

from datetime import date, datetime

import pytest

from pegledger import chain
from pegledger.analytics import (
    addresses,
    balances,
    dashboards,
    engagement,
    events,
    markets,
    patterns,
    transfers,
    vault,
)
from pegledger.chain import USDC_OUTBOUND_DENOM
from tests.compare import assert_same_rows, rows
from tests.ledger import ANN, BOB, CAT, DAN, FOREIGN_ADDRESS, UNITS_PER_TOKEN, coin

AT = "2025-03-10"
DAY = date(2025, 3, 10)
NEXT_DAY = date(2025, 3, 11)
MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


@pytest.fixture
def expect(spark, ledger):
    """Return a helper that asserts a job's output for the ledger, on all or selected columns."""

    def assert_job_output(job, expected, columns=""):
        assert_same_rows(rows(job(spark, ledger.write()), *columns.split()), expected)

    return assert_job_output


def test_send_coins_token_transfers_and_daily_report(ledger, expect):
    ledger.tx(AT, code=5).send(ANN, BOB, coin(9))
    tx = ledger.tx(AT).message("/other", {"amount": [coin(9)]})
    tx.message(
        chain.SEND_MESSAGE, '{"amount": [{"denom": "uusdc", "amount": "9"}]},1] junk'
    )
    tx.send(ANN, 7, coin(1), None, coin(0), coin("1.0"))
    tx.bridge(FOREIGN_ADDRESS, BOB, 2).bridge(ANN, BOB, 9, None)
    tx.cctp(ANN, ANN, 4, denom=USDC_OUTBOUND_DENOM)
    ledger.repeat_last("tx_messages").repeat_last("cctp_transactions")
    coins = [
        (0, 9, False),
        (0, 1, True),
        (1, None, True),
        (2, 0, True),
        (3, None, True),
    ]
    expect(transfers.send_coins, coins, "coin_index amount settled")
    transfer_rows = [("send", None, 1), ("bridge", BOB, 2), ("cctp", ANN, 4)]
    expect(transfers.token_transfers, transfer_rows, "channel receiver amount")

    ledger.tx("2025-03-11").bridge(ANN, CAT, 10).bridge(
        FOREIGN_ADDRESS, None, 10**30, "agilt"
    )
    daily_rows = [
        ("uusdc", DAY, 3, 7, 7, 2, 2, 2),
        ("uusdc", NEXT_DAY, 1, 10, 17, 2, 1, 3),
        ("agilt", NEXT_DAY, 1, 10**30, 10**30, 0, 0, 0),
    ]
    expect(transfers.all_token_daily_report, daily_rows)


def test_rollups_use_distinct_senders_and_lower_median(ledger, expect):
    ledger.tx("2025-03-11").bridge(ANN, BOB, 1).bridge(ANN, BOB, 5).bridge(None, BOB, 7)
    ledger.tx("2025-03-11").send(ANN, BOB, coin(9), coin(99, "agilt"))
    channels = [("bridge", 3, 13, 1, 5), ("send", 1, 9, 1, 9), ("all", 4, 22, 1, 5)]
    periods = [("day", NEXT_DAY), ("week", DAY), ("month", MARCH)]
    expect(
        transfers.volume_period_rollup,
        [("uusdc", *p, *c) for p in periods for c in channels],
    )


def test_net_flows_include_only_usdc_for_cctp_and_both_tokens_for_bridges(
    ledger, expect
):
    tx = (
        ledger.tx(AT)
        .cctp("0x1", ANN, 10)
        .cctp(ANN, "0x1", 3, "4", "0", USDC_OUTBOUND_DENOM)
    )
    tx.cctp("0x1", ANN, 99, denom="uusdn").cctp("0x1", ANN, -99)
    for domains in (("4", "4"), ("0", "3"), (None, "4")):
        tx.cctp("0x1", ANN, 99, *domains)
    tx.bridge(ANN, BOB, 99).bridge(None, ANN, 99).bridge(
        FOREIGN_ADDRESS, ANN, 99, "agilt"
    )
    tx.bridge(ANN, FOREIGN_ADDRESS, 5, "uusdn")
    ledger.repeat_last("bridge_transfers").tx(AT, code=5).cctp("0x1", ANN, 99)
    flows = [
        ("cctp", "0", "uusdc", DAY, 10, 3, 7),
        ("bridge", "osmo", "uusdn", DAY, 0, 5, -5),
    ]
    expect(transfers.cross_chain_net_flows, flows)


def test_cctp_volume_switches_source_at_cutover(ledger, expect):
    for timestamp in ("2023-11-16", "2024-10-31", "2024-11-01"):
        tx = (
            ledger.tx(timestamp)
            .cctp("0x1", ANN, UNITS_PER_TOKEN)
            .cctp(ANN, "0x1", 99, "4", "0")
        )
        tx.cctp(ANN, "0x1", 2 * UNITS_PER_TOKEN, "4", "0", USDC_OUTBOUND_DENOM)
        for amount in (f'"{4 * UNITS_PER_TOKEN}"', "-99"):
            tx.event(chain.CCTP_INBOUND_EVENT, amount=amount)
    volumes = [("current", 3), ("legacy_in", 4), ("legacy_out", 2)]
    expect(dashboards.usdc_cctp_volume_by_source, volumes, "source volume")


def test_overview_forward_fills_supply_and_yield_uses_opening_supply(ledger, expect):
    ledger.block_event(
        "2025-03-02", chain.USDN_MINT_EVENT, amount=str(100 * UNITS_PER_TOKEN)
    )
    ledger.block_event(
        "2025-03-04", chain.USDN_YIELD_EVENT, yield_accrued=str(25 * UNITS_PER_TOKEN)
    )
    ledger.block_event(AT).tx(AT).bridge(ANN, BOB, 50 * UNITS_PER_TOKEN, "uusdn")
    ledger.tx("2025-03-11").bridge(ANN, CAT, 99, "uusdn")
    inactive_rows = [
        ("usdc", date(2025, 3, day), 0, 0, 0, 0, None, None) for day in (2, 4, 10)
    ]
    expect(
        dashboards.token_daily_overview,
        [*inactive_rows, ("usdn", DAY, 50, 125, 2, 2, 0.4, 25)],
    )
    rates = [
        (date(2025, 3, 2), 0, 0, None, None),
        (date(2025, 3, 4), 25, 100, 0.25, 365 / 28),
    ]
    expect(dashboards.usdn_yield_rate, rates)


def test_balances_and_holders(ledger, expect):
    ledger.tx(AT).move(None, ANN, "60uusdc,40uusdc,9agilt, 9uusdc,1.5uusdc")
    ledger.repeat_last("message_events").tx(AT, code=5).move(None, DAN, "99uusdc")
    ledger.tx(AT).move(None, CAT, "5uusdc")
    ledger.tx("2025-03-12").move(CAT, BOB, "20uusdc")
    closing_balances = [(ANN, 100, 100), (CAT, 5, 5), (CAT, -20, -15), (BOB, 20, 20)]
    expect(
        balances.daily_address_balances, closing_balances, "address net_change balance"
    )
    expect(
        balances.daily_holder_counts,
        [(2, 2, 0), (2, 0, 0), (2, 1, 1)],
        "holders gained lost",
    )
    expect(balances.holder_concentration, [("uusdc", 2, 120, 80 / 240, 100 / 120, 1)])

    ledger.tx("2025-04-30").move(None, BOB, "80uusdc")
    rankings = [(MARCH, 1, ANN), (MARCH, 2, BOB), (APRIL, 1, ANN), (APRIL, 2, BOB)]
    expect(balances.top_holders_monthly, rankings, "month place address")
    dormant_supply = [(MARCH, 0, 120), (APRIL, 0, 100), (APRIL, 1, 100)]
    expect(balances.dormant_supply_monthly, dormant_supply, "month months_idle balance")


def test_yield_attribution_uses_previous_day_balances(ledger, expect):
    ledger.tx(AT).move(DAN, ANN, "100uusdn").move(None, CAT, "99uusdc")
    ledger.tx("2025-03-11").move(None, BOB, "300uusdn")
    for day, tokens in ((10, 99), (11, 1), (12, 8), (13, -99)):
        ledger.block_event(
            f"2025-03-{day}",
            chain.USDN_YIELD_EVENT,
            yield_accrued=tokens * UNITS_PER_TOKEN,
        )
    expect(balances.usdn_yield_attribution, [(ANN, MARCH, 2, 3), (BOB, MARCH, 1, 6)])


def test_vault_unlocks_match_locks_in_fifo_order(ledger, expect):
    lock, unlock = chain.VAULT_MESSAGES
    tx = ledger.tx(AT).message(lock, {"signer": 7, "amount": "99"})
    for amount in ("10", "0", "-99", 5):
        tx.message(lock, {"signer": ANN, "amount": amount})
    ledger.repeat_last("tx_messages").tx(AT, code=5).message(
        unlock, {"signer": ANN, "amount": 9}
    )
    ledger.tx("2025-03-11").message(unlock, {"signer": ANN, "amount": "12"})
    expect(vault.vault_locked_daily, [(DAY, 15, 0, 1, 15), (NEXT_DAY, 0, 12, 1, 3)])
    lots = [(1, 1, 10), (2, 1, 2), (2, 0, 3)]
    expect(vault.vault_lot_matching, lots, "lock_seq unlock_seq amount")


def test_prices_use_only_settled_usdc_usdn_swaps(ledger, expect):
    ledger.tx(f"{AT} 09:59").bridge(ANN, BOB, UNITS_PER_TOKEN, "uusdn")
    ledger.tx(f"{AT} 10:00").swap(ANN, 200, "uusdc", 100, "uusdn").bridge(ANN, BOB, 99)
    ledger.repeat_last("swaps").tx(f"{AT} 10:10", code=5).swap(
        ANN, 9, "uusdc", 1, "uusdn"
    )
    tx = ledger.tx(f"{AT} 10:20").swap(ANN, 0, "uusdc", 1, "uusdn")
    tx.swap(ANN, 9, "ueuro", 1, "uusdn").bridge(ANN, BOB, 3 * UNITS_PER_TOKEN, "uusdn")
    ledger.tx(f"{AT} 10:30").swap(ANN, 400, "uusdn", 200, "uusdc").bridge(
        ANN, BOB, UNITS_PER_TOKEN, "uusdn"
    )
    expect(
        markets.swap_price_candles,
        [(datetime(2025, 3, 10, 10), 2, 2, 2, 0.5, 0.5, 500, 0.8)],
    )
    valuations = [(None, None), (2.0, 6.0), (0.5, 0.5)]
    expect(markets.usdn_transfers_at_market_rate, valuations, "price usdc_value")


def test_pass_through_matches_first_outflow_within_time_and_amount_bounds(
    ledger, expect
):
    ledger.tx(f"{AT} 09:59").bridge(ANN, FOREIGN_ADDRESS, 1000)
    tx = (
        ledger.tx(f"{AT} 10:00")
        .cctp("0x1", ANN, 1000)
        .cctp("0x1", BOB, 1000)
        .cctp("0x1", None, 9)
    )
    tx.bridge(ANN, FOREIGN_ADDRESS, 989).bridge(ANN, FOREIGN_ADDRESS, 1001).bridge(
        ANN, FOREIGN_ADDRESS, 1000, "uusdn"
    )
    ledger.tx(f"{AT} 10:30", code=5).bridge(ANN, FOREIGN_ADDRESS, 1000)
    ledger.tx(f"{AT} 11:00").bridge(ANN, FOREIGN_ADDRESS, 990).bridge(
        ANN, FOREIGN_ADDRESS, 1000
    )
    ledger.tx(f"{AT} 11:00:01").bridge(BOB, FOREIGN_ADDRESS, 1000)
    expect(
        patterns.pass_through_transfers,
        [(ANN, 990), (BOB, None)],
        "receiver amount_out",
    )


def test_round_trip_requires_same_denom_and_amount_within_one_day(ledger, expect):
    ledger.tx(AT).send(ANN, BOB, coin(10), coin(20), coin(40)).send(BOB, ANN, coin(20))
    ledger.tx(AT).send(ANN, ANN, coin(5))
    ledger.tx("2025-03-11").send(BOB, ANN, coin(10), coin(40, "agilt")).bridge(
        BOB, ANN, 40
    )
    ledger.tx("2025-03-11 00:00:01").send(BOB, ANN, coin(40))
    expect(patterns.round_trip_sends, [("uusdc", ANN, BOB, 3, 1, 10)])
    volumes = [(DAY, 95, 80), (NEXT_DAY, 50, 50)]
    expect(patterns.organic_send_volume, volumes, "date gross_volume organic_volume")


def test_unusual_transfer_exceeds_ten_times_mean_of_at_least_five_prior_transfers(
    ledger, expect
):
    ledger.tx("2025-02-07").send(ANN, BOB, coin(9999)).send(BOB, ANN, coin(10))
    ledger.tx("2025-02-08").send(ANN, BOB, *[coin(10)] * 5).send(
        BOB, ANN, *[coin(10)] * 4
    )
    ledger.tx(AT).send(ANN, BOB, coin(100), coin(101), coin(999, "uusdn")).send(
        BOB, ANN, coin(999)
    )
    expect(
        patterns.unusual_transfers, [(101, 5, 10)], "amount history_count history_mean"
    )


def test_user_activity_retention_and_churn(spark, ledger, expect):
    for timestamp, address in (
        (AT, ANN),
        ("2025-03-11", ANN),
        ("2025-03-17", BOB),
        ("2025-05-01", ANN),
    ):
        ledger.tx(timestamp).bridge(address, FOREIGN_ADDRESS, 1)
    ledger.tx(AT, code=5).bridge(DAN, FOREIGN_ADDRESS, 1)
    # A tx_id that succeeded at another block height counts for USDC, but not for USDN.
    ledger.tx("2025-05-01", tx_id="again").send(ANN, CAT, coin(1, "uusdn"))
    ledger.tx("2025-03-17", 5, "again").send(BOB, DAN, coin(1), coin(1, "uusdn"))
    activity = [("usdc", ANN, "bridge_transfers")] * 3 + [
        ("usdc", BOB, "bridge_transfers")
    ]
    activity += [
        (*user, "tx_messages") for user in (("usdc", BOB), ("usdn", ANN), ("usdn", CAT))
    ]
    expect(engagement.user_activity, activity, "token user_address source")
    streaks = [(ANN, 3, 2), (BOB, 1, 1), (ANN, 1, 1), (CAT, 1, 1)]
    expect(
        engagement.address_first_seen,
        streaks,
        "user_address active_days longest_streak",
    )
    cohorts = [(MARCH, 0, 2, 2), (MARCH, 1, 2, 0), (MARCH, 2, 2, 1), (MAY, 0, 2, 2)]
    expect(
        engagement.cohort_retention,
        cohorts,
        "cohort_month months_since cohort_size retained",
    )
    expect(
        engagement.token_user_overlap, [(MARCH, 2, 0, 0, 0, 0), (MAY, 0, 1, 1, 2, 1)]
    )

    source_dir = ledger.write()
    weeks = [
        row[2:] for row in rows(engagement.weekly_growth_accounting(spark, source_dir))
    ]
    assert weeks[:4] == [
        (1, 1, 0, 0, 0),
        (1, 1, 0, 0, 1),
        (0, 0, 0, 0, 1),
        (0, 0, 0, 0, 0),
    ]
    assert weeks[7:] == [(1, 0, 0, 1, 0), (2, 2, 0, 0, 0)]
    days = [
        row[2:5] for row in rows(engagement.rolling_active_users(spark, source_dir))
    ]
    assert [days[n] for n in (7, 8, 30, 31)] == [
        (1, 2, 2),
        (0, 1, 2),
        (0, 0, 2),
        (0, 0, 1),
    ]


def test_address_profiles_and_adoption_funnel(ledger, expect):
    ledger.tx("2025-02-28").cctp("0x1", CAT, 1)
    ledger.tx(AT).cctp("0x1", ANN, 1).cctp("0x1", BOB, 1).swap(
        BOB, 1, "uusdc", 1, "uusdn"
    )
    ledger.tx("2025-03-11").swap(ANN, 1, "uusdc", 1, "uusdn").swap(
        BOB, 1, "uusdn", 1, "uusdc"
    )
    ledger.tx("2025-03-11", code=5).swap(BOB, 1, "uusdc", 1, "uusdn")
    tx = ledger.tx("2025-03-12").send(CAT, CAT)
    for signer in (ANN, BOB):
        tx.message(chain.LOCK_MESSAGE, {"signer": signer})
    ledger.repeat_last("tx_messages")
    expect(addresses.usdn_adoption_funnel, [(ANN, 3), (BOB, 1)], "address steps_done")
    profiles = [(ANN, 0, 0, 1, 1, 3), (BOB, 0, 0, 2, 1, 3), (CAT, 1, 1, 0, 0, 2)]
    columns = "address sends_out sends_in swap_count vault_count active_days"
    expect(addresses.address_profiles, profiles, columns)


def test_session_ends_when_inactivity_exceeds_thirty_minutes(ledger, expect):
    for time_of_day, code in (
        ("10:00", 0),
        ("10:30", 0),
        ("10:45", 5),
        ("11:00:00.000001", 0),
    ):
        ledger.tx(f"{AT} {time_of_day}", code).event(
            "message", ("sender", ANN), sender=ANN, action=BOB
        )
    ledger.tx(f"{AT} 10:50").event("transfer", sender=ANN).event("message", sender=None)
    expect(addresses.address_sessions, [(ANN, 2), (ANN, 1)], "address actions")


def test_events_are_decoded_and_indexed_regardless_of_tx_status(ledger, expect):
    ledger.tx(AT, 5, "b").event(
        "e", ("to", f'"{ANN}"'), (None, ANN), ("from", ANN), ("to", None)
    )
    ledger.repeat_last("message_events").tx("2025-03-11", 0, "a").event(
        "e", by=ANN, x=f" {BOB}"
    )
    keys = [("b", ["to", None, "from", "to"]), ("a", ["by", "x"])]
    expect(events.decoded_events, keys, "tx_id attribute_keys")
    history = [(ANN, "from,to", 1, None), (ANN, "by", 2, "b")]
    expect(events.address_tx_history, history, "address roles seq previous_tx_id")
