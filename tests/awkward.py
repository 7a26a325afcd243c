"""Generate a random ledger with many edge cases.

Addresses, amounts and timestamps have low cardinality, so ties and boundary values are common,
along with nulls, duplicates, late-arriving rows and heavy skew on one address. The corrupted JSON
and amounts are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from pegledger import chain
from pegledger.functions.dates import utc
from tests.ledger import ANN, BOB, CAT, DAN, FOREIGN_ADDRESS, Ledger, Tx

# The last two sort differently by code point than by UTF-16 code unit.
_ADDRESSES = [
    *[ANN] * 8,
    *[BOB, CAT, DAN] * 3,
    *[FOREIGN_ADDRESS, "0xabc", "HOME1ANN", " home1ann", "homevaloper1", "", None],
    *["home1ａ", "home1\U0001f600"],
]
_DENOMS = [*chain.STABLECOIN_DENOMS * 5, "agilt", "UUSDC", None]
_AMOUNTS = [
    *[100, 100, 99, 98, 101] * 3,
    1,
    0,
    -5,
    9_900,
    10_000,
    2_500_000,
    10**21 + 7,
    None,
]
_NUMERIC_TEXT = [
    "100",
    "100",
    "99",
    "2500000",
    "007",
    "1.5",
    "1e3",
    " 12 ",
    "-4",
    "+8",
    "0",
]
_BAD_TEXT = ["n/a", "", "25uusdc", "1,000", "٣"]
_ANCHORS = [
    "2023-11-17",
    "2024-11-01",
    "2025-03-01",
    "2025-03-05",
    "2025-05-14",
    "2025-05-31",
    "2025-06-24",
    "2025-06-29",
]
_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 15, 30, 60, 480, 1440, 43_200)
]
_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 0, 8, 30, 216, 2_000, -1)]


def build_edge_case_ledger(
    base_dir: Path, seed: int, num_transactions: int = 500
) -> Ledger:
    """Build a ledger on which every job succeeds: only failed transactions have bad amounts."""
    rng, ledger = Random(seed), Ledger(base_dir)
    for _ in range(num_transactions):
        code = rng.choice([0] * 10 + [5, 11, None])
        tx = ledger.tx(_random_timestamp(rng), code, listed=rng.random() > 0.03)
        _populate_transaction(tx, rng, well_formed=code == 0)
        if code == 0 and rng.random() < 0.1:
            next_day = tx.header["block_timestamp"] + timedelta(days=1)
            _populate_transaction(
                ledger.tx(next_day, rng.choice([0, 5]), tx.header["tx_id"]), rng, True
            )
    for _ in range(num_transactions // 8):
        _populate_block(ledger, rng)
        day = utc("2025-06-21") + timedelta(days=rng.randrange(10))
        ledger.evm(rng.randrange(60), day, rng.randint(1, 4))
    for address, kind in (
        (BOB, "farm"),
        (CAT, "retail"),
        (DAN, None),
        ("home1idle", "farm"),
    ):
        ledger.label(address, kind)

    for table_name, rows in ledger.rows.items():
        if table_name != "address_labels":
            for row in rows:
                row["ingested_at"] += rng.choice(_DELAYS)
            rows += rng.choices(rows, k=len(rows) // 10)
            rng.shuffle(rows)
    return ledger


def _random_timestamp(rng: Random) -> datetime:
    return utc(rng.choice(_ANCHORS)) + rng.choice(_OFFSETS) + rng.choice(_JITTERS)


def _populate_transaction(tx: Tx, rng: Random, well_formed: bool) -> None:
    choice = rng.choice
    texts = _NUMERIC_TEXT if well_formed else _NUMERIC_TEXT + _BAD_TEXT
    for _ in range(rng.randrange(3)):
        coins = [_random_coin(rng, texts) for _ in range(choice([1, 1, 1, 2, 0]))]
        amount = choice(
            [coins] * 15 + [None] + ([] if well_formed else ["5", {"denom": "uusdc"}])
        )
        parties = {
            field: _random_party(rng) for field in ("from_address", "to_address")
        }
        tx.message(
            chain.SEND_MESSAGE, _maybe_corrupt_json({**parties, "amount": amount}, rng)
        )
    message_types = [
        *chain.VAULT_MESSAGES * 3,
        *chain.USDC_ISSUER_MESSAGES,
        chain.CLAIM_YIELD_MESSAGE,
    ]
    body = {"signer": _random_party(rng), "amount": _random_json_amount(rng, texts)}
    tx.message(choice(message_types), _maybe_corrupt_json(body, rng))

    tx.bridge(
        *_random_transfer(rng),
        choice(_DENOMS),
        choice(["ibc", "ibc", "lane", "IBC", None]),
    )
    domains = choice(
        [("0", "4")] * 4 + [("4", "0"), ("4", "3"), ("4", "4"), ("0", "3"), (None, "4")]
    )
    denoms = [*["uusdc"] * 4, chain.USDC_OUTBOUND_DENOM, "uusdn", None]
    tx.cctp(*_random_transfer(rng), *domains, choice(denoms))
    tx.swap(
        choice(_ADDRESSES),
        choice(_AMOUNTS),
        choice(_DENOMS),
        choice(_AMOUNTS),
        choice(_DENOMS),
    )

    tx.event(
        "message",
        ("sender", choice(_ADDRESSES)),
        (choice(["sender", None]), choice(_ADDRESSES)),
    )
    supply_event = choice([*chain.USDC_MINT_EVENTS, *chain.USDC_BURN_EVENTS])
    tx.event(
        supply_event,
        amount=_maybe_corrupt_json(_random_coin(rng, _NUMERIC_TEXT + _BAD_TEXT), rng),
    )
    tx.event(
        chain.CCTP_INBOUND_EVENT,
        amount=_random_quoted_text(rng, _NUMERIC_TEXT + _BAD_TEXT),
    )
    if rng.random() < 0.1:
        tx.event(chain.USDN_BURN_EVENT, amount=_random_quoted_text(rng, _NUMERIC_TEXT))
    for event_type, party in (
        ("coin_spent", "spender"),
        *[("coin_received", "receiver")] * 2,
    ):
        pairs = [
            (party, choice(_ADDRESSES)),
            ("amount", _random_coin_list(rng)),
            (party, CAT),
        ]
        tx.event(event_type, *pairs[: choice([2, 2, 2, 3, 1])])


def _populate_block(ledger: Ledger, rng: Random) -> None:
    block_time = _random_timestamp(rng)
    amount = _random_quoted_text(rng, _NUMERIC_TEXT)
    recipient = _random_quoted_text(rng, _ADDRESSES)
    ledger.block_event(
        block_time, chain.USDN_MINT_EVENT, recipient=recipient, amount=amount
    )
    ledger.block_event(
        block_time,
        chain.USDN_YIELD_EVENT,
        yield_accrued=_random_quoted_text(rng, _NUMERIC_TEXT),
    )
    receiver = rng.choice(_ADDRESSES)
    ledger.block_event(
        block_time,
        chain.COIN_RECEIVED_EVENT,
        receiver=receiver,
        amount=_random_coin_list(rng),
    )


def _random_transfer(rng: Random) -> tuple:
    return rng.choice(_ADDRESSES), rng.choice(_ADDRESSES), rng.choice(_AMOUNTS)


def _random_party(rng: Random) -> object:
    return rng.choice([*_ADDRESSES, 7, [ANN], "[x"])


def _random_json_amount(rng: Random, texts: list[str]) -> object:
    return rng.choice([*texts, *["100"] * 6, 100, 2.5, 10**24, None, ["5"]])


def _random_coin(rng: Random, texts: list[str]) -> object:
    complete_coin = {
        "denom": rng.choice(_DENOMS),
        "amount": _random_json_amount(rng, texts),
    }
    return rng.choice([complete_coin] * 18 + [None, "5uusdc", {"denom": "uusdc"}])


def _random_coin_list(rng: Random) -> str | None:
    entries = [
        "100uusdc",
        "300uusdc",
        "100uusdn",
        "0uusdn",
        "7agilt",
        " 5uusdc",
        "1.5uusdc",
        "",
    ]
    return rng.choice(
        [",".join(rng.choices(entries, k=rng.randint(1, 3)))] * 15 + [None]
    )


def _random_quoted_text(rng: Random, texts: list) -> str | None:
    text = rng.choice(texts)
    return text and rng.choice([f'"{text}"'] * 6 + [text, None])


def _maybe_corrupt_json(value: object, rng: Random) -> str | None:
    text = json.dumps(value, indent=rng.choice([None, None, 2]))
    return rng.choice(
        [text] * 25 + [None, "", text[:-3], text + " x", text * 2, f"[{text}]"]
    )
