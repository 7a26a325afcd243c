"""Builders for small raw test tables. Addresses, hashes and amounts are synthetic."""

import json
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pegledger import chain
from pegledger.functions.dates import utc
from pegledger.sources.schemas import SCHEMAS

ANN = "home1ann"
BOB = "home1bob"
CAT = "home1cat"
DAN = "home1dan"
FOREIGN_ADDRESS = "osmo1zed"
UNITS_PER_TOKEN = 1_000_000

TimestampLike = str | datetime


def coin(amount: object, denom: str | None = chain.USDC_DENOM) -> dict:
    """Build a coin in the format used by messages and USDC events."""
    return {"denom": denom, "amount": str(amount)}


def write_rows(name: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file with the schema of the raw table `name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


class Ledger:
    """Builder for all raw tables. Block height defaults to the block's Unix time in seconds."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._counters: Counter = Counter()

    def tx(
        self,
        block_time: TimestampLike,
        code: int | None = 0,
        tx_id: str | None = None,
        ingested: TimestampLike | None = None,
        listed: bool = True,
    ) -> "Tx":
        """Add a transaction. With `listed=False`, omit its `chain_transactions` row."""
        header = {
            "tx_id": tx_id or f"tx{self.next('tx'):04d}",
            **_block(block_time, ingested),
        }
        if listed:
            self.rows["chain_transactions"].append({**header, "tx_code": code})
        return Tx(self, header)

    def block_event(
        self,
        block_time: TimestampLike,
        event_type: str = "rewards",
        ingested: TimestampLike | None = None,
        **attributes,
    ) -> Self:
        """Add a block-level event. The default event only makes its date appear in reports."""
        pairs = list(attributes.items()) or [("validator", "homevaloper1")]
        self.add_event("block_events", _block(block_time, ingested), event_type, pairs)
        return self

    def evm(
        self,
        block_number: int,
        block_time: TimestampLike,
        count: int = 1,
        ingested: TimestampLike | None = None,
    ) -> Self:
        """Add `count` transactions to a block of the EVM chain."""
        for _ in range(count):
            key_fields = {
                "block_number": block_number,
                "tx_index": self.next("evm", block_number),
            }
            self.rows["evm_transactions"].append(
                {
                    **_block(block_time, ingested),
                    **key_fields,
                    "block_date": utc(block_time).date(),
                }
            )
        return self

    def label(self, address: str, kind: str | None) -> Self:
        """Label an address."""
        self.rows["address_labels"].append({"address": address, "kind": kind})
        return self

    def repeat_last(self, name: str, times: int = 1) -> Self:
        """Duplicate a table's last row to simulate redelivery."""
        self.rows[name] += self.rows[name][-1:] * times
        return self

    def add_event(
        self, name: str, header: dict, event_type: str, pairs: list[tuple]
    ) -> None:
        """Add one row per attribute key-value pair. Dict values are serialised as JSON."""
        event_index = self.next(name, header.get("tx_id"), header["block_height"])
        for attribute_index, (key, value) in enumerate(pairs):
            attribute = {"attribute_key": key, "attribute_value": _text(value)}
            key_fields = {
                "event_index": event_index,
                "attribute_index": attribute_index,
            }
            self.rows[name].append(
                {**header, **key_fields, "event_type": event_type, **attribute}
            )

    def next(self, *scope: object) -> int:
        """Return the next zero-based sequence number for the given scope."""
        self._counters[scope] += 1
        return self._counters[scope] - 1

    def write(self) -> str:
        """Write a snapshot of all tables to a new directory and return its path."""
        output_dir = self.folder / f"raw-{self.next('write')}"
        for name, rows in self.rows.items():
            write_rows(name, rows, output_dir / f"{name}.parquet")
        return str(output_dir)


@dataclass(frozen=True)
class Tx:
    """Builder for a transaction's events, messages, transfers and swaps."""

    ledger: Ledger
    header: dict

    def event(self, event_type: str, *pairs: tuple, **attributes) -> Self:
        all_pairs = [*pairs, *attributes.items()]
        self.ledger.add_event("message_events", self.header, event_type, all_pairs)
        return self

    def move(self, spender: str | None, receiver: str | None, coins: str) -> Self:
        """Add the events for a transfer. Omit the spender for a mint or the receiver for a burn."""
        if spender:
            self.event(chain.COIN_SPENT_EVENT, spender=spender, amount=coins)
        if receiver:
            self.event(chain.COIN_RECEIVED_EVENT, receiver=receiver, amount=coins)
        return self

    def message(self, message_type: str, body: object) -> Self:
        return self._fact("tx_messages", message_type=message_type, message=_text(body))

    def send(self, sender: object, receiver: object, *coins: object) -> Self:
        body = {"from_address": sender, "to_address": receiver, "amount": coins}
        return self.message(chain.SEND_MESSAGE, body)

    def bridge(
        self, sender, receiver, amount, denom=chain.USDC_DENOM, protocol="ibc"
    ) -> Self:
        transfer = _transfer_fields(sender, receiver, amount, denom)
        return self._fact("bridge_transfers", protocol=protocol, **transfer)

    def cctp(
        self, sender, receiver, amount, src="0", dst="4", denom=chain.USDC_DENOM
    ) -> Self:
        transfer = _transfer_fields(sender, receiver, amount, denom)
        return self._fact(
            "cctp_transactions", src_domain=src, dst_domain=dst, **transfer
        )

    def swap(self, sender, amount_in, denom_in, amount_out, denom_out) -> Self:
        paid = {"token_amount_in": amount_in, "token_denom_in": denom_in}
        received = {"token_amount_out": amount_out, "token_denom_out": denom_out}
        return self._fact("swaps", sender=sender, **paid, **received)

    def _fact(self, name: str, **columns) -> Self:
        message_index = self.ledger.next(
            name, self.header["tx_id"], self.header["block_height"]
        )
        self.ledger.rows[name].append(
            {**self.header, "message_index": message_index, **columns}
        )
        return self


def _block(block_time: TimestampLike, ingested: TimestampLike | None) -> dict:
    timestamps = {
        "block_timestamp": utc(block_time),
        "ingested_at": utc(ingested or block_time),
    }
    return {"block_height": int(utc(block_time).timestamp()), **timestamps}


def _transfer_fields(sender, receiver, amount, denom) -> dict:
    return {
        "sender": sender,
        "receiver": receiver,
        "token_amount": amount,
        "token_denom": denom,
    }


def _text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
