"""Streaming versions of the core reports, using the same rules as the batch builds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pegledger.functions.amounts import with_token_columns
from pegledger.operators.joins import union_all
from pegledger.operators.outcomes import TX_HEIGHT_KEY
from pegledger.plans.incremental import add_activity
from pegledger.plans.warehouse import Warehouse
from pegledger.reports import supply
from pegledger.reports.blocks import BLOCK_KEY, count_transactions_per_block
from pegledger.reports.users import to_user_activity
from pegledger.storage.table import Properties
from pegledger.storage.writers import accumulate
from pegledger.streaming.runtime import Streams, batch_writer, idempotent_writer
from pegledger.tokens import Token
from pegledger.tokens.flows import sum_by_day
from pegledger.tokens.rules import (
    Rule,
    split_by_success_check,
    extract_candidates,
    filter_successful,
)


def supply_stream(
    streams: Streams, warehouse: Warehouse, token: Token
) -> DataStreamWriter:
    """Maintain the `live_<token>_supply` ledger. Late events restate it from their date onward."""
    ledger = warehouse.table(f"live_{token.symbol}_supply")
    rules = supply.build_event_rules(token.supply)

    def process_batch(batch: DataFrame, properties: Properties) -> None:
        daily_totals = sum_by_day(
            _filter_successful_batch(batch, rules, streams), rules
        )
        changes = supply.changes_from_totals(token, daily_totals)
        if ledger.exists():
            changes = changes.unionByName(
                supply.changes_from_ledger(token, ledger.read())
            )
        ledger.replace(
            with_token_columns(supply.build_supply_ledger(changes, token)), properties
        )

    return idempotent_writer(extract_candidates(streams, rules), ledger, process_batch)


def users_stream(
    streams: Streams, warehouse: Warehouse, token: Token
) -> DataStreamWriter:
    """Maintain `live_<token>_users`: exact daily counts of active, new and cumulative users."""
    target = warehouse.table(f"live_{token.symbol}_users")
    rules = token.activity_rules

    def process_batch(batch: DataFrame, _: int) -> None:
        add_activity(
            target,
            to_user_activity(_filter_successful_batch(batch, rules, streams), token),
        )

    return batch_writer(extract_candidates(streams, rules), target, process_batch)


def block_counts_stream(streams: Streams, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `live_block_counts`, rewriting only the date partitions affected by each batch."""
    target = warehouse.table("live_block_counts", "block_date")

    def process_batch(batch: DataFrame, properties: Properties) -> None:
        accumulate(
            target,
            count_transactions_per_block(batch),
            BLOCK_KEY,
            properties=properties,
        )

    return idempotent_writer(
        streams.read("evm_transactions").select(*BLOCK_KEY), target, process_batch
    )


def _filter_successful_batch(
    batch: DataFrame, rules: Sequence[Rule], streams: Streams
) -> DataFrame:
    """Filter a micro-batch of candidates to those that pass their rule's success check."""
    transactions = None
    if success_keys := {rule.success for rule in rules if rule.success}:
        batch, transactions = streams.outcomes_for(
            batch, same_height=success_keys == {TX_HEIGHT_KEY}
        )
    return union_all(
        filter_successful(
            batch.filter(col("rule").isin([rule.name for rule in group])),
            group,
            transactions,
        )
        for group in split_by_success_check(rules)
    )
