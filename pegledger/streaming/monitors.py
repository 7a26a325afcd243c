"""Streaming bridge volume, vault position and peg aggregates that count each settled row once."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, isnull, window
from pyspark.sql.streaming import DataStreamWriter

from pegledger import chain
from pegledger.analytics.markets import get_usdn_trades
from pegledger.analytics.vault import get_vault_messages
from pegledger.functions.amounts import or_zero, safe_divide
from pegledger.functions.dates import trunc_to_hour, trunc_to_month
from pegledger.operators.joins import union_all
from pegledger.operators.outcomes import TX_HEIGHT_KEY, SUCCESS_CONDITION, settled
from pegledger.plans.warehouse import Warehouse
from pegledger.sources.schemas import MESSAGE_KEY
from pegledger.storage.journal import Journal, materialize_with_pruning_filter
from pegledger.storage.table import Table
from pegledger.storage.totals import add_changes
from pegledger.storage.writers import accumulate
from pegledger.streaming.runtime import Streams, batch_writer

# Each journal partition spans about a month of blocks, co-locating duplicates and join matches.
_BLOCKS_PER_PARTITION = 2_000_000
_BLOCK_PARTITION_COLUMN = "era"


def bridge_volume_stream(streams: Streams, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `live_bridge_volume`, the hourly settled bridge volume per stablecoin.

    Transfers and their transaction outcomes arrive independently, so both are stored in journals.
    A transfer is counted in the micro-batch that delivers the later of the two.
    """
    target = warehouse.table("live_bridge_volume", "month")
    group_keys = ["denom", "hour_start", "month"]
    join_keys = list(TX_HEIGHT_KEY)

    def process_batch(batch: DataFrame, _: int) -> None:
        transfers = _open_journal(target, "transfers", MESSAGE_KEY)
        outcomes = _open_journal(target, "outcomes", join_keys)
        batch, pruning_filter = materialize_with_pruning_filter(
            _with_block_partition(batch.distinct()),
            _BLOCK_PARTITION_COLUMN,
            "block_height",
        )
        is_outcome = isnull("message_index")
        new_transfers = transfers.record(batch.filter(~is_outcome))
        new_outcomes = outcomes.record(
            batch.filter(is_outcome).select(*join_keys, _BLOCK_PARTITION_COLUMN)
        )
        matched_dfs = [
            new_transfers.join(
                outcomes.table.read().filter(pruning_filter), join_keys, "left_semi"
            ),
            transfers.earlier()
            .filter(pruning_filter)
            .join(new_outcomes, join_keys, "left_semi"),
        ]
        hourly_volume = (
            union_all(matched_dfs)
            .withColumn("month", trunc_to_month("hour_start"))
            .groupBy(*group_keys)
            .agg(
                count("*").alias("transfers"),
                or_zero(F.sum("token_amount")).alias("volume"),
            )
        )
        accumulate(target, hourly_volume, group_keys, properties=transfers.completed)

    input_streams = [
        streams.read("bridge_transfers")
        .filter(col("token_denom").isin(*chain.STABLECOIN_DENOMS))
        .withColumns({"denom": col("token_denom"), "hour_start": trunc_to_hour()})
        .select(*MESSAGE_KEY, "denom", "hour_start", "token_amount"),
        streams.transactions().filter(SUCCESS_CONDITION).select(*join_keys),
    ]
    return batch_writer(union_all(input_streams), target, process_batch)


def vault_positions_stream(streams: Streams, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `live_vault_positions`: locks, unlocks and net amount locked per signer.

    A batch's signers are spread across the whole table, so changes are appended instead of merged.
    """
    target = warehouse.table("live_vault_positions")

    def process_batch(batch: DataFrame, _: int) -> None:
        journal = _open_journal(target, "actions", MESSAGE_KEY)
        is_lock = col("is_lock")
        changes = (
            journal.record(_with_block_partition(settled(*streams.outcomes_for(batch))))
            .groupBy("signer")
            .agg(
                count_if(is_lock).alias("locks"),
                count_if(~is_lock).alias("unlocks"),
                F.sum(expr("IF(is_lock, amount, -amount)")).alias("net_locked"),
                F.max("block_timestamp").alias("last_action_at"),
            )
        )
        add_changes(target, changes, ["signer"], ["last_action_at"], journal.completed)

    return batch_writer(get_vault_messages(streams), target, process_batch)


def peg_windows_stream(streams: Streams, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `live_peg_windows`: USDN trade totals in one-hour windows sliding every 15 minutes.

    A late trade updates all four windows that contain it. `peg_alerts` reads the result.
    """
    target = warehouse.table("live_peg_windows", "month")
    group_keys = ["window_start", "month"]

    def process_batch(batch: DataFrame, _: int) -> None:
        journal = _open_journal(target, "trades", MESSAGE_KEY)
        window_start = window("block_timestamp", "1 hour", "15 minutes")["start"]
        changes = (
            journal.record(_with_block_partition(settled(*streams.outcomes_for(batch))))
            .withColumn("window_start", window_start)
            .withColumn("month", trunc_to_month("window_start"))
            .groupBy(*group_keys)
            .agg(
                count("*").alias("trades"),
                *(F.sum(leg).alias(leg) for leg in ("usdc", "usdn")),
            )
        )
        accumulate(target, changes, group_keys, properties=journal.completed)

    return batch_writer(get_usdn_trades(streams), target, process_batch)


def peg_alerts(windows: DataFrame, tolerance: Decimal = Decimal("0.005")) -> DataFrame:
    """Compute each window's VWAP and flag deviations from 1 that exceed `tolerance`."""
    is_off_peg = F.abs(expr("usdc - usdn")) > floor(col("usdn") * tolerance)
    return windows.select(
        "window_start",
        "trades",
        safe_divide("usdc", "usdn").alias("vwap"),
        is_off_peg.alias("off_peg"),
    )


def _open_journal(target: Table, name: str, keys: Sequence[str]) -> Journal:
    return Journal(target, name, keys, _BLOCK_PARTITION_COLUMN, "block_height")


def _with_block_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _BLOCK_PARTITION_COLUMN, expr(f"block_height div {_BLOCKS_PER_PARTITION}")
    )
