"""Taint analysis: the share of each USDC balance that originates from flagged addresses.

Funds mix pro rata at every movement. Payments from flagged addresses are fully tainted. Any other
payment carries the payer's current tainted share, up to their known balance. Each transaction
pools its payments, and all its receivers get the pool's share; newly minted or bridged-in funds
are clean. Block-level events are ordered first, then transactions by position, then transactions
without a position by ID.

Processing one movement at a time would be fully sequential. Instead, history is range-partitioned
into periods with equal movement counts, which are replayed in parallel. Taint is linear, so the
closing share of a holder (an address or a pool) is `retention * opening + gain`. Chaining these
per holder refines the opening shares, and periods whose opening shares changed are replayed.

Any number of payments within a period therefore take one iteration, and there are never more
iterations than periods. A high-activity address or a huge transaction simply spans many periods.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    substr,
    when,
)

from pegledger.analytics.balances import get_coin_movements
from pegledger.chain import USDC_DENOM
from pegledger.functions.amounts import safe_divide, sum_if
from pegledger.graph.tracing import get_flagged_addresses
from pegledger.operators.joins import skew_safe_join, union_all
from pegledger.operators.ordered import scan
from pegledger.operators.outcomes import TX_HEIGHT_KEY
from pegledger.session import add_package_to_pythonpath
from pegledger.sources import Sources
from pegledger.storage.scratch import discard, materialize, materialize_with

MOVEMENTS_PER_PERIOD = 500_000

_ORDER = ("block_height", "tx_position", "tx_id")
_FIRST, _LAST = -(2**63), 2**63 - 1
# Key prefixes that identify the holder type.
_ADDRESS, _POOL = "a", "p"
_ACCOUNT = "holder string, period int, retention double, gain double, pays boolean, assumed double"


def compute_taint_shares(
    movements: DataFrame,
    flagged: DataFrame,
    tolerance: float = 1e-9,
    movements_per_period: int = MOVEMENTS_PER_PERIOD,
) -> DataFrame:
    """Compute each address's final `balance` and `tainted_share` from movements of one denom.

    Shares are accurate to within `tolerance`: an error in an opening share shifts a later share by
    at most the same amount, and iteration stops only once the total error is within `tolerance`.
    """
    add_package_to_pythonpath(movements.sparkSession)
    changes, metrics = materialize_with(
        _compute_net_changes(movements, flagged), count=count("*")
    )
    parallelism = movements.sparkSession.sparkContext.defaultParallelism
    steps = _steps(
        changes, max(ceil(metrics["count"] / movements_per_period), parallelism)
    )

    closing_share = max_by(expr("opening * retention + gain"), "period")
    shares = (
        _solve_opening_shares(steps, tolerance)
        .filter(col("holder").startswith(_ADDRESS))
        .groupBy(substr("holder", lit(2)).alias("address"))
        .agg(least(closing_share, lit(1.0)).alias("share"))
    )
    discard(steps)
    share = expr(
        "CASE WHEN is_flagged THEN 1 WHEN balance > 0 THEN nvl(share, 0) ELSE 0 END"
    )
    return (
        changes.groupBy("address", "is_flagged")
        .agg(F.sum("change").alias("balance"))
        .join(shares, "address", "left")
        .select(
            "address",
            "is_flagged",
            "balance",
            (greatest("balance", lit(0)) * share).alias("tainted_balance"),
            share.alias("tainted_share"),
        )
    )


def tainted_balance_shares(
    spark: SparkSession, source_dir: str, kind: str = "farm"
) -> DataFrame:
    """Return each address's USDC balance (micro-units) and the part tainted by label `kind`."""
    sources = Sources(spark, source_dir)
    positions = (
        sources.read("tx_positions").select(*TX_HEIGHT_KEY, "tx_position").distinct()
    )
    movements = skew_safe_join(
        get_coin_movements(sources, [USDC_DENOM]), positions, TX_HEIGHT_KEY, "left"
    )
    return compute_taint_shares(movements, get_flagged_addresses(sources, kind))


def _compute_net_changes(movements: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute each address's net balance `change` per transaction."""
    raw_position = (
        col("tx_position") if "tx_position" in movements.columns else lit(None)
    )
    position = when(isnull("tx_id"), _FIRST).otherwise(
        coalesce(raw_position, lit(_LAST))
    )
    return (
        movements.withColumn("tx_position", position)
        .fillna({"tx_id": ""})
        .groupBy("address", *_ORDER)
        .agg(F.sum("change").alias("change"))
        .join(flagged.withColumn("is_flagged", lit(True)), "address", "left")
        .fillna({"is_flagged": False})
    )


def _steps(changes: DataFrame, num_periods: int) -> DataFrame:
    """Convert each change to a share update step: `target = keep * target + rate * source`.

    A flagged payer is represented by a null source, whose share is always 1.
    """
    paid = expr("greatest(-change, 0)")
    received = expr("greatest(change, 0)")
    pools = changes.groupBy(*TX_HEIGHT_KEY).agg(
        greatest(F.sum(paid), F.sum(received)).alias("pool_size")
    )
    history = scan(changes, ["address"], _ORDER, running={"balance": col("change")})

    is_receipt = col("change") > 0
    prev_balance = expr("greatest(balance - change, 0)")
    address_key = when(~col("is_flagged"), concat(lit(_ADDRESS), "address"))
    pool_key = concat_ws(" ", lit(_POOL), *TX_HEIGHT_KEY)
    covered_amount = when(address_key.isNull(), paid).otherwise(
        least(paid, prev_balance)
    )
    receipt = (
        pool_key,
        address_key,
        safe_divide(prev_balance, prev_balance + received),
        safe_divide(received, prev_balance + received),
    )
    payment = (
        address_key,
        pool_key,
        lit(1.0),
        safe_divide(covered_amount, "pool_size"),
    )
    step_columns = ("source", "target", "keep", "rate")
    step_exprs = (
        when(is_receipt, on_receipt).otherwise(on_payment)
        for on_receipt, on_payment in zip(receipt, payment)
    )
    sort_keys = (*_ORDER, "is_receipt", "address")
    return materialize(
        skew_safe_join(history.filter("change != 0"), pools, TX_HEIGHT_KEY)
        .withColumns(dict(zip(step_columns, step_exprs)))
        .filter("target IS NOT NULL")
        .withColumn("is_receipt", is_receipt)
        .repartitionByRange(num_periods, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *step_columns,
            spark_partition_id().alias("period"),
            monotonically_increasing_id().alias("place"),
        )
    )


def _solve_opening_shares(steps: DataFrame, tolerance: float) -> DataFrame:
    """Iterate until the `opening` shares converge and return one account per holder and period."""
    error = when(col("pays"), F.abs(col("opening") - col("assumed")))
    openings = steps.selectExpr("target AS holder", "period", "0D AS opening").limit(0)
    stale_steps, unchanged, previous = steps, [], []
    while True:
        by_period = union_all([stale_steps, openings]).groupBy("period")
        accounts, metrics = materialize_with(
            union_all([by_period.applyInArrow(_replay_period, _ACCOUNT), *unchanged])
            .repartition("holder")
            .sortWithinPartitions("holder", "period")
            .mapInArrow(_propagate_opening_shares, f"{_ACCOUNT}, opening double"),
            error=sum_if(error > 0, error),
        )
        discard(*previous)
        if metrics["error"] <= tolerance:
            return accounts
        # Safe to broadcast: at most one row per period.
        stale_periods = broadcast(
            accounts.filter(error > 0).select("period").distinct()
        )
        stale_steps = steps.join(stale_periods, "period", "left_semi")
        openings = accounts.filter("pays AND opening > 0").join(
            stale_periods, "period", "left_semi"
        )
        openings = openings.select("holder", "period", "opening")
        unchanged = [
            accounts.join(stale_periods, "period", "left_anti").drop("opening")
        ]
        previous = [accounts]


def _replay_period(rows: pa.Table) -> pa.Table:
    """Compute one period's accounts by replaying its steps from the assumed opening shares."""
    steps = rows.filter(pc.field("place").is_valid()).sort_by("place")
    holders = pc.unique(
        pa.chunked_array([*steps["source"].chunks, *steps["target"].chunks])
    )
    sources, targets = (
        pc.index_in(steps[name], holders).to_numpy() for name in ("source", "target")
    )
    assumed_shares = (
        rows["opening"].take(pc.index_in(holders, rows["holder"])).fill_null(0.0)
    )
    opening_shares = (
        pc.if_else(holders.is_null(), 1.0, assumed_shares).to_numpy().tolist()
    )

    retention = [1.0] * len(holders)
    gain = [0.0] * len(holders)
    columns = (sources, targets, steps["keep"].to_numpy(), steps["rate"].to_numpy())
    for source, target, keep, rate in zip(*(column.tolist() for column in columns)):
        share = opening_shares[source] * retention[source] + gain[source]
        gain[target] = keep * gain[target] + rate * share
        retention[target] *= keep

    # Addresses always carry over, but only the first and last pools can span a period boundary.
    carries_over = (
        pc.starts_with(holders, _ADDRESS)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    carries_over[[sources[0], targets[0], sources[-1], targets[-1]]] = True
    accounts = {
        "holder": holders,
        "period": pa.repeat(steps["period"][0], len(holders)),
        "retention": retention,
        "gain": gain,
        "pays": np.bincount(sources, minlength=len(holders)) > 0,
        "assumed": assumed_shares,
    }
    return pa.table(accounts).filter(pc.and_(carries_over, holders.is_valid()))


def _propagate_opening_shares(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the previous closing share as `opening`. Input must be sorted by holder and period."""
    prev_holder, closing_share = None, 0.0
    for batch in batches:
        opening_shares = []
        columns = (batch[name].to_pylist() for name in ("holder", "retention", "gain"))
        for holder, retention, gain in zip(*columns):
            opening_shares.append(closing_share if holder == prev_holder else 0.0)
            prev_holder = holder
            closing_share = opening_shares[-1] * retention + gain
        yield batch.append_column("opening", pa.array(opening_shares, pa.float64()))
