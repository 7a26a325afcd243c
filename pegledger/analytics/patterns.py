"""Detect transfers that inflate gross volume or are outliers relative to the sender's history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_multiply,
    when,
)

from pegledger.analytics.transfers import TRANSFER_KEY, get_stablecoin_transfers
from pegledger.chain import USDC_DENOM
from pegledger.functions.addresses import differ, enters_home_domain
from pegledger.functions.amounts import safe_divide, sum_if
from pegledger.functions.dates import to_utc_date
from pegledger.operators.band_match import join_first_in_band
from pegledger.operators.joins import union_all
from pegledger.operators.ordered import scan, add_trailing_totals
from pegledger.operators.outcomes import settled
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY, MESSAGE_ORDER
from pegledger.storage.scratch import materialize


def get_sends_between_addresses(sources: Sources) -> DataFrame:
    """Return settled stablecoin sends between two distinct, non-null addresses."""
    return get_stablecoin_transfers(sources, ["send"]).filter(
        differ("sender", "receiver")
    )


def pass_through_transfers(
    spark: SparkSession, source_dir: str, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each inbound cross-domain USDC transfer to an outbound bridge transfer, if any.

    The match is the receiver's first bridge transfer in the `within` window for 99% to 100% of
    the amount. These funds only pass through the chain, but gross volume counts them twice.
    """
    sources = Sources(spark, source_dir)
    inbound = (
        sources.read("cctp_transactions")
        .filter(enters_home_domain(USDC_DENOM))
        .filter("receiver IS NOT NULL AND token_amount > 0")
        .selectExpr(*MESSAGE_ORDER, "receiver AS address", "token_amount AS high")
    )
    outbound = (
        sources.read("bridge_transfers")
        .filter(col("token_denom") == USDC_DENOM)
        .selectExpr(*MESSAGE_ORDER, "sender AS address", "token_amount AS amount")
    )
    transfers = materialize(
        settled(union_all([inbound, outbound]), sources.transactions())
    )
    min_amount = expr("high - floor(high * 0.01)")
    inflows = (
        transfers.filter("high IS NOT NULL")
        .drop("amount")
        .withColumn("low", min_amount)
    )
    outflows = transfers.filter("high IS NULL").drop("high")
    return join_first_in_band(
        inflows, outflows, ["address"], "block_timestamp", within, "out"
    ).selectExpr(
        *MESSAGE_KEY,
        "block_timestamp",
        "address AS receiver",
        "high AS amount_in",
        "out.tx_id AS out_tx_id",
        "out.block_timestamp AS out_at",
        "out.amount AS amount_out",
    )


def flag_returned_sends(sends: DataFrame, within: timedelta) -> DataFrame:
    """Count identical `sends` per timestamp and flag those `returned` in the `within` window.

    Sends are partitioned by denom, amount and unordered address pair. Each timestamp is compared
    only with the next send in the opposite direction, so a send has at most one match.
    """
    partition_keys = ["denom", "amount", "lesser", "greater"]
    timestamp = col("block_timestamp")
    sender_is_lesser = expr("sender < receiver")
    send_counts = (
        sends.withColumn("lesser", least("sender", "receiver"))
        .withColumn("greater", greatest("sender", "receiver"))
        .groupBy(*partition_keys, "block_timestamp")
        .agg(
            count_if(sender_is_lesser).alias("ups"),
            count_if(~sender_is_lesser).alias("downs"),
        )
    )
    next_times = {
        f"next_{direction}": when(col(f"{direction}s") > 0, timestamp)
        for direction in ("up", "down")
    }
    return (
        scan(
            send_counts,
            partition_keys,
            ["block_timestamp"],
            previous=next_times,
            descending=True,
        )
        .selectExpr(
            "denom",
            "amount",
            "block_timestamp",
            "stack(2, lesser, greater, ups, next_down, greater, lesser, downs, next_up)"
            " AS (sender, receiver, sends, back_at)",
        )
        .filter("sends > 0")
        .withColumn("returned", (col("back_at") <= timestamp + within).eqNullSafe(True))
    )


def round_trip_sends(
    spark: SparkSession, source_dir: str, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate round-trip sends by denom, sender and receiver.

    A round trip is a send whose exact amount is later sent back in the `within` window.
    """
    is_returned = col("returned")
    return (
        flag_returned_sends(
            get_sends_between_addresses(Sources(spark, source_dir)), within
        )
        .groupBy("denom", "sender", "receiver")
        .agg(
            F.sum("sends").alias("sends"),
            sum_if(is_returned, "sends").alias("returned_sends"),
            sum_if(is_returned, expr("sends * amount")).alias("returned_volume"),
        )
        .filter("returned_sends > 0")
    )


def organic_send_volume(
    spark: SparkSession, source_dir: str, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute daily settled stablecoin send volume, excluding self-transfers and round trips.

    Volume is in micro-units. A round trip is a send whose exact amount is later sent back in the
    `within` window.
    """
    sends = materialize(
        get_stablecoin_transfers(Sources(spark, source_dir), ["send"]).drop(
            *TRANSFER_KEY
        )
    )
    has_distinct_parties = differ("sender", "receiver").eqNullSafe(True)
    other_sends = sends.filter(~has_distinct_parties).withColumn("sends", lit(1))
    volume = expr("sends * amount")
    return (
        union_all(
            [
                flag_returned_sends(sends.filter(has_distinct_parties), within),
                other_sends,
            ]
        )
        .groupBy("denom", to_utc_date().alias("date"))
        .agg(
            F.sum(volume).alias("gross_volume"),
            sum_if(expr("sender = receiver"), volume).alias("self_volume"),
            sum_if(col("returned"), volume).alias("returned_volume"),
        )
        .withColumn(
            "organic_volume", expr("gross_volume - self_volume - returned_volume")
        )
        .withColumn("organic_share", safe_divide("organic_volume", "gross_volume"))
    )


def unusual_transfers(
    spark: SparkSession,
    source_dir: str,
    history: timedelta = timedelta(days=30),
    min_history: int = 5,
    factor: int = 10,
) -> DataFrame:
    """Return stablecoin transfers that exceed `factor` times the sender's trailing mean."""
    transfer_columns = [*TRANSFER_KEY, "block_timestamp", "denom", "sender", "amount"]
    transfers = get_stablecoin_transfers(Sources(spark, source_dir)).select(
        *transfer_columns
    )
    with_totals = add_trailing_totals(
        transfers.filter("sender IS NOT NULL"),
        ["sender", "denom"],
        "block_timestamp",
        "amount",
        history,
    )
    # Cross-multiply to keep the comparison exact. A product that overflows exceeds any threshold.
    scaled_amount = try_multiply("amount", "trailing_count")
    is_outlier = coalesce(scaled_amount > col("trailing_sum") * factor, lit(True))
    return with_totals.filter(
        (col("trailing_count") >= min_history) & is_outlier
    ).select(
        *transfer_columns,
        col("trailing_count").alias("history_count"),
        safe_divide("trailing_sum", "trailing_count").alias("history_mean"),
    )
