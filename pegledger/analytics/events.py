"""Decoded events and per-address transaction history from the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, sort_array, struct

from pegledger.functions.addresses import mentioned_account
from pegledger.operators.ordered import scan
from pegledger.sources import Sources


def mentions(sources: Sources) -> DataFrame:
    """Return event log rows that reference a home-chain account, adding it as `address`."""
    events = sources.read("message_events")
    return events.withColumn("address", mentioned_account("attribute_value")).dropna(
        subset=["address"]
    )


def decoded_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per event, with its attribute keys and values in their original order."""
    event_key = ["tx_id", "block_height", "event_index", "event_type"]
    # collect_set deduplicates before the shuffle, so a task buffers no more than its output row.
    attributes = collect_set(
        struct("attribute_index", "attribute_key", "attribute_value")
    )
    return (
        Sources(spark, source_dir)
        .read("message_events")
        .groupBy(*event_key)
        .agg(
            F.min("block_timestamp").alias("earliest"),
            sort_array(attributes).alias("parts"),
        )
        .selectExpr(
            *event_key,
            "earliest AS block_timestamp",
            "parts.attribute_key AS attribute_keys",
            "parts.attribute_value AS attribute_values",
        )
    )


def address_tx_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List transactions mentioning each account, with roles, sequence number and previous tx ID."""
    roles = array_join(sort_array(collect_set("attribute_key")), ",")
    address_txs = (
        mentions(Sources(spark, source_dir))
        .groupBy("address", "tx_id", "block_height")
        .agg(roles.alias("roles"))
    )
    return scan(
        address_txs,
        ["address"],
        ["block_height", "tx_id"],
        running={"seq": lit(1)},
        previous={"previous_tx_id": col("tx_id")},
    )
