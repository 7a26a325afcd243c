"""Exactly-once ingestion of the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import DataStreamWriter

from pegledger.functions.dates import to_utc_date, trunc_to_month
from pegledger.plans.warehouse import Warehouse
from pegledger.sources.reader import MONTH
from pegledger.sources.schemas import ATTRIBUTE_KEY
from pegledger.storage.journal import append_unseen
from pegledger.streaming.runtime import Streams, batch_writer


def event_log_stream(streams: Streams, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest `message_events`, partitioned by month, dropping duplicates however late they arrive.

    Batches are deduplicated against the target table itself, so replays are idempotent.
    """
    target = warehouse.table("message_events", MONTH)

    def process_batch(batch: DataFrame, _: int) -> None:
        append_unseen(
            target,
            batch.withColumn(MONTH, trunc_to_month()),
            ATTRIBUTE_KEY,
            "block_height",
        )

    return batch_writer(streams.read("message_events"), target, process_batch)


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Count rows and distinct transactions per day and event type."""
    return events.groupBy(to_utc_date().alias("date"), "event_type").agg(
        count("*").alias("row_count"), count_distinct("tx_id").alias("tx_count")
    )
