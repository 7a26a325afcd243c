"""Streaming readers for landing directories and helpers for writing micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pegledger.operators.joins import bloom_prefilter
from pegledger.operators.outcomes import prune_to_height_range
from pegledger.session import configure
from pegledger.sources import Sources
from pegledger.sources.schemas import SCHEMAS
from pegledger.storage.scratch import materialize, temporary_steps
from pegledger.storage.table import Properties, Table

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class Streams(Sources):
    """Reads raw tables as streams of the Parquet files arriving under `<location>/<name>`.

    Code that only filters and projects `Sources`, such as token rules, also works on streams.
    `complete` provides the batch sources used to look up transaction outcomes for streamed rows.
    """

    complete: Sources | None = None
    max_files_per_batch: int | None = None

    def outcomes_for(
        self, batch: DataFrame, same_height: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize a micro-batch and return it with the transactions it could match.

        A single late row can widen the batch's block height range by days. The extra transactions
        are scanned, but not shuffled.
        """
        if self.complete is None:
            raise ValueError(
                "This job needs `complete` sources to look up transaction outcomes"
            )
        batch = materialize(batch)
        transactions = self.complete.transactions()
        if same_height:
            transactions = prune_to_height_range(transactions, batch)
        return batch, bloom_prefilter(transactions, batch, ["tx_id"])

    def _open(self, name: str, declared: bool = True) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.overrides.get(name, f"{self.location}/{name}"))


def batch_writer(
    stream: DataFrame, target: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that runs `process_batch` per micro-batch and checkpoints under `target`."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        configure(batch.sparkSession)
        with temporary_steps():
            process_batch(batch, batch_id)

    checkpoint_path = f"{target.location}/_progress"
    return stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_path
    )


def idempotent_writer(
    stream: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, Properties], None],
) -> DataStreamWriter:
    """Build a `batch_writer` that skips replays, for aggregates that do not deduplicate rows.

    `process_batch` must commit the given properties together with the aggregates. They hold the
    batch ID used to detect replays and prevent double counting.
    """

    def process_if_new(batch: DataFrame, batch_id: int) -> None:
        if batch_id > target.properties().get(_LAST_BATCH, -1):
            process_batch(batch, {_LAST_BATCH: batch_id})

    return batch_writer(stream, target, process_if_new)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
