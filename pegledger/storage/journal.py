"""Exactly-once aggregation across runs or micro-batches, however late duplicates arrive.

A journal stores every distinct row seen so far, tagged with the step that aggregates it. The totals
table records its last committed step. If a job fails between the two writes, the retry reuses the
step number and reads back the tagged rows. If it fails after both, the replayed input has no new
rows. In both cases no rows are lost or double-counted, and executors remain stateless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    lit,
)

from pegledger.storage.compaction import compact
from pegledger.storage.scratch import materialize_with, temporary_steps
from pegledger.storage.table import Properties, Table
from pegledger.storage.writers import find_new_rows, append, repartition_for_write

_STEP = "step"
_VERSIONS_PER_COMPACTION = 50
_MAX_BROADCAST_POSITIONS = 1_000_000


class Journal:
    """A log of a totals table's input rows, opened at the step that its next write will commit.

    Rows are identified by `keys` and partitioned by `partition_by`. `position` is a column that
    increases over time. Duplicates must have the same partition and position values.
    """

    def __init__(
        self,
        totals: Table,
        name: str,
        keys: Sequence[str],
        partition_by: str,
        position: str,
    ):
        self.table = Table(totals.spark, f"{totals.location}/{name}", partition_by)
        self.step = totals.properties().get(_STEP, 0) + 1
        self._keys, self._position = keys, position

    @property
    def completed(self) -> Properties:
        """The table properties to write with the totals to commit this step."""
        return {_STEP: self.step}

    def record(self, rows: DataFrame) -> DataFrame:
        """Append unseen `rows`, which must be distinct, and return all rows for this step."""
        if self.step == 1:
            self.note(rows)
        else:
            append_unseen(self.table, self._stamped(rows), self._keys, self._position)
        return self.table.read().filter(col(_STEP) == self.step).drop(_STEP)

    def note(self, rows: DataFrame) -> None:
        """Write rows without deduplicating. Retrying a step after the first appends them again."""
        sort_columns = [self.table.partition_by, self._position, *self._keys]
        if self.step == 1:
            # Any existing rows are stale: they predate the last rebuild of the totals.
            self.table.replace(
                repartition_for_write(
                    self._stamped(rows), self.table.partition_by, sort_columns
                )
            )
        else:
            _append_and_compact(self.table, self._stamped(rows), sort_columns)

    def earlier(self) -> DataFrame:
        """Return the rows recorded by earlier steps."""
        return self.table.read().filter(col(_STEP) < self.step).drop(_STEP)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_STEP, lit(self.step).cast("long"))


@temporary_steps()
def append_unseen(
    table: Table, rows: DataFrame, keys: Sequence[str], position: str
) -> None:
    """Append distinct rows not yet in the table, checking only matching partitions and positions.

    As the table's only writer, this function also compacts it periodically.
    """
    keys = list(dict.fromkeys([table.partition_by, position, *keys]))
    if table.exists():
        rows, pruning_filter = materialize_with_pruning_filter(
            rows, table.partition_by, position
        )
        rows = find_new_rows(rows, table.read(), keys, pruning_filter)
    _append_and_compact(table, rows.distinct(), keys)


def _append_and_compact(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    append(table, rows, keys)
    if table.published().number % _VERSIONS_PER_COMPACTION == 0:
        compact(table)


def materialize_with_pruning_filter(
    rows: DataFrame, partition_by: str, position: str
) -> tuple[DataFrame, Column]:
    """Materialize `rows` and return them with a filter covering their partitions and positions."""
    rows, stats = materialize_with(
        rows,
        partitions=collect_set(partition_by),
        low=F.min(position),
        high=F.max(position),
        positions=approx_count_distinct(position),
    )
    pruning_filter = col(partition_by).isin(sorted(stats["partitions"]))
    pruning_filter &= col(position).between(lit(stats["low"]), lit(stats["high"]))
    # A few late-arriving rows can widen the range by days. Those days are scanned but not shuffled.
    if stats["positions"] <= _MAX_BROADCAST_POSITIONS:
        pruning_filter &= col(position).isin(
            broadcast(rows.select(position).distinct())
        )
    return rows, pruning_filter
