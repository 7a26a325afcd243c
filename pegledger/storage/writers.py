"""Incremental write strategies. Each commits atomically, so an interrupted write has no effect.

The first batch creates the table. Later batches read and rewrite only the affected partitions,
so the partition column must be one of the keys. `scope` restricts which existing rows a batch
row can match. As in SQL, null keys never match.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pegledger.operators.checks import find_duplicate_keys
from pegledger.storage.table import Properties, Table, partition_of


class DuplicateKeyError(ValueError):
    """Raised when a merge batch contains duplicate keys, making the upsert ambiguous."""


def merge(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    scope: Column | None = None,
    properties: Properties | None = None,
) -> None:
    """Upsert the batch by key: update matching rows and insert the rest."""
    write = _StagedWrite(table, batch, keys)
    duplicate = find_duplicate_keys(
        write.batch().dropna(subset=list(keys)), keys
    ).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The batch for {table.location} repeats {duplicate.asDict()}"
        )
    write.rewrite_touched(
        lambda target: _find_unmatched_rows(target, write.batch(), keys, scope)
    )
    write.publish(properties)


def delete_insert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    scope: Column | None = None,
    properties: Properties | None = None,
) -> None:
    """Delete existing rows whose key is in the batch, then insert the whole batch."""
    write = _StagedWrite(table, batch, keys)
    write.rewrite_touched(
        lambda target: _find_unmatched_rows(target, write.batch(), keys, scope)
    )
    write.publish(properties)


def append_new(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    scope: Column | None = None,
    properties: Properties | None = None,
) -> None:
    """Append batch rows whose key is not yet in the table, without rewriting existing files."""
    if table.exists():
        batch = find_new_rows(batch, table.read(), keys, scope)
    append(table, batch, keys, properties)


def append(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    properties: Properties | None = None,
) -> None:
    """Append the whole batch."""
    _StagedWrite(table, batch, keys).publish(properties)


def accumulate(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[str] = (),
    properties: Properties | None = None,
) -> None:
    """Add a batch's totals to the existing totals for the same keys.

    Columns in `greatest` keep their maximum, and the rest are summed. Unlike the other strategies,
    this one is not idempotent: record the batch ID in `properties` to detect replays.
    """
    write = _StagedWrite(table, batch, keys)
    write.rewrite_touched(
        lambda target: aggregate_by_key(
            target.unionByName(write.batch()), keys, greatest
        ),
        includes_batch=True,
    )
    write.publish(properties)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Group by `keys`, taking the maximum of the columns in `greatest` and summing the rest."""
    aggregations = (
        (F.max(name) if name in greatest else F.sum(name)).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    )
    return df.groupBy(*keys).agg(*aggregations)


def find_new_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    scope: Column | None = None,
) -> DataFrame:
    """Return the batch rows whose key matches no target row within `scope`."""
    scoped_df = target if scope is None else target.filter(scope)
    return batch.join(scoped_df.select(*keys), list(keys), "left_anti").select(
        *batch.columns
    )


def repartition_for_write(
    df: DataFrame, partition_by: str | None, keys: Sequence[str]
) -> DataFrame:
    """Rebalance rows so that small partitions produce one file and large ones produce several.

    Files are sorted by key to improve compression and enable row group skipping.
    """
    if partition_by is None:
        return df
    sort_columns = dict.fromkeys([partition_by, *keys])
    return df.hint("rebalance", partition_by).sortWithinPartitions(*sort_columns)


class _StagedWrite:
    """Stages a batch in the table's location and tracks the folders for the next commit."""

    def __init__(self, table: Table, batch: DataFrame, keys: Sequence[str]):
        self._table = table
        self._base = table.current()
        self._schema = batch.schema
        if table.partition_by not in (None, *keys):
            raise ValueError(
                f"The partition column {table.partition_by} must be one of the keys"
            )
        if (
            self._base
            and self._base.schema.simpleString() != self._schema.simpleString()
        ):
            raise ValueError(
                f"The columns of {table.location} have changed: refresh it in full"
            )
        self._keys = keys
        self._staged = self._stage(batch)
        self._stored = list(self._base.folders) if self._base else []

    def batch(self) -> DataFrame:
        """Read the staged rows back from storage to avoid recomputing the batch."""
        return self._table.read_folders(self._staged, self._schema)

    def rewrite_touched(
        self, transform: Callable[[DataFrame], DataFrame], includes_batch: bool = False
    ) -> None:
        """Rewrite the affected partitions by applying `transform` to their existing rows."""
        partitions = set(map(partition_of, self._staged))
        affected = [
            folder for folder in self._stored if partition_of(folder) in partitions
        ]
        if not affected:
            return
        rewritten = self._stage(
            transform(self._table.read_folders(affected, self._schema))
        )
        self._stored = [
            folder for folder in self._stored if folder not in affected
        ] + rewritten
        if includes_batch:
            self._staged = []

    def publish(self, properties: Properties | None) -> None:
        """Commit the staged write, making it visible to readers."""
        merged_properties = {
            **(self._base.properties if self._base else {}),
            **(properties or {}),
        }
        self._table.publish(
            self._base, self._stored + self._staged, self._schema, merged_properties
        )

    def _stage(self, df: DataFrame) -> list[str]:
        return self._table.stage(
            repartition_for_write(df, self._table.partition_by, self._keys)
        )


def _find_unmatched_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], scope: Column | None
) -> DataFrame:
    batch_keys = batch.select(*(col(key).alias(f"_batch_{key}") for key in keys))
    keys_match = reduce(
        operator.and_, (col(key) == col(f"_batch_{key}") for key in keys)
    )
    return target.join(
        batch_keys, keys_match if scope is None else keys_match & scope, "left_anti"
    )
