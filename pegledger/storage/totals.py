"""Incremental per-key totals for tables with too many keys to rewrite on every batch.

Each batch's changes are appended and aggregated on read. The newest folders are merged whenever
they reach half the size of the preceding one. The table therefore has about log2(rows) folders,
each row is rewritten about that many times, and a batch's amortized cost scales with its own size.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pegledger.storage.scratch import materialize_with, temporary_steps
from pegledger.storage.table import Properties, Table
from pegledger.storage.writers import aggregate_by_key

_AGGREGATION_PROPERTY = "folding"


@temporary_steps()
def add_changes(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    greatest: Sequence[str] = (),
    properties: Properties | None = None,
) -> None:
    """Add a batch to an unpartitioned table, with the same effect as `writers.accumulate`."""
    base = table.current()
    changes, stats = materialize_with(changes, rows=count("*"))
    folders = list(base.folders) if base else []
    folder_sizes = (
        json.loads(base.properties[_AGGREGATION_PROPERTY])["sizes"] if base else []
    )
    if len(folder_sizes) != len(folders):
        # Compaction has merged all folders into one.
        folder_sizes = [sum(folder_sizes)] * len(folders)
    folders_to_merge, row_count = [], stats["rows"]
    while folder_sizes and folder_sizes[-1] <= 2 * row_count:
        row_count += folder_sizes.pop()
        folders_to_merge.append(folders.pop())
    combined_df = changes.unionByName(
        table.read_folders(folders_to_merge, changes.schema)
    )
    staged = table.stage(
        aggregate_by_key(combined_df, keys, greatest) if folders_to_merge else changes
    )
    folder_sizes.append(
        table.read_folders(staged, changes.schema).count()
        if folders_to_merge
        else row_count
    )
    agg_metadata = json.dumps(
        {"keys": keys, "greatest": greatest, "sizes": folder_sizes}
    )
    table.publish(
        base,
        folders + staged,
        changes.schema,
        {**(properties or {}), _AGGREGATION_PROPERTY: agg_metadata},
    )


def read_current_totals(table: Table) -> DataFrame:
    """Read a table, aggregating by key if it is maintained by `add_changes`."""
    version = table.published()
    df = table.read_folders(version.folders, version.schema)
    if _AGGREGATION_PROPERTY not in version.properties:
        return df
    agg_metadata = json.loads(version.properties[_AGGREGATION_PROPERTY])
    return aggregate_by_key(df, agg_metadata["keys"], agg_metadata["greatest"])
