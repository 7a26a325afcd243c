"""Determine which raw rows have not yet been processed into a stored table.

Each table records an ingestion watermark. That alone is not enough, because a redelivered row keeps
its original `ingested_at`. The table therefore also records source row counts per ingestion date,
and an update starts at the earliest date whose count has changed.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pegledger.functions.dates import to_utc_date, utc
from pegledger.operators.joins import union_all
from pegledger.sources import Sources
from pegledger.storage.table import Properties, Table

_INGESTED_THROUGH = "ingested_through"
_ROWS_PER_DAY = "rows_per_ingestion_day"


@dataclass(frozen=True)
class IncrementalBatch:
    """The input for one incremental update of a table.

    sources: all source data the table will cover, pinned to a fixed ingestion cutoff.
    after: all rows up to this time are already processed. If None, a full build is required.
    properties: the table properties that the update must record.
    """

    sources: Sources
    after: datetime | None
    properties: Properties

    @property
    def old(self) -> Sources:
        """The source rows known to be processed already."""
        return self.sources.as_of(self.after)

    @property
    def new(self) -> Sources:
        """The remaining rows. Some may already be processed, so they cannot simply be appended."""
        return self.sources.arrived_after(self.after)


def plan_incremental_batch(
    table: Table, sources: Sources, source_names: Sequence[str]
) -> IncrementalBatch:
    """Plan a batch by comparing sources with the table's saved state. Reads only `ingested_at`."""
    watermark = get_watermark(table)
    sources = sources.pinned(source_names, watermark)
    daily_counts = (
        union_all(sources.read(name).select("ingested_at") for name in source_names)
        .groupBy(to_utc_date("ingested_at").cast("string"))
        .agg(F.count("*"), count_if(col("ingested_at") <= lit(watermark)))
        .collect()
    )
    properties = {
        _INGESTED_THROUGH: sources.ingested_through.isoformat(),
        _ROWS_PER_DAY: json.dumps(
            {day: count for day, count, _ in daily_counts}, sort_keys=True
        ),
    }
    if watermark is None or watermark > sources.ingested_through:
        return IncrementalBatch(sources, None, properties)
    previous_counts = json.loads(table.properties().get(_ROWS_PER_DAY, "{}"))
    current_counts = {day: count for day, _, count in daily_counts if count}
    reprocess_cutoffs = [
        utc(day) - timedelta(microseconds=1)
        for day, _ in previous_counts.items() ^ current_counts.items()
    ]
    return IncrementalBatch(
        sources, min(reprocess_cutoffs, default=watermark), properties
    )


def get_watermark(table: Table) -> datetime | None:
    """Return the table's ingestion watermark, or None if it has none."""
    watermark = table.properties().get(_INGESTED_THROUGH)
    return utc(watermark) if watermark else None
