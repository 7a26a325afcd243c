"""Refresh options and context shared by all models in a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from threading import Lock

from pyspark.sql import DataFrame

from pegledger.clock import now
from pegledger.functions.dates import utc
from pegledger.plans.warehouse import Warehouse
from pegledger.reports.supply import event_totals
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize
from pegledger.storage.table import Properties, Table
from pegledger.tokens import SupplyFlow


@dataclass(frozen=True, kw_only=True)
class RefreshOptions:
    """Options that control how a run refreshes existing tables.

    full: rebuild incremental models from scratch.
    lookback_days: lookback window for recomputing block counts. Use 2 to cover all of yesterday.
    backfill_days: lookback window for the initial build or full refresh of block counts.
    reopen_days: number of most recent stored days to recompute in a supply ledger.
    new_rows_only: update the staging, volume and user tables from newly ingested rows instead of
        rebuilding them. Results match a rebuild, even if old rows have been redelivered.
    """

    full: bool = False
    lookback_days: int = 1
    backfill_days: int = 7
    reopen_days: int = 0
    new_rows_only: bool = False

    @property
    def updates_in_place(self) -> bool:
        """Whether reports are updated incrementally rather than rebuilt."""
        return self.new_rows_only and not self.full


class RunContext:
    """Shared inputs for a run. `flows` lists each supply flow once per model that reads it.

    If `run_time` is None, the run uses the current time and its views use the time of each read.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        run_time: datetime | None,
        refresh: RefreshOptions,
        flows: Sequence[SupplyFlow] = (),
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.refresh = refresh
        self.follows_clock = run_time is None
        self.time = utc(run_time or now(sources.spark))
        self._flows = flows
        self._locks = {flow.source: Lock() for flow in flows}
        self._totals: dict[tuple, DataFrame] = {}

    @property
    def properties(self) -> Properties:
        """Run metadata stored in the properties of every table this run writes."""
        return {"run_time": self.time.isoformat(), "refresh": repr(self.refresh)}

    def has_written(self, table: Table) -> bool:
        """Return whether a previous attempt of this run already committed the table."""
        return self.properties.items() <= table.properties().items()

    def event_totals(
        self,
        source: str,
        ingested_through: datetime | None = None,
        dates: frozenset[date] | None = None,
    ) -> DataFrame:
        """Return an event log's daily totals, cached so that all models in the run share a scan."""
        source_flows = [f for f in self._flows if f.source == source]
        cache_key = (source, ingested_through, dates)
        with self._locks[source]:
            if cache_key not in self._totals:
                totals_df = event_totals(
                    self.sources.as_of(ingested_through),
                    dict.fromkeys(source_flows),
                    dates,
                )
                self._totals[cache_key] = (
                    materialize(totals_df) if len(source_flows) > 1 else totals_df
                )
            return self._totals[cache_key]
