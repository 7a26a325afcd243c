"""Run models in dependency order and compute their control totals."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from graphlib import TopologicalSorter
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_sum, when

from pegledger.operators.joins import union_all
from pegledger.plans.models import Model
from pegledger.plans.run import RefreshOptions, RunContext
from pegledger.plans.warehouse import Warehouse
from pegledger.session import THREADS, run_in_parallel
from pegledger.sources import Sources
from pegledger.storage.compaction import compact

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """The result of running one model.

    `kept` means a previous attempt already wrote it; `skipped` means an upstream model failed.
    """

    status: Literal["written", "kept", "failed", "skipped"]
    error: Exception | None = None

    @property
    def ok(self) -> bool:
        """Whether the model is up to date for this run."""
        return self.status in ("written", "kept")


class RunFailedError(RuntimeError):
    """Raised when any model fails to build. `outcomes` holds the results of all the run's models."""

    def __init__(self, outcomes: Mapping[str, ModelResult]):
        messages = (
            f"{name}: {o.error or o.status}" for name, o in outcomes.items() if not o.ok
        )
        super().__init__("\n".join(messages))
        self.outcomes = outcomes


def run_models(
    sources: Sources,
    warehouse: Warehouse,
    models: Sequence[Model],
    run_time: datetime | None = None,
    refresh: RefreshOptions = RefreshOptions(),
    resume: bool = False,
    threads: int = THREADS,
) -> dict[str, ModelResult]:
    """Build the models in dependency order. Upstream models not in `models` are not refreshed.

    If a model fails, its existing table is preserved and its downstream models are skipped. The
    remaining models are built before `RunFailedError` is raised. Runs are idempotent, and `resume`
    avoids rebuilding models already written for this run. Production tables are compacted.

    A missing column would be read as null and silently produce an empty report, so the schemas of
    all raw input tables are validated before anything is written.
    """
    run_in_parallel(
        sources.spark, sources.validate, sorted({n for m in models for n in m.tables})
    )
    flows = [flow for model in models for flow in model.supply_flows]
    run = RunContext(sources, warehouse, run_time, refresh, flows)
    models_by_name = {model.name: model for model in models}
    outcomes: dict[str, ModelResult] = {}

    def build_model(name: str) -> ModelResult:
        model = models_by_name[name]
        outcome = ModelResult("skipped")
        if all(
            outcomes[upstream].ok
            for upstream in model.upstream
            if upstream in models_by_name
        ):
            try:
                outcome = _run_model(model, run, resume)
            except Exception as error:
                outcome = ModelResult("failed", error)
        logger.info("%s: %s", name, outcome.status)
        return outcome

    sorter = TopologicalSorter(
        {m.name: models_by_name.keys() & m.upstream for m in models}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        outcomes.update(
            zip(ready, run_in_parallel(sources.spark, build_model, ready, threads))
        )
        sorter.done(*ready)
    if not all(outcome.ok for outcome in outcomes.values()):
        raise RunFailedError(outcomes) from next(
            o.error for o in outcomes.values() if o.error
        )
    return outcomes


def _run_model(model: Model, run: RunContext, resume: bool) -> ModelResult:
    table = run.warehouse.table(model.name, model.partition_by)
    already_written = resume and run.has_written(table)
    if not already_written:
        model.write(run, table)
    if model.materialization != "view":
        if run.warehouse.production:
            compact(table)
        run.warehouse.expose(model.name)
    return ModelResult("kept" if already_written else "written")


def compute_control_totals(warehouse: Warehouse, models: Iterable[Model]) -> DataFrame:
    """Return the row count and control total of each model as read from the warehouse.

    Totals are summed as decimals so that identical tables produce identical totals. The sum falls
    back to doubles only when values are too large for decimals.
    """

    def sum_control_column(column: str) -> Column:
        decimal_sum = try_sum(col(column).try_cast("decimal(38,9)")).cast("double")
        return when(F.max(F.abs(column)) < 1e18, decimal_sum).otherwise(F.sum(column))

    return union_all(
        warehouse.read(model.name).agg(
            lit(model.name).alias("model"),
            lit(model.materialization).alias("materialization"),
            count("*").alias("row_count"),
            sum_control_column(model.control_column).alias("control_total"),
        )
        for model in models
    )
