"""Replay scheduled runs over historical data to compare the output of each refresh strategy.

Every raw row has an ingestion timestamp, so the input of a past run can be reproduced exactly.
A run time of None means no ingestion cutoff. Each replay starts from an empty warehouse in the
shared checkpoint directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from pegledger.clock import clock_set_to
from pegledger.functions.dates import utc
from pegledger.operators.joins import union_all
from pegledger.plans import builds
from pegledger.plans.checks import require_checks_passed, run_checks
from pegledger.plans.drift import audit_drift
from pegledger.plans.incremental import restate_volume
from pegledger.plans.models import block_view_model, get_declared_checks, select_models
from pegledger.plans.run import RefreshOptions
from pegledger.plans.runner import compute_control_totals, run_models
from pegledger.plans.warehouse import Warehouse
from pegledger.sources import Sources
from pegledger.tokens import USDC, USDN

Schedule = Sequence[datetime | None]

# The last daily run of the default replay period.
REPORTING_TIME = utc("2025-06-30 08:00")

# Default schedules. Their runs fall in the ingestion backlogs of March, May and June 2025.
LEDGER_RUN_TIMES = (utc("2025-03-05 08:00"), utc("2025-05-14 08:00"), None)
USER_RUN_TIMES = (utc("2025-05-14 08:00"), utc("2025-06-25 08:00"), None)
VOLUME_RUN_TIME = utc("2025-06-25 08:00")
DAILY_RUN_TIMES = (utc("2025-06-29 08:00"), REPORTING_TIME)
BLOCK_RUN_TIMES = (utc("2025-06-29 08:00"), utc("2025-06-30 00:00"), REPORTING_TIME)
VIEW_READ_TIMES = (utc("2025-06-28 08:00"), utc("2025-06-30 00:00"), REPORTING_TIME)


def replay_runs(
    sources: Sources, name: str, run_times: Schedule, **refresh: int
) -> Warehouse:
    """Run a model and its dependencies at each run time, validate them and return the warehouse."""
    warehouse = Warehouse.scratch(sources.spark, production=False)
    options = RefreshOptions(new_rows_only=True, **refresh)
    models = select_models([name], with_upstream=True)
    for run_time in run_times:
        run_models(
            sources.as_of(run_time),
            warehouse,
            models,
            run_time or REPORTING_TIME,
            options,
        )
    require_checks_passed(run_checks(warehouse, get_declared_checks(models)))
    return warehouse


def replay_and_read(
    sources: Sources, name: str, run_times: Schedule, **refresh: int
) -> DataFrame:
    """Replay the runs and return the model's final state."""
    return replay_runs(sources, name, run_times, **refresh).read(name)


def usdc_supply_at(
    spark: SparkSession, source_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the single-row USDC supply snapshot, timestamped with `run_time`."""
    return builds.usdc_circulating_supply(spark, source_dir, run_time=run_time)


def block_view_at(
    spark: SparkSession, source_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the view of the last day's transaction counts per block, pinned to `run_time`."""
    return builds.block_tx_counts_view(spark, source_dir, run_time=run_time)


def all_models_at(
    spark: SparkSession, source_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the control totals of all seventeen models after an initial build at `run_time`."""
    return builds.build_all_models(spark, source_dir, run_time=run_time)


def declared_checks_at(
    spark: SparkSession, source_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the result of every declared check after an initial build at `run_time`."""
    return builds.run_declared_checks(spark, source_dir, run_time=run_time)


def sliding_lookback_view(
    spark: SparkSession,
    source_dir: str,
    read_times: Sequence[datetime] = VIEW_READ_TIMES,
) -> DataFrame:
    """Publish the block view once with no fixed run time, then query it at each of `read_times`."""
    name = "sliding_block_tx_counts"
    run_models(
        Sources(spark, source_dir), Warehouse.scratch(spark), [block_view_model(name)]
    )

    def read_at(read_time: datetime) -> DataFrame:
        with clock_set_to(spark, read_time):
            return spark.table(name).select(lit(utc(read_time)).alias("read_at"), "*")

    return union_all(map(read_at, read_times))


def usdc_supply_incremental(
    spark: SparkSession, source_dir: str, run_times: Schedule = LEDGER_RUN_TIMES
) -> DataFrame:
    """Replay the USDC ledger, appending only dates after the latest stored date on each run."""
    return replay_and_read(
        Sources(spark, source_dir), USDC.ledger_name, run_times
    ).orderBy("date")


def usdn_supply_incremental(
    spark: SparkSession, source_dir: str, run_times: Schedule = LEDGER_RUN_TIMES
) -> DataFrame:
    """Replay the USDN ledger, appending only dates after the latest stored date on each run."""
    return replay_and_read(
        Sources(spark, source_dir), USDN.ledger_name, run_times
    ).orderBy("date")


def usdc_supply_reopen_refresh(
    spark: SparkSession,
    source_dir: str,
    run_times: Schedule = LEDGER_RUN_TIMES,
    reopen_days: int = 1,
) -> DataFrame:
    """Replay the USDC ledger, with each run also recomputing the previous run's partial day."""
    ledger_df = replay_and_read(
        Sources(spark, source_dir), USDC.ledger_name, run_times, reopen_days=reopen_days
    )
    return ledger_df.orderBy("date")


def usdn_supply_reopen_refresh(
    spark: SparkSession,
    source_dir: str,
    run_times: Schedule = LEDGER_RUN_TIMES,
    reopen_days: int = 1,
) -> DataFrame:
    """Replay the USDN ledger, with each run also recomputing the previous run's partial day."""
    ledger_df = replay_and_read(
        Sources(spark, source_dir), USDN.ledger_name, run_times, reopen_days=reopen_days
    )
    return ledger_df.orderBy("date")


def selected_model_full_refresh(
    spark: SparkSession, source_dir: str, run_times: Schedule = LEDGER_RUN_TIMES
) -> DataFrame:
    """Fully refresh only the USDN ledger, correcting the dates left stale by incremental runs.

    `previous_total` is each date's balance before the full refresh.
    """
    sources = Sources(spark, source_dir)
    name = USDN.ledger_name
    warehouse = replay_runs(sources, name, run_times)
    previous_df = warehouse.read(name)
    run_models(
        sources,
        warehouse,
        select_models([name]),
        REPORTING_TIME,
        RefreshOptions(full=True),
    )
    return _add_previous_total(
        warehouse.read(name), previous_df, "total_circulating"
    ).orderBy("date")


def usdc_volume_late_restatement(
    spark: SparkSession, source_dir: str, first_run_time: datetime = VOLUME_RUN_TIME
) -> DataFrame:
    """Return the USDC volume report after restating only dates affected by late-arriving rows.

    `previous_total` is the daily total written by the first run.
    """
    sources = Sources(spark, source_dir)
    name = "usdc_daily_vol"
    warehouse = replay_runs(sources, name, [first_run_time])
    previous_df = warehouse.read(name)
    restate_volume(warehouse.table(name), sources, USDC)
    restated_df = _add_previous_total(
        warehouse.read(name), previous_df, "total_daily_volume"
    )
    return restated_df.orderBy(desc("date"))


def usdn_dau_incremental(
    spark: SparkSession, source_dir: str, run_times: Schedule = USER_RUN_TIMES
) -> DataFrame:
    """Replay the USDN user report, processing only newly ingested rows on each run."""
    return replay_and_read(Sources(spark, source_dir), "usdn_dau", run_times).orderBy(
        desc("date")
    )


def block_tx_counts_table(
    spark: SparkSession, source_dir: str, run_times: Schedule = DAILY_RUN_TIMES
) -> DataFrame:
    """Replay block transaction counts, overwriting the table with the last day on each run."""
    return replay_and_read(
        Sources(spark, source_dir), "block_tx_counts_table", run_times
    )


def block_tx_counts_merge(
    spark: SparkSession, source_dir: str, run_times: Schedule = BLOCK_RUN_TIMES
) -> DataFrame:
    """Replay block transaction counts, upserting the lookback window on each run."""
    return replay_and_read(
        Sources(spark, source_dir), "block_tx_counts_merge", run_times
    )


def block_tx_counts_delete_insert(
    spark: SparkSession, source_dir: str, run_times: Schedule = BLOCK_RUN_TIMES
) -> DataFrame:
    """Replay block transaction counts, deleting matching keys before inserting each batch."""
    return replay_and_read(
        Sources(spark, source_dir), "block_tx_counts_delete_insert", run_times
    )


def block_tx_counts_append(
    spark: SparkSession, source_dir: str, run_times: Schedule = BLOCK_RUN_TIMES
) -> DataFrame:
    """Replay block transaction counts, appending new blocks without updating existing ones."""
    return replay_and_read(
        Sources(spark, source_dir), "block_tx_counts_append", run_times
    )


def block_tx_counts_wide_lookback(
    spark: SparkSession,
    source_dir: str,
    run_times: Schedule = DAILY_RUN_TIMES,
    lookback_days: int = 2,
) -> DataFrame:
    """Replay daily block count upserts with a lookback window covering the full previous day."""
    sources = Sources(spark, source_dir)
    return replay_and_read(
        sources, "block_tx_counts_merge", run_times, lookback_days=lookback_days
    )


def scheduled_daily_run(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = DAILY_RUN_TIMES,
    stop_after: int = 9,
) -> DataFrame:
    """Run all models daily, interrupting the last run after `stop_after` models and resuming it.

    The resumed run is passed no state from the interrupted attempt. Returns each model's control
    totals.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    models = select_models()
    *earlier_run_times, last_run_time = run_times
    for run_time in earlier_run_times:
        run_models(sources.as_of(run_time), warehouse, models, run_time)
    run_models(
        sources.as_of(last_run_time), warehouse, models[:stop_after], last_run_time
    )
    run_models(
        sources.as_of(last_run_time), warehouse, models, last_run_time, resume=True
    )
    return compute_control_totals(warehouse, models)


def model_drift_audit(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = DAILY_RUN_TIMES,
) -> DataFrame:
    """Compare production tables after the daily runs with a fresh development build.

    Mismatched rows are written to the `model_drift` table in the development warehouse.
    """
    sources = Sources(spark, source_dir)
    models = select_models()
    production = Warehouse.scratch(spark)
    development = replace(production, production=False)
    for run_time in run_times:
        run_models(sources.as_of(run_time), production, models, run_time)
    run_models(sources, development, models, run_times[-1])
    return audit_drift(
        production, development, models, development.table("model_drift")
    )


def _add_previous_total(
    current_df: DataFrame, previous_df: DataFrame, column: str
) -> DataFrame:
    return current_df.join(
        previous_df.select("date", col(column).alias("previous_total")), "date", "left"
    )
