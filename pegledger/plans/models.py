"""Definitions of the seventeen models: materialization, dependencies and data quality checks."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql.functions import to_date

from pegledger.functions.amounts import drop_token_columns, with_token_columns
from pegledger.operators.joins import union_all
from pegledger.operators.series import get_distinct_dates
from pegledger.plans.checks import Check
from pegledger.plans.incremental import (
    refresh_ledger,
    refresh_users,
    restate_volume,
    get_source_tables,
)
from pegledger.plans.intake import plan_incremental_batch
from pegledger.plans.run import RunContext
from pegledger.reports import blocks, supply, users, volume
from pegledger.storage.table import Table
from pegledger.storage.writers import append_new, delete_insert, merge
from pegledger.tokens import USDC, USDN, SupplyFlow, Token


@dataclass(frozen=True, kw_only=True)
class Model:
    """A named dataset with one row per `key`, built from raw `tables` and `upstream` models.

    The sum of `control_column` is the control total used to reconcile runs.
    """

    name: str
    materialization: Literal["view", "table", "incremental"]
    write: Callable[[RunContext, Table], None]
    control_column: str
    key: tuple[str, ...] = ("date",)
    tables: tuple[str, ...] = ()
    upstream: tuple[str, ...] = ()
    supply_flows: tuple[SupplyFlow, ...] = ()
    partition_by: str | None = None
    checks: tuple[Check, ...] = ()


def staging_model(token: Token, flow: SupplyFlow, *checks: Check) -> Model:
    """Define a staging model with the daily totals of one supply flow."""

    def write(run: RunContext, table: Table) -> None:
        if not run.refresh.updates_in_place:
            staging_df = supply.select_flow_totals(
                run.event_totals(flow.source), token, flow
            )
            table.replace(with_token_columns(staging_df), run.properties)
            return
        batch = plan_incremental_batch(table, run.sources, [flow.source])
        affected_dates = None
        unchanged_dfs = []
        if batch.after:
            # Safe to collect: one row per day.
            date_rows = get_distinct_dates(batch.new.read(flow.source)).collect()
            affected_dates = frozenset(row.date for row in date_rows)
            unchanged_dfs = [
                drop_token_columns(table.read()).filter(
                    ~to_date("date").isin(sorted(affected_dates))
                )
            ]
        totals_df = run.event_totals(
            flow.source, batch.sources.ingested_through, affected_dates
        )
        staging_df = union_all(
            [supply.select_flow_totals(totals_df, token, flow), *unchanged_dfs]
        )
        table.replace(
            with_token_columns(staging_df), {**run.properties, **batch.properties}
        )

    return Model(
        name=flow.name,
        materialization="table",
        write=write,
        control_column=f"{token.symbol}_{flow.measure}",
        tables=(flow.source,),
        supply_flows=(flow,),
        checks=checks,
    )


def ledger_model(token: Token, *checks: Check) -> Model:
    """Define a token's daily supply ledger, built from its materialized staging tables."""
    upstream = tuple(flow.name for flow in token.supply)

    def write(run: RunContext, table: Table) -> None:
        staging_dfs = [run.warehouse.table(name).read() for name in upstream]
        changes_df = supply.changes_from_staged(token, staging_dfs)
        if run.refresh.full:
            table.replace(
                with_token_columns(supply.build_supply_ledger(changes_df, token)),
                run.properties,
            )
        else:
            refresh_ledger(
                table, changes_df, token, run.refresh.reopen_days, run.properties
            )

    return Model(
        name=token.ledger_name,
        materialization="incremental",
        write=write,
        control_column="total_circulating",
        upstream=upstream,
        checks=checks,
    )


def snapshot_model(name: str, token: Token, *checks: Check) -> Model:
    """Define a snapshot of a token's cumulative supply at the run time."""

    def write(run: RunContext, table: Table) -> None:
        event_tables = dict.fromkeys(flow.source for flow in token.supply)
        snapshot_df = supply.build_supply_snapshot(
            union_all(map(run.event_totals, event_tables)), token, run.time
        )
        table.replace(with_token_columns(snapshot_df), run.properties)

    return Model(
        name=name,
        materialization="table",
        write=write,
        control_column="circulating_supply",
        key=(),
        tables=get_source_tables(token.supply),
        supply_flows=token.supply,
        checks=checks,
    )


def volume_model(token: Token) -> Model:
    """Define a model of a token's daily volume by channel."""

    def write(run: RunContext, table: Table) -> None:
        if run.refresh.updates_in_place:
            restate_volume(table, run.sources, token, run.properties)
        else:
            table.replace(
                with_token_columns(volume.build_volume_report(run.sources, token)),
                run.properties,
            )

    return Model(
        name=f"{token.symbol}_daily_vol",
        materialization="table",
        write=write,
        control_column="total_daily_volume",
        tables=get_source_tables(token.volume_rules, "block_events"),
    )


def users_model(token: Token) -> Model:
    """Define a model of a token's daily active, new and cumulative users."""

    def write(run: RunContext, table: Table) -> None:
        if run.refresh.updates_in_place:
            refresh_users(table, run.sources, token, run.properties)
        else:
            table.replace(
                users.build_user_report(users.activity(run.sources, token)),
                run.properties,
            )

    return Model(
        name=f"{token.symbol}_dau",
        materialization="table",
        write=write,
        control_column="daily_active_users",
        tables=get_source_tables(token.activity_rules),
    )


def block_view_model(name: str) -> Model:
    """Define a view of recent transaction counts per block, evaluated on every read."""

    def write(run: RunContext, _: Table) -> None:
        time_sql = (
            run.warehouse.clock()
            if run.follows_clock
            else f"TIMESTAMP '{run.time.isoformat()}'"
        )
        query = blocks.recent_block_counts_query(
            run.sources, time_sql, run.refresh.lookback_days
        )
        run.warehouse.store_view(name, query, run.properties)

    return Model(
        name=name,
        materialization="view",
        write=write,
        control_column="total_tx_per_block",
        key=blocks.BLOCK_KEY,
        tables=("evm_transactions",),
    )


def block_table_model(name: str, strategy: Callable[..., None] | None = None) -> Model:
    """Define a table of recent per-block transaction counts, incremental if `strategy` is set."""

    def write(run: RunContext, table: Table) -> None:
        is_backfill = strategy is not None and (run.refresh.full or not table.exists())
        window_days = (
            run.refresh.backfill_days if is_backfill else run.refresh.lookback_days
        )
        batch_df = blocks.recent_block_counts(run.sources, run.time, window_days)
        if is_backfill or strategy is None:
            table.replace(batch_df, run.properties)
        else:
            lookback_filter = blocks.in_lookback(run.time, window_days)
            strategy(table, batch_df, blocks.BLOCK_KEY, lookback_filter, run.properties)

    return Model(
        name=name,
        materialization="incremental" if strategy else "table",
        write=write,
        control_column="total_tx_per_block",
        key=blocks.BLOCK_KEY,
        tables=("evm_transactions",),
        partition_by="block_date",
        checks=(Check("unique_combination", blocks.BLOCK_KEY),) if strategy else (),
    )


_DATE_NOT_NULL = Check("not_null", ("date",))

MODELS = {
    model.name: model
    for model in (
        *(staging_model(USDC, flow) for flow in USDC.supply),
        *(staging_model(USDN, flow, _DATE_NOT_NULL) for flow in USDN.supply),
        ledger_model(USDC),
        ledger_model(USDN, _DATE_NOT_NULL, Check("unique", ("date",))),
        snapshot_model(
            "usdc_circulating_supply", USDC, Check("not_null", ("updated_at",))
        ),
        volume_model(USDC),
        volume_model(USDN),
        users_model(USDC),
        users_model(USDN),
        block_view_model("block_tx_counts_view"),
        block_table_model("block_tx_counts_table"),
        block_table_model("block_tx_counts_merge", merge),
        block_table_model("block_tx_counts_delete_insert", delete_insert),
        block_table_model("block_tx_counts_append", append_new),
    )
}


def select_models(
    names: Iterable[str] | None = None, with_upstream: bool = False
) -> list[Model]:
    """Return the named models, or all models by default. Raise `ValueError` for unknown names."""
    selected = set(MODELS if names is None else names)
    if unknown := sorted(selected - set(MODELS)):
        raise ValueError(
            f"Unknown model {', '.join(unknown)}; known are {', '.join(MODELS)}"
        )
    required = selected | {
        name for model in selected for name in MODELS[model].upstream
    }
    if with_upstream and required != selected:
        return select_models(required, with_upstream)
    return [model for name, model in MODELS.items() if name in selected]


def get_declared_checks(models: Iterable[Model]) -> list[tuple[str, Check]]:
    """Return a (model name, check) pair for each check the models declare."""
    return [(model.name, check) for model in models for check in model.checks]
