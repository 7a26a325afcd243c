"""Token supply reports: minted, burned and accrued amounts, and circulating supply."""

import operator
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from pegledger.functions.amounts import (
    sum_columns,
    apply_to_parts,
    exact_column_name,
    or_zero,
    sum_if,
)
from pegledger.functions.dates import utc
from pegledger.operators.joins import union_all
from pegledger.operators.series import running_total
from pegledger.sources import Sources
from pegledger.tokens import SupplyFlow, Token
from pegledger.tokens.flows import checked_total, compute_daily_flows

NET_FLOW = exact_column_name("daily_net_flow")
CIRCULATING = exact_column_name("total_circulating")


def build_event_rules(flows: Iterable[SupplyFlow]) -> list[SupplyFlow]:
    """Split each flow into one rule per event type."""
    return [
        replace(flow, name=rule_name, event_types=(event_type,))
        for flow in flows
        for rule_name, event_type in zip(_rule_names(flow), flow.event_types)
    ]


def event_totals(
    sources: Sources, flows: Iterable[SupplyFlow], days: Collection[date] | None = None
) -> DataFrame:
    """Compute daily totals for each of the flows' event types, scanning each event log once.

    The result can be reused to build staging tables, ledgers and snapshots for multiple tokens.
    """
    return compute_daily_flows(sources, build_event_rules(flows), days)


def select_flow_totals(totals: DataFrame, token: Token, flow: SupplyFlow) -> DataFrame:
    """Sum one flow for each day with a matching event; null if no event has a valid amount."""
    return (
        totals.filter(col("rule").isin(_rule_names(flow)))
        .groupBy(col("date").cast("timestamp").alias("date"))
        .agg(apply_to_parts(F.sum, checked_total()).alias(_staged_column(token, flow)))
    )


def compute_flow_totals(sources: Sources, token: Token, measure: str) -> DataFrame:
    """Compute `select_flow_totals` for one of the token's measures directly from the raw tables."""
    flow = {flow.measure: flow for flow in token.supply}[measure]
    return select_flow_totals(event_totals(sources, [flow]), token, flow)


def changes_from_staged(token: Token, staging_tables: Iterable[DataFrame]) -> DataFrame:
    """Union a token's per-flow staging tables into supply changes (`date`, `measure`, `amount`)."""
    return union_all(
        table.select(
            "date",
            lit(flow.measure).alias("measure"),
            col(_staged_column(token, flow)).alias("amount"),
        )
        for flow, table in zip(token.supply, staging_tables, strict=True)
    )


def changes_from_totals(token: Token, totals: DataFrame) -> DataFrame:
    """Derive supply changes (`date`, `measure`, `amount`) directly from `event_totals`."""
    measures = (
        when(col("rule").isin(_rule_names(flow)), flow.measure) for flow in token.supply
    )
    return (
        totals.withColumn("measure", coalesce(*measures))
        .filter(isnotnull("measure"))
        .select(
            col("date").cast("timestamp"), "measure", checked_total().alias("amount")
        )
    )


def changes_from_ledger(token: Token, ledger: DataFrame) -> DataFrame:
    """Unpivot an existing ledger into supply changes (`date`, `measure`, `amount`)."""
    measures = (
        col(exact_column_name(f"daily_{flow.measure}")).alias(flow.measure)
        for flow in token.supply
    )
    return ledger.select("date", *measures).unpivot("date", None, "measure", "amount")


def signed_amount(token: Token) -> Column:
    """Return `amount`, negated for measures that reduce the supply."""
    negative_measures = [flow.measure for flow in token.supply if flow.sign < 0]
    sign = when(col("measure").isin(negative_measures), -1).otherwise(1)
    return apply_to_parts(lambda part: part * sign, "amount")


def build_supply_ledger(
    changes: DataFrame, token: Token, opening_balance: Column | None = None
) -> DataFrame:
    """Compute per-flow totals, net flow and running balance for each day with a supply event."""
    flow_aggs = (
        apply_to_parts(partial(sum_if, col("measure") == name), "amount").alias(
            exact_column_name(f"daily_{name}")
        )
        for name in (flow.measure for flow in token.supply)
    )
    net_flow = apply_to_parts(lambda part: or_zero(F.sum(part)), signed_amount(token))
    balance = apply_to_parts(running_total, NET_FLOW)
    if opening_balance is not None:
        balance = apply_to_parts(operator.add, balance, opening_balance)
    daily_totals = changes.groupBy("date").agg(*flow_aggs, net_flow.alias(NET_FLOW))
    return daily_totals.withColumn(CIRCULATING, balance)


def build_full_ledger(sources: Sources, token: Token) -> DataFrame:
    """Build a token's full ledger from the raw tables without materializing intermediate results."""
    return build_supply_ledger(
        changes_from_totals(token, event_totals(sources, token.supply)), token
    )


def build_supply_snapshot(
    totals: DataFrame, token: Token, run_time: datetime
) -> DataFrame:
    """Build a single-row snapshot of all-time totals.

    A total is null if any of its event types has no valid amount. A history missing either the old
    or new name of a renamed event type is incomplete and should not be reported as the supply.
    """

    def compute_net_supply(*parts: Column) -> Column:
        return sum_columns(part * flow.sign for part, flow in zip(parts, token.supply))

    flow_totals = {
        f: apply_to_parts(lambda *parts: sum_columns(parts), *all_time_total_exprs(f))
        for f in token.supply
    }
    return totals.agg(
        lit(utc(run_time)).alias("updated_at"),
        *(
            total.alias(exact_column_name(f"total_{flow.measure}"))
            for flow, total in flow_totals.items()
        ),
        apply_to_parts(compute_net_supply, *flow_totals.values()).alias(
            exact_column_name("circulating_supply")
        ),
    )


def all_time_total_exprs(flow: SupplyFlow) -> list[Column]:
    """Return one sum expression over `event_totals` for each of the flow's event types."""
    totals = (when(col("rule") == name, checked_total()) for name in _rule_names(flow))
    return [apply_to_parts(F.sum, total) for total in totals]


def _rule_names(flow: SupplyFlow) -> list[str]:
    return [f"{flow.name} ({event_type})" for event_type in flow.event_types]


def _staged_column(token: Token, flow: SupplyFlow) -> str:
    return exact_column_name(f"{token.symbol}_{flow.measure}")
