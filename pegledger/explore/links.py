"""Joins and unions of tables and time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pegledger.functions.amounts import exact_column_name, in_tokens, to_micro_units
from pegledger.functions.dates import utc
from pegledger.operators.joins import union_all
from pegledger.operators.outcomes import TX_ID_KEY, TX_HEIGHT_KEY, add_success_count
from pegledger.operators.series import filter_after_latest_date, align_to_spine
from pegledger.plans.builds import build_model
from pegledger.plans.replays import REPORTING_TIME
from pegledger.plans.warehouse import Warehouse
from pegledger.reports.blocks import BLOCK_KEY, in_lookback, recent_block_counts
from pegledger.reports.supply import (
    all_time_total_exprs,
    event_totals,
    compute_flow_totals,
)
from pegledger.reports.users import (
    USER_DAY,
    activity,
    count_daily_active_users,
    count_daily_new_users,
    user_days,
)
from pegledger.reports.volume import build_date_spine
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY
from pegledger.storage.scratch import materialize
from pegledger.storage.writers import find_new_rows
from pegledger.tokens import USDC, USDN


def successful_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return swaps whose transaction succeeded at any height, with their weight in the reports."""
    sources = Sources(spark, source_dir)
    swaps = sources.read("swaps").select(*MESSAGE_KEY, "sender", "token_amount_in")
    return add_success_count(swaps, sources.transactions(), TX_ID_KEY)


def settled_message_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return messages whose transaction succeeded at the same height, with the match count."""
    sources = Sources(spark, source_dir)
    messages = sources.read("tx_messages").select(*MESSAGE_KEY, "message_type")
    return add_success_count(messages, sources.transactions(), TX_HEIGHT_KEY)


def usdn_flows_on_report_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align USDN mints, burns and yield to the volume report's date spine, filling gaps with 0."""
    sources = Sources(spark, source_dir)
    spine = build_date_spine(sources, USDN).select(col("date").cast("timestamp"))
    return align_to_spine(
        spine,
        *(
            in_tokens(compute_flow_totals(sources, USDN, f.measure))
            for f in USDN.supply
        ),
    )


def usdn_active_and_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily active and new USDN users separately, then full outer join on date."""
    daily_activity = materialize(user_days(activity(Sources(spark, source_dir), USDN)))
    return (
        count_daily_active_users(daily_activity)
        .join(count_daily_new_users(daily_activity), "date", "full")
        .fillna(0)
    )


def usdc_totals_by_event_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum USDC mints and burns by legacy and current event name into one row, in a single scan."""
    agg_exprs = (
        total.alias(exact_column_name(f"{flow.measure}_{period}"))
        for flow in USDC.supply
        for period, total in zip(
            ("before_upgrade", "after_upgrade"), all_time_total_exprs(flow)
        )
    )
    return in_tokens(
        event_totals(Sources(spark, source_dir), USDC.supply).agg(*agg_exprs)
    )


def blocks_new_since_midnight(
    spark: SparkSession, source_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Return blocks from the last two days first ingested after 00:00 UTC on the run date."""
    sources = Sources(spark, source_dir)
    existing_keys = (
        sources.as_of(utc(utc(run_time).date()))
        .read("evm_transactions")
        .select(*BLOCK_KEY)
    )
    counts = recent_block_counts(sources.as_of(run_time), run_time, 2)
    return find_new_rows(
        counts, existing_keys.distinct(), BLOCK_KEY, in_lookback(run_time, 2)
    )


def usdc_mint_days_since(
    spark: SparkSession, source_dir: str, run_time: datetime = utc("2025-05-14 08:00")
) -> DataFrame:
    """Return daily USDC mint totals after the latest mint date ingested as of `run_time`."""
    sources = Sources(spark, source_dir)
    previous_mints = compute_flow_totals(sources.as_of(run_time), USDC, "minted")
    return in_tokens(
        filter_after_latest_date(
            compute_flow_totals(sources, USDC, "minted"), previous_mints
        )
    )


def usdn_supply_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the USDN ledger dates: distinct dates with a mint, burn or yield accrual."""
    sources = Sources(spark, source_dir)
    flow_totals = (
        compute_flow_totals(sources, USDN, flow.measure) for flow in USDN.supply
    )
    return union_all(df.select("date") for df in flow_totals).distinct()


def usdn_activity_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count matches across all USDN activity rules by address, date and source table."""
    user_activity = activity(Sources(spark, source_dir), USDN)
    return user_activity.groupBy(*USER_DAY, "source").agg(
        F.sum("successes").alias("occurrences")
    )


def stored_usdn_yields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and read the ledger's USDN yield staging table, in both tokens and micro-units."""
    warehouse = Warehouse.scratch(spark)
    build_model("usdn_daily_yields", spark, source_dir, warehouse)
    yields = warehouse.table("usdn_daily_yields").read()
    micro_col = exact_column_name("usdn_yield")
    return yields.withColumn(micro_col, to_micro_units(micro_col))
