"""Sums, counts and running totals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from pegledger.chain import USDC_DENOM
from pegledger.functions.amounts import (
    apply_to_parts,
    exact_column_name,
    in_tokens,
    sum_if,
    to_tokens,
)
from pegledger.functions.dates import to_utc_date
from pegledger.functions.denoms import swap_involves_denom
from pegledger.operators.checks import find_duplicate_keys, repeated_values
from pegledger.operators.series import date_window, running_total
from pegledger.plans.replays import REPORTING_TIME
from pegledger.reports.blocks import recent_block_counts
from pegledger.reports.supply import compute_flow_totals
from pegledger.reports.users import (
    activity,
    count_daily_active_users,
    count_daily_new_users,
    get_first_seen_dates,
)
from pegledger.reports.volume import build_date_spine
from pegledger.sources import Sources
from pegledger.tokens import USDC, USDN


def daily_bridged_usdc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum bridged USDC per day, including failed transfers; null if all amounts are null."""
    transfers = Sources(spark, source_dir).read("bridge_transfers")
    return (
        transfers.filter(col("token_denom") == USDC_DENOM)
        .groupBy(to_utc_date().alias("date"))
        .agg(to_tokens(F.sum("token_amount")).alias("tokens"))
    )


def total_usdn_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total USDN yield since launch as a single row; null if no yield has accrued."""
    yields = compute_flow_totals(Sources(spark, source_dir), USDN, "yield")
    yield_col = exact_column_name("usdn_yield")
    return in_tokens(yields.agg(apply_to_parts(F.sum, yield_col).alias(yield_col)))


def daily_usdc_swap_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the USDC paid and received in swaps per day, including failed swaps."""
    swaps = (
        Sources(spark, source_dir).read("swaps").filter(swap_involves_denom(USDC_DENOM))
    )
    paid = sum_if(col("token_denom_in") == USDC_DENOM, "token_amount_in")
    received = sum_if(col("token_denom_out") == USDC_DENOM, "token_amount_out")
    return swaps.groupBy(to_utc_date().alias("date")).agg(
        to_tokens(paid).alias("paid"), to_tokens(received).alias("received")
    )


def daily_message_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count message rows by date and message type."""
    messages = Sources(spark, source_dir).read("tx_messages")
    by_date_and_type = messages.groupBy(to_utc_date().alias("date"), "message_type")
    return by_date_and_type.agg(count("*").alias("messages"))


def cumulative_message_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily message counts with an end-of-day running total across all message types."""
    cumulative_count = F.sum("messages").over(date_window())
    return daily_message_counts(spark, source_dir).withColumn(
        "all_messages_so_far", cumulative_count
    )


def daily_transaction_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transaction rows per day, sorted by date descending."""
    by_date = (
        Sources(spark, source_dir).transactions().groupBy(to_utc_date().alias("date"))
    )
    return by_date.agg(count("*").alias("transactions")).orderBy(desc("date"))


def weekly_block_counts(
    spark: SparkSession, source_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Count transactions per EVM block over the seven-day full refresh window."""
    return recent_block_counts(Sources(spark, source_dir), run_time, 7)


def usdc_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact count of distinct USDC users per day."""
    return count_daily_active_users(activity(Sources(spark, source_dir), USDC))


def usdc_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first activity date for each USDC user."""
    return get_first_seen_dates(activity(Sources(spark, source_dir), USDC))


def usdc_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new USDC users per day."""
    return count_daily_new_users(activity(Sources(spark, source_dir), USDC))


def block_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the volume report's date spine: dates with a block event since USDC's launch."""
    return build_date_spine(Sources(spark, source_dir), USDC)


def latest_block_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest block event date as a single row."""
    events = Sources(spark, source_dir).read("block_events")
    return events.agg(to_utc_date(F.max("block_timestamp")).alias("date"))


def cumulative_usdn_mints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily USDN mint amounts with a running total."""
    mints = compute_flow_totals(Sources(spark, source_dir), USDN, "minted")
    cumulative_minted = apply_to_parts(running_total, exact_column_name("usdn_minted"))
    return in_tokens(
        mints.withColumn(exact_column_name("minted_so_far"), cumulative_minted)
    )


def transactions_with_several_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transaction IDs that appear in more than one swap row."""
    return repeated_values(Sources(spark, source_dir).read("swaps"), "tx_id")


def repeated_bridge_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sender-receiver pairs with multiple bridge transfers, treating nulls as equal."""
    transfers = Sources(spark, source_dir).read("bridge_transfers")
    return find_duplicate_keys(transfers, ["sender", "receiver"])
