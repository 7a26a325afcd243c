"""Stablecoin balances reconstructed from the event logs, and derived holder statistics.

Movements are first aggregated by address and day. This bounds the rows per address by the number
of days, even for high-volume addresses, so windows partitioned by address are safe from skew.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    min_by,
    months_between,
    regexp_extract,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from pegledger import chain
from pegledger.functions.amounts import (
    WHOLE_UNITS,
    to_micro_units,
    safe_divide,
    to_tokens,
)
from pegledger.functions.dates import to_utc_date, explode_periods, trunc_to_month
from pegledger.operators.joins import union_all
from pegledger.operators.ordered import scan
from pegledger.operators.outcomes import filter_successful
from pegledger.operators.series import date_window, fill_missing_periods, running_total
from pegledger.reports.supply import changes_from_totals, event_totals
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize
from pegledger.tokens import USDN

ACCOUNT_KEY = ("address", "denom")


def get_coin_movements(
    sources: Sources, denoms: Sequence[str] = chain.STABLECOIN_DENOMS
) -> DataFrame:
    """Return one row per credit or debit (`change`) to an `address` in the given denoms.

    Includes events from settled transactions and block-level events, which have no `tx_id`.
    """
    tx_movements = _parse_coin_events(sources.read("message_events"), ["tx_id"], denoms)
    block_movements = _parse_coin_events(sources.read("block_events"), [], denoms)
    return union_all(
        [filter_successful(tx_movements, sources.transactions()), block_movements]
    )


def _parse_coin_events(
    attributes: DataFrame, extra_keys: list[str], denoms: Sequence[str]
) -> DataFrame:
    event_key = [*extra_keys, "block_height", "event_index"]
    is_credit = col("event_type") == chain.COIN_RECEIVED_EVENT

    def first_attribute_value(key: Column) -> Column:
        position = when(col("attribute_key") == key, col("attribute_index"))
        return min_by("attribute_value", position)

    coin_pattern = rf"\A([0-9]{{1,30}})({'|'.join(map(re.escape, denoms))})\z"
    units = regexp_extract("entry", coin_pattern, 1).try_cast(WHOLE_UNITS)
    return (
        attributes.filter(is_credit | (col("event_type") == chain.COIN_SPENT_EVENT))
        .groupBy(*event_key, "event_type")
        .agg(
            F.min("block_timestamp").alias("block_timestamp"),
            first_attribute_value(
                when(is_credit, "receiver").otherwise("spender")
            ).alias("address"),
            first_attribute_value(lit("amount")).alias("entries"),
        )
        .filter("address IS NOT NULL")
        .withColumn("entry", explode(split("entries", ",")))
        .select(
            *event_key,
            "block_timestamp",
            "address",
            regexp_extract("entry", coin_pattern, 2).alias("denom"),
            when(is_credit, units).otherwise(-units).alias("change"),
        )
        .filter("denom != ''")
    )


def compute_closing_balances(
    movements: DataFrame, period: Column | None = None
) -> DataFrame:
    """Compute each account's `net_change` and closing `balance` for each `date` with a movement.

    `period` is the date expression to group movements by; it defaults to the UTC day.
    """
    return (
        movements.groupBy(
            *ACCOUNT_KEY, (to_utc_date() if period is None else period).alias("date")
        )
        .agg(F.sum("change").alias("net_change"))
        .withColumn("balance", running_total("net_change", *ACCOUNT_KEY))
    )


def daily_address_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return closing USDC and USDN balances in micro-units, per address and day with a movement."""
    return compute_closing_balances(get_coin_movements(Sources(spark, source_dir)))


def daily_holder_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each stablecoin's end-of-day holders, and the holders gained and lost each day.

    Counts are derived from balances crossing zero, so dormant holders add no extra rows.
    """
    is_holder = expr("balance > 0")
    was_holder = expr("balance > net_change")
    holder_changes = (
        daily_address_balances(spark, source_dir)
        .groupBy("denom", "date")
        .agg(
            count_if(is_holder & ~was_holder).alias("gained"),
            count_if(was_holder & ~is_holder).alias("lost"),
        )
    )
    holders = running_total(expr("gained - lost"), "denom").alias("holders")
    return fill_missing_periods(holder_changes, "denom").select(
        "denom", "date", holders, "gained", "lost"
    )


def compute_month_end_holdings(movements: DataFrame) -> DataFrame:
    """Forward-fill each positive closing `balance` by `month`; `date` is its last active month."""
    closing_balances = materialize(
        compute_closing_balances(movements, trunc_to_month())
        .withColumn(
            "through", add_months(lead("date").over(date_window(*ACCOUNT_KEY)), -1)
        )
        .drop("net_change")
    )
    # Small enough to broadcast: one row per stablecoin.
    last_months = closing_balances.groupBy("denom").agg(
        F.max("date").alias("last_month")
    )
    return (
        closing_balances.filter("balance > 0")
        .join(broadcast(last_months), "denom")
        .withColumn(
            "month",
            explode_periods("date", coalesce("through", "last_month"), "1 month"),
        )
    )


def dormant_supply_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each stablecoin's month-end holdings by months since the holder's last movement."""
    months_idle = months_between("month", "date").cast("int").alias("months_idle")
    total_balance = F.sum("balance").over(Window.partitionBy("denom", "month"))
    return (
        compute_month_end_holdings(get_coin_movements(Sources(spark, source_dir)))
        .groupBy("denom", "month", months_idle)
        .agg(count("*").alias("holders"), F.sum("balance").alias("balance"))
        .withColumn("balance_share", safe_divide("balance", total_balance))
    )


def top_holders_monthly(
    spark: SparkSession, source_dir: str, places: int = 100
) -> DataFrame:
    """Rank the largest holders of each stablecoin at each month end, including dormant holders."""
    holdings = compute_month_end_holdings(
        get_coin_movements(Sources(spark, source_dir))
    )
    # Small enough to broadcast: one row per stablecoin and month.
    totals = holdings.groupBy("denom", "month").agg(F.sum("balance").alias("total"))
    # Spark applies rank limits of up to 1,000 before the shuffle, so no task sorts a whole month.
    rank_window = Window.partitionBy("denom", "month").orderBy(
        desc("balance"), "address"
    )
    return (
        holdings.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(broadcast(totals), ["denom", "month"])
        .withColumn("balance_share", safe_divide("balance", "total"))
        .select("denom", "month", "place", "address", "balance", "balance_share")
    )


def holder_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute concentration metrics for each stablecoin's final balances.

    Returns the Gini coefficient, the share held by the top 1% of holders, and the minimum number of
    holders who together hold more than half (the Nakamoto coefficient).
    """
    balance_counts = materialize(
        get_coin_movements(Sources(spark, source_dir))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.sum("change").alias("balance"))
        .filter("balance > 0")
        .groupBy("denom", "balance")
        .agg(count("*").alias("peers"))
    )
    group_balance = expr("balance * peers")
    denom_totals = balance_counts.groupBy("denom").agg(
        F.sum("peers").alias("holders"), F.sum(group_balance).alias("total_balance")
    )
    ranked_balances = (
        scan(
            balance_counts,
            ["denom"],
            ["balance"],
            running={"rank": col("peers"), "held_so_far": group_balance},
            previous={"next_higher": col("balance")},
            descending=True,
        )
        .join(broadcast(denom_totals), "denom")
        .withColumn("richer", expr("rank - peers"))
        .withColumn(
            "twice_missing",
            col("total_balance") - 2 * (col("held_so_far") - group_balance),
        )
    )
    # Sum pairwise differences: weight each gap between adjacent balances by the pairs spanning it.
    pairwise_diff_sum = F.sum(
        expr("double(next_higher - balance) * richer * (holders - richer)")
    )
    top_percent_count = expr(
        "least(peers, greatest((holders + 99) div 100 - richer, 0))"
    )
    crosses_half = expr("twice_missing >= 0 AND 2 * held_so_far > total_balance")
    holders_for_half = expr("richer + twice_missing div (2 * balance) + 1")
    return ranked_balances.groupBy("denom", "holders", "total_balance").agg(
        (
            safe_divide(zeroifnull(pairwise_diff_sum), "total_balance") / col("holders")
        ).alias("gini"),
        safe_divide(F.sum(col("balance") * top_percent_count), "total_balance").alias(
            "top_percent_share"
        ),
        F.max(when(crosses_half, holders_for_half)).alias("holders_for_half"),
    )


def usdn_yield_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each address's monthly USDN yield, allocated pro rata by daily opening balance."""
    sources = Sources(spark, source_dir)
    # A closing balance accrues yield from the next day through the day of its next change.
    holdings = materialize(
        compute_closing_balances(
            get_coin_movements(sources, [chain.USDN_DENOM])
        ).withColumns(
            {
                "first": date_add("date", 1),
                "last": lead("date").over(date_window(*ACCOUNT_KEY)),
            }
        )
    )
    rates = materialize(_compute_yield_per_unit(sources, holdings))
    last_yield_day = rates.agg(F.max("day")).scalar()
    # Collect daily rates into one row per month, so holdings explode by month rather than by day.
    rates_by_month = rates.groupBy("month").agg(
        sort_array(collect_list(struct("day", "rate"))).alias("rates")
    )
    yield_earned = expr(
        "double(balance) * aggregate(rates.rate, 0D, (total, rate) -> total + rate)"
    )
    return (
        holdings.withColumn("last", least("last", last_yield_day))
        .filter("balance > 0 AND first <= last")
        .withColumn(
            "month",
            explode_periods(trunc_to_month("first"), trunc_to_month("last"), "1 month"),
        )
        .join(broadcast(rates_by_month), "month")
        .withColumn(
            "rates", expr("filter(rates, one -> one.day BETWEEN first AND last)")
        )
        .groupBy("address", "month")
        .agg(
            F.sum(size("rates")).alias("earning_days"),
            F.sum(yield_earned).alias("yield_earned"),
        )
        .filter("earning_days > 0")
    )


def _compute_yield_per_unit(sources: Sources, holdings: DataFrame) -> DataFrame:
    """Compute the yield in tokens per micro-unit for each `day` with both yield and holders."""
    accruals = [flow for flow in USDN.supply if flow.measure == "yield"]
    yields = changes_from_totals(USDN, event_totals(sources, accruals))
    holdings_delta = expr("greatest(balance, 0) - greatest(balance - net_change, 0)")
    daily_inputs = [
        yields.select(
            to_utc_date("date").alias("day"), to_micro_units("amount").alias("amount")
        ),
        holdings.select(col("first").alias("day"), holdings_delta.alias("growth")),
    ]
    return (
        union_all(daily_inputs)
        .groupBy("day")
        .agg(F.sum("amount").alias("amount"), F.sum("growth").alias("growth"))
        .withColumn(
            "rate",
            safe_divide(to_tokens("amount"), running_total("growth", date="day")),
        )
        .filter("rate > 0")
        .select(trunc_to_month("day").alias("month"), "day", "rate")
    )
