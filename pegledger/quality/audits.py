"""Audits that quantify discrepancies between the reporting logic and settled on-chain activity."""

import operator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from pegledger import chain
from pegledger.analytics.balances import get_coin_movements
from pegledger.functions.addresses import enters_home_domain
from pegledger.functions.amounts import (
    parse_exact_amount,
    units_to_exact_amount,
    apply_to_parts,
    exact_column_name,
    in_tokens,
    or_zero,
    safe_divide,
    sum_if,
    unquote,
    parse_whole_units,
)
from pegledger.functions.dates import to_utc_date, trunc_to_month
from pegledger.functions.denoms import is_attribute
from pegledger.functions.json import BODY, json_scalar, json_text, with_body
from pegledger.operators.joins import skew_safe_join, union_all
from pegledger.operators.outcomes import TX_ID_KEY, TX_HEIGHT_KEY, flag_settled, settled
from pegledger.operators.series import running_total
from pegledger.reports.supply import changes_from_totals, event_totals, signed_amount
from pegledger.reports.volume import TOTAL, build_date_spine, compute_volumes_for_days
from pegledger.sources import Sources
from pegledger.sources.schemas import ATTRIBUTE_KEY, FACT_TABLES, MESSAGE_KEY
from pegledger.storage.scratch import materialize
from pegledger.tokens import STABLECOINS, USDC, USDN


def transaction_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count fact rows dropped, wrongly included or duplicated by an ID-only success check.

    `row_count` is the number of input rows, and `counted_rows` is the number produced by joining
    them to successful transactions on ID alone.
    """
    sources = Sources(spark, source_dir)
    facts_df = union_all(
        sources.read(name).withColumn("source", lit(name)) for name in FACT_TABLES
    )
    fact_counts_df = facts_df.groupBy(
        "source", trunc_to_month().alias("month"), *TX_HEIGHT_KEY
    ).count()
    success_counts_df = (
        sources.transactions()
        .groupBy(*TX_ID_KEY)
        .agg(count_if(col("tx_code") == 0).alias("successes"))
    )
    status = (
        when(isnull("successes"), "missing")
        .when(col("successes") == 0, "failed")
        .when(~col("settled"), "other_height")
        .when(col("successes") > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        skew_safe_join(
            flag_settled(fact_counts_df, sources.transactions()),
            success_counts_df,
            TX_ID_KEY,
            "left",
        )
        .groupBy("source", "month", status.alias("status"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") * or_zero("successes")).alias("counted_rows"),
        )
    )


def cctp_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile inbound CCTP USDC in the event log and transfer table per settled transaction."""
    sources = Sources(spark, source_dir)
    events_df = (
        sources.read("message_events")
        .filter(is_attribute([chain.CCTP_INBOUND_EVENT], "amount"))
        .select(
            *ATTRIBUTE_KEY,
            parse_whole_units(unquote("attribute_value")).alias("event_amount"),
        )
    )
    transfers_df = (
        sources.read("cctp_transactions")
        .filter(enters_home_domain(chain.USDC_DENOM))
        .selectExpr(*MESSAGE_KEY, "token_amount AS table_amount")
    )
    event_amount = F.sum("event_amount")
    table_amount = F.sum("table_amount")
    status = (
        when(count("message_index") == 0, "event_only")
        .when(count("event_index") == 0, "table_only")
        .when(event_amount == table_amount, "match")
        .when(event_amount != table_amount, "differ")
        .otherwise("unreadable")
    )
    return (
        settled(union_all([events_df, transfers_df]), sources.transactions())
        .groupBy(*TX_HEIGHT_KEY)
        .agg(
            event_amount.alias("event_amount"),
            table_amount.alias("table_amount"),
            status.alias("status"),
        )
    )


def usdc_supply_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down the reported daily USDC net flow into valid and invalid amounts.

    Invalid amounts come from duplicate rows, unsettled transactions and other denoms.
    """
    sources = Sources(spark, source_dir)
    is_supply_amount = is_attribute(
        [*chain.USDC_MINT_EVENTS, *chain.USDC_BURN_EVENTS], "amount"
    )
    sign = when(col("event_type").isin(*chain.USDC_MINT_EVENTS), 1).otherwise(-1)
    flows_df = with_body(
        sources.read("message_events").filter(is_supply_amount), "attribute_value"
    ).select(
        *ATTRIBUTE_KEY,
        to_utc_date().alias("date"),
        json_scalar(BODY, "$.amount").alias("amount"),
        sign.alias("sign"),
        json_text(BODY, "$.denom").eqNullSafe(chain.USDC_DENOM).alias("is_usdc"),
    )
    flagged_df = flag_settled(flows_df, sources.transactions())
    is_settled = col("settled")
    is_usdc = col("is_usdc")

    def sum_net_flow(name: str, multiplier: Column) -> Column:
        weight = col("sign") * multiplier.cast("long")
        return apply_to_parts(
            lambda part: or_zero(F.sum(part * weight)), "amount"
        ).alias(exact_column_name(name))

    return (
        flagged_df.groupBy(*flagged_df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("amount", parse_exact_amount("amount"))
        .groupBy("date")
        .agg(
            sum_net_flow("reported_net", col("copies")),
            sum_net_flow("repeated_net", col("copies") - 1),
            sum_net_flow("unsettled_net", ~is_settled),
            sum_net_flow("other_denom_net", is_settled & ~is_usdc),
            sum_net_flow("sound_net", is_settled & is_usdc),
        )
        .withColumn(
            exact_column_name("sound_supply"),
            apply_to_parts(running_total, exact_column_name("sound_net")),
        )
        .transform(in_tokens)
    )


def supply_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each stablecoin's reported daily supply with the sum of all balances.

    The two are derived from different events, so a change in `drift` indicates missing, duplicate
    or incorrectly parsed events on one side for that date.
    """
    sources = Sources(spark, source_dir)
    totals_df = materialize(event_totals(sources, (*USDC.supply, *USDN.supply)))
    reported_dfs = (
        changes_from_totals(token, totals_df).select(
            lit(token.denom).alias("denom"),
            to_utc_date("date").alias("date"),
            signed_amount(token).alias("reported"),
        )
        for token in STABLECOINS
    )
    balance_changes_df = get_coin_movements(sources).select(
        "denom", to_utc_date().alias("date"), "change"
    )
    supply_column = exact_column_name("reported_supply")
    balances_column = exact_column_name("sum_of_balances")

    def running_total_by_denom(part: Column) -> Column:
        return or_zero(running_total(part, "denom"))

    return (
        union_all([*reported_dfs, balance_changes_df])
        .groupBy("denom", "date")
        .agg(
            apply_to_parts(F.sum, "reported").alias(supply_column),
            units_to_exact_amount(F.sum("change")).alias(balances_column),
        )
        .withColumns(
            {
                name: apply_to_parts(running_total_by_denom, name)
                for name in (supply_column, balances_column)
            }
        )
        .withColumn(
            exact_column_name("drift"),
            apply_to_parts(operator.sub, supply_column, balances_column),
        )
        .transform(in_tokens)
    )


def spine_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dates with no block events and the volume the daily reports omit for those dates."""
    sources = Sources(spark, source_dir)
    # Safe to collect: one row per day. Finding the gaps first lets the scans skip all other dates.
    spine_dates = {row.date for row in build_date_spine(sources, USDC).collect()}
    num_days = (max(spine_dates, default=USDC.volume_since) - USDC.volume_since).days
    missing_dates = {
        USDC.volume_since + timedelta(days=offset) for offset in range(num_days)
    } - spine_dates
    usdc_df, usdn_df = (
        compute_volumes_for_days(sources, token, missing_dates).select(
            "date", col(TOTAL).alias(exact_column_name(f"lost_{token.symbol}_volume"))
        )
        for token in STABLECOINS
    )
    return in_tokens(usdc_df.join(usdn_df, "date"))


def message_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each message type's daily failure rate and most common error code (lowest on ties)."""
    sources = Sources(spark, source_dir)
    messages_df = sources.read("tx_messages").withColumn("date", to_utc_date())
    tx_codes_df = (
        sources.transactions()
        .groupBy(*TX_HEIGHT_KEY)
        .agg(F.min("tx_code").alias("code"))
    )
    code = col("code")
    succeeded = sum_if(code == 0, "count")
    failed = sum_if(code != 0, "count")
    error_sort_key = when(code != 0, struct(-col("count"), code))
    return (
        skew_safe_join(
            messages_df.select(*MESSAGE_KEY, "date", "message_type"),
            tx_codes_df,
            TX_HEIGHT_KEY,
            "left",
        )
        .distinct()
        .groupBy("date", "message_type", "code")
        .count()
        .groupBy("date", "message_type")
        .agg(
            succeeded.alias("succeeded"),
            failed.alias("failed"),
            sum_if(code.isNull(), "count").alias("unresolved"),
            safe_divide(failed, succeeded + failed).alias("failure_rate"),
            min_by(code, error_sort_key).alias("top_error_code"),
        )
    )
