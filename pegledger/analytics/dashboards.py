"""Daily series that combine or break down the core reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, last, lit, unix_date

from pegledger.functions.amounts import apply_to_parts, in_tokens, or_zero, safe_divide
from pegledger.functions.dates import to_utc_date
from pegledger.operators.joins import union_all
from pegledger.operators.series import date_window
from pegledger.reports import supply, users, volume
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize
from pegledger.tokens import STABLECOINS, USDC, USDN
from pegledger.tokens.flows import checked_tokens, compute_daily_flows


def token_daily_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily volume, supply, users, velocity and volume per user for both stablecoins.

    Output dates match the volume reports. Supply is forward-filled on days without a change.
    """
    sources = Sources(spark, source_dir)
    totals = materialize(supply.event_totals(sources, (*USDC.supply, *USDN.supply)))
    flows = materialize(volume.compute_token_flows(sources))
    amount_reports = (
        report.withColumns({"token": lit(token.symbol), "date": to_utc_date("date")})
        for token in STABLECOINS
        for report in (
            volume.compute_channel_volumes(
                flows.filter(col("token") == token.symbol),
                token,
                volume.build_date_spine(sources, token),
            ),
            supply.build_supply_ledger(
                supply.changes_from_totals(token, totals), token
            ),
        )
    )
    reports = union_all(
        [
            *amount_reports,
            users.build_user_report(users.extract_token_activity(sources), "token"),
        ]
    )
    count_cols = ("daily_active_users", "new_users")
    latest_supply = last(supply.CIRCULATING, ignorenulls=True).over(
        date_window("token")
    )
    return (
        reports.groupBy("token", "date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (volume.TOTAL, supply.CIRCULATING, *count_cols)
            )
        )
        .withColumn(supply.CIRCULATING, apply_to_parts(or_zero, latest_supply))
        .withColumns({name: or_zero(name) for name in count_cols})
        .filter(isnotnull(volume.TOTAL))
        .transform(in_tokens)
        .withColumn("velocity", safe_divide("total_daily_volume", "total_circulating"))
        .withColumn(
            "volume_per_user", safe_divide("total_daily_volume", "daily_active_users")
        )
    )


def usdn_yield_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute USDN's daily yield rate on opening supply and trailing 7-day APR, as fractions."""
    window_7d = Window.orderBy(unix_date("date")).rangeBetween(-6, 0)
    return (
        in_tokens(supply.build_full_ledger(Sources(spark, source_dir), USDN))
        .withColumn(
            "opening_supply", lag("total_circulating", 1, 0.0).over(date_window())
        )
        .select(to_utc_date("date").alias("date"), "daily_yield", "opening_supply")
        .withColumn("daily_rate", safe_divide("daily_yield", "opening_supply"))
        .withColumn("apr_7d", F.sum("daily_rate").over(window_7d) * (365 / 7))
    )


def usdc_cctp_volume_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily cross-domain USDC volume by data source, before and after the cutover."""
    rule_names = {rule.name for rule in USDC.channels["cctp"]}
    rules = [rule for rule in USDC.volume_rules if rule.name in rule_names]
    return compute_daily_flows(Sources(spark, source_dir), rules).select(
        "date", col("rule").alias("source"), checked_tokens().alias("volume")
    )
