"""User acquisition, retention and churn, using the same activity rules as the daily user reports.

Activity is first deduplicated to one row per address and day, week or month, so the size of each
per-address window partition is bounded by the number of periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    months_between,
    row_number,
    sequence,
    struct,
    when,
)

from pegledger.functions.addresses import is_native
from pegledger.functions.amounts import or_zero, safe_divide
from pegledger.functions.dates import trunc_to_month, trunc_to_week
from pegledger.operators.series import date_window, fill_missing_periods, running_total
from pegledger.reports.users import extract_token_activity
from pegledger.sources import Sources

USER_KEY = ("token", "user_address")


def _get_active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    activity = extract_token_activity(Sources(spark, source_dir))
    return activity.selectExpr(*USER_KEY, "activity_date AS date").distinct()


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct activity records by token, date, address and source table."""
    activity = extract_token_activity(Sources(spark, source_dir))
    return activity.select(
        "token", "activity_date", "user_address", "source"
    ).distinct()


def address_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's first and last active date, active day count, and longest daily streak."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = date_sub("date", row_number().over(date_window(*USER_KEY)))
    return (
        _get_active_days(spark, source_dir)
        .withColumn("streak", streak_id)
        .groupBy(*USER_KEY, "streak")
        .agg(
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            count("*").alias("days"),
        )
        .groupBy(*USER_KEY)
        .agg(
            F.min("first").alias("first_seen_date"),
            F.max("last").alias("last_seen_date"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active users for every calendar day.

    Each active day emits +1, then -1 when it leaves the window or the user is next active,
    whichever is first. Summing these deltas avoids exploding each active day into 30 rows.
    """
    deltas = (
        _get_active_days(spark, source_dir)
        .withColumn("next_date", lead("date").over(date_window(*USER_KEY)))
        .selectExpr(
            "token",
            """stack(3,
                date, 1, 1, 1,
                least(next_date, date + 7), 0, -1, 0,
                least(next_date, date + 30), 0, 0, -1
            ) AS (date, dau, wau, mau)""",
        )
        .groupBy("token", "date")
        .agg(*(F.sum(name).alias(name) for name in ("dau", "wau", "mau")))
    )
    last_active = F.max(when(col("dau") > 0, col("date"))).over(
        Window.partitionBy("token")
    )
    deltas_in_range = (
        deltas.withColumn("last", last_active).filter("date <= last").drop("last")
    )
    return (
        fill_missing_periods(deltas_in_range, "token")
        .withColumns({name: running_total(name, "token") for name in ("wau", "mau")})
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by first active month."""
    cohort_key = ["token", "cohort_month"]
    cohort_activity = (
        extract_token_activity(Sources(spark, source_dir))
        .select(*USER_KEY, trunc_to_month("activity_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(*USER_KEY)))
        .groupBy(*cohort_key, "month")
        .count()
    )
    users_by_month = map_from_entries(collect_list(struct("month", "count")))
    months_observed = months_between("last_month", "cohort_month").cast("int")
    return (
        cohort_activity.groupBy(*cohort_key)
        .agg(users_by_month.alias("users"), F.max("month").alias("last_month"))
        .withColumn("last_month", F.max("last_month").over(Window.partitionBy("token")))
        .withColumn("months_since", explode(sequence(lit(0), months_observed)))
        .selectExpr(
            *cohort_key,
            "months_since",
            "users[cohort_month] AS cohort_size",
            "coalesce(users[add_months(cohort_month, months_since)], 0) AS retained",
        )
        .withColumn("retention", safe_divide("retained", "cohort_size"))
    )


def weekly_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, resurrected and churned users for each week."""
    gap_days = datediff(
        "week_start", lag("week_start").over(date_window(*USER_KEY, date="week_start"))
    )
    weekly_counts = (
        extract_token_activity(Sources(spark, source_dir))
        .select(*USER_KEY, trunc_to_week("activity_date").alias("week_start"))
        .distinct()
        .withColumn("days_away", gap_days)
        .groupBy("token", "week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(isnull("days_away")).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained"),
            count_if(col("days_away") > 7).alias("resurrected"),
        )
    )
    prev_week_users = or_zero(
        lag("active_users").over(date_window("token", date="week_start"))
    )
    filled_counts = fill_missing_periods(
        weekly_counts, "token", date="week_start", step_days=7
    )
    return filled_counts.withColumn("churned", prev_week_users - col("retained"))


def token_user_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count monthly native users of one or both tokens, and new USDN users who used USDC first."""
    symbols = ("usdc", "usdn")
    token = col("token")
    day = col("activity_date")
    user_window = Window.partitionBy("user_address")
    segments = {
        "usdc_only": "usdn IS NULL",
        "usdn_only": "usdc IS NULL",
        "both_tokens": "usdc IS NOT NULL AND usdn IS NOT NULL",
        "new_usdn_users": "usdn = first_usdn",
        "came_from_usdc": "usdn = first_usdn AND first_usdc < first_usdn",
    }
    return (
        extract_token_activity(Sources(spark, source_dir))
        .filter(is_native("user_address"))
        .groupBy("user_address", trunc_to_month(day).alias("month"))
        .agg(*(F.min(when(token == symbol, day)).alias(symbol) for symbol in symbols))
        .withColumns(
            {f"first_{symbol}": F.min(symbol).over(user_window) for symbol in symbols}
        )
        .groupBy("month")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in segments.items()
            )
        )
    )
