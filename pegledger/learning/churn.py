"""Churn prediction: which of a month's active users will be inactive the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    expr,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    row_number,
    when,
)

from pegledger.functions.amounts import or_zero
from pegledger.functions.dates import trunc_to_month
from pegledger.learning.features import (
    feature_vector,
    repartition_deterministically,
    linear_score,
)
from pegledger.operators.series import date_window
from pegledger.reports.users import activity
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize_with
from pegledger.tokens import USDC

_TABLES = ("bridge_transfers", "cctp_transactions", "swaps", "tx_messages")
_FEATURES = (
    "ln(active_days)",
    "days_idle / 31",
    "ln(1 + days_last_month)",
    "ln(days_so_far)",
    "ln(1 + months_known)",
    "months_active / (1 + months_known)",
    "months_known = 0",
    *(f"used_{table}" for table in _TABLES),
)


def build_user_month_features(user_activity: DataFrame) -> DataFrame:
    """Build one row per user and active month, with month-end features and the `churned` label."""
    window = date_window("user_address", date="month")
    is_retained = lead("month").over(window).eqNullSafe(add_months("month", 1))
    was_active = lag("month").over(window) == add_months("month", -1)
    # A day-of-month bitmask counts distinct days without another shuffle.
    day_bitmask = expr("bit_or(shiftleft(1L, day(activity_date)))")
    return (
        user_activity.groupBy(
            "user_address", trunc_to_month("activity_date").alias("month")
        )
        .agg(
            bit_count(day_bitmask).cast("long").alias("active_days"),
            F.min(datediff(last_day("activity_date"), "activity_date")).alias(
                "days_idle"
            ),
            *(
                bool_or(col("source") == table).alias(f"used_{table}")
                for table in _TABLES
            ),
        )
        .withColumns(
            {
                "days_last_month": or_zero(
                    when(was_active, lag("active_days").over(window))
                ),
                "days_so_far": F.sum("active_days").over(window),
                "months_active": row_number().over(window),
                "months_known": months_between("month", F.min("month").over(window)),
                "churned": ~is_retained,
            }
        )
    )


def predict_churn(user_activity: DataFrame, month: date) -> DataFrame:
    """Predict churn for users active in `month`, using logistic regression on earlier months.

    The latest training labels come from activity in `month`, so no later data leaks into the model.
    """
    is_train = col("month") < month
    user_months, train_stats = materialize_with(
        build_user_month_features(user_activity).filter(col("month") <= month),
        cases=count_if(is_train),
        churned=count_if(is_train & col("churned")),
    )
    if 0 < train_stats["churned"] < train_stats["cases"]:
        features = [expr(feature) for feature in _FEATURES]
        train_df = repartition_deterministically(
            user_months.filter(is_train), train_stats["cases"], "user_address", "month"
        )
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(
            train_df.select(feature_vector(*features), expr("double(churned) AS label"))
        )
        probability = 1 / (1 + exp(-linear_score(model, *features)))
    else:
        # With fewer than two classes in the training data, fall back to the smoothed base rate.
        probability = lit((train_stats["churned"] + 1) / (train_stats["cases"] + 2))
    return user_months.filter(~is_train).select(
        "user_address", "active_days", "churned", probability.alias("churn_probability")
    )


def user_churn_model(
    spark: SparkSession, source_dir: str, month: date = date(2025, 5, 1)
) -> DataFrame:
    """Return the churn label and predicted probability for each USDC user active in `month`."""
    return predict_churn(activity(Sources(spark, source_dir), USDC), month)
