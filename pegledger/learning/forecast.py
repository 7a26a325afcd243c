"""One-day-ahead forecasts of transfer counts, with a backtest."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    expm1,
    get,
    greatest,
    lag,
    lit,
    log1p,
    shiftright,
    size,
    sort_array,
    weekday,
)

from pegledger.analytics.transfers import get_stablecoin_transfers
from pegledger.functions.amounts import or_zero
from pegledger.functions.dates import to_utc_date
from pegledger.learning.features import (
    feature_vector,
    repartition_deterministically,
    linear_score,
)
from pegledger.operators.series import date_window, fill_missing_periods
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize_with

SERIES_KEY = ("denom", "channel")

_FEATURES = ("week_gap", "median_gap", "day_gap", "weekend", "after_weekend_day")


def backtest(counts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Forecast each series' `actual` one day ahead, from `first_day` through `last_day`.

    A single ridge regression, trained on all series before `first_day`, predicts the deviation of
    a day's log count from its 28-day moving average (`level`). Logarithms and medians keep a
    one-off spike, such as a payout day, from inflating later forecasts. Without training data, the
    forecast falls back to the moving average.
    """
    is_train = (col("date") < first_day) & (col("level") > 0)
    daily_df = fill_missing_periods(
        counts.filter(col("date") <= last_day), *SERIES_KEY, through=last_day
    )
    daily_df = daily_df.withColumn(
        "began", F.min("date").over(Window.partitionBy(*SERIES_KEY))
    )
    daily_df, train_stats = materialize_with(
        _with_history_features(daily_df.filter(col("began") < first_day)),
        days=count_if(is_train),
    )
    deviation = lit(0.0)
    if train_stats["days"]:
        # Weight by volume: high-volume series have less noisy logs and larger absolute errors.
        train_df = repartition_deterministically(
            daily_df.filter(is_train), train_stats["days"], *SERIES_KEY, "date"
        ).select(
            feature_vector(*_FEATURES),
            (log1p("actual") - col("level")).alias("label"),
            expm1("level").alias("weight"),
        )
        model = LinearRegression(
            weightCol="weight", regParam=0.01, solver="normal"
        ).fit(train_df)
        deviation = linear_score(model, *_FEATURES)
    forecast = greatest(expm1(col("level") + deviation), lit(0.0))
    return daily_df.filter(col("date") >= first_day).select(
        *SERIES_KEY, "date", "actual", "previous_day", forecast.alias("forecast")
    )


def _with_history_features(daily_df: DataFrame) -> DataFrame:
    """Add calendar features, plus lag and rolling features computed from strictly earlier days."""
    window = date_window(*SERIES_KEY)
    log_count = log1p("actual")

    def rolling(aggregate: Column, lookback_days: int) -> Column:
        return aggregate.over(window.rowsBetween(-lookback_days, -1))

    level = or_zero(rolling(avg(log_count), 28))
    sorted_14d = sort_array(rolling(collect_list(log_count), 14))
    return daily_df.withColumns(
        {
            "previous_day": or_zero(lag("actual").over(window)),
            "level": level,
            "week_gap": or_zero(rolling(avg(log_count), 7)) - level,
            "median_gap": or_zero(get(sorted_14d, shiftright(size(sorted_14d), 1)))
            - level,
            "day_gap": or_zero(lag(log_count).over(window)) - level,
            "weekend": weekday("date") >= 5,
            "after_weekend_day": weekday(date_sub("date", 1)) >= 5,
        }
    )


def transfer_count_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Backtest transfer count forecasts per stablecoin and channel against a prior-day baseline."""
    counts = (
        get_stablecoin_transfers(Sources(spark, source_dir))
        .groupBy(*SERIES_KEY, to_utc_date().alias("date"))
        .agg(count("*").alias("actual"))
    )
    return backtest(counts, first_day, last_day)
