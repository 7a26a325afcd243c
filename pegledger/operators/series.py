"""Operators for daily time series.

Window partitions hold one row per day, so their size is bounded by the date range regardless of the
size of the underlying facts. For ordered operations on the facts themselves, use `ordered.scan`.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, greatest, lead, lit, when

from pegledger.functions import ColumnOrName
from pegledger.functions.amounts import or_zero
from pegledger.functions.dates import to_utc_date, explode_periods


def date_window(*keys: str, date: str = "date") -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(date)


def running_total(value: ColumnOrName, *keys: str, date: str = "date") -> Column:
    """Return the cumulative sum of `value` per series, including the current day."""
    cumulative_window = date_window(*keys, date=date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(cumulative_window)


def get_distinct_dates(facts: DataFrame) -> DataFrame:
    """Return the distinct UTC dates in `facts` as a `date` column."""
    return facts.select(to_utc_date().alias("date")).distinct()


def align_to_spine(spine: DataFrame, *series: DataFrame) -> DataFrame:
    """Left join each series to the date spine, filling missing values with 0."""
    aligned = spine
    for series_df in series:
        aligned = aligned.join(series_df, "date", "left")
    value_columns = [name for name in aligned.columns if name not in spine.columns]
    return aligned.withColumns({name: or_zero(name) for name in value_columns})


def filter_after_latest_date(series: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows after the latest stored `date`, or all rows if no date is stored."""
    latest_date = stored.select(F.max("date")).scalar()
    return series.filter(coalesce(col("date") > latest_date, lit(True)))


def fill_missing_periods(
    series: DataFrame,
    *keys: str,
    date: str = "date",
    step_days: int = 1,
    through: datetime.date | None = None,
) -> DataFrame:
    """Zero-fill missing periods from each series' first date to its last, or `through` if later."""
    gap_end = date_sub(lead(date).over(date_window(*keys, date=date)), step_days)
    is_existing_period = col("_period") == col(date)
    value_columns = [name for name in series.columns if name not in (*keys, date)]
    return (
        series.withColumn("_through", coalesce(gap_end, greatest(date, lit(through))))
        .withColumn("_period", explode_periods(date, "_through", f"{step_days} days"))
        .select(
            *keys,
            col("_period").alias(date),
            *(
                when(is_existing_period, col(name)).otherwise(0).alias(name)
                for name in value_columns
            ),
        )
    )
