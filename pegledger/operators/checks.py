"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, create_map, explode, isnotnull, isnull, lit


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(isnull(column))


def repeated_values(df: DataFrame, column: str, *details: Column) -> DataFrame:
    """Return duplicate non-null values, with their count `n_rows` and any `details` aggregates."""
    return find_duplicate_keys(df.filter(isnotnull(column)), [column], *details)


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *details: Column
) -> DataFrame:
    """Return the keys that occur more than once, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("n_rows"), *details)
        .filter("n_rows > 1")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `null_rows` for every column, in a single scan."""
    non_null_counts = create_map(
        *(expr for name in df.columns for expr in (lit(name), count(name)))
    )
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", explode("filled").alias("column_name", "filled_rows"))
        .selectExpr("column_name", "row_count", "row_count - filled_rows AS null_rows")
    )
