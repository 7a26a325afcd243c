"""Helpers for creating DataFrames and for collecting and comparing Spark and DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pegledger.sources.schemas import SCHEMAS


def create_df(
    spark: SparkSession, data: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows. Naive timestamps are treated as UTC."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def run_sql(query: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def sql_rows(query: str, source_dir: str) -> list[tuple]:
    """Run a DuckDB query on the raw tables and return its rows."""
    return run_sql(query, source_dir)[1]


def rows_in_order(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort the rows, optionally selecting only the given columns."""
    return _sort_rows(rows_in_order(df.select(*columns) if columns else df))


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as text. After `df.collect()`, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing rounding error in doubles only."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    columns, expected = run_sql(query, source_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(rows_in_order(df), expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (True, float(f"{value:.8e}"))
        if isinstance(value, list):
            return (True, [value_sort_key(element) for element in value])
        return (value is not None, value)

    def row_sort_key(row: Sequence) -> list[tuple]:
        return [value_sort_key(value) for value in row]

    return sorted(map(tuple, unsorted_rows), key=row_sort_key)
