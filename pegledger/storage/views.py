"""Publish queries as Spark SQL views."""

from pyspark.sql import DataFrame, SparkSession

from pegledger.storage.table import NULL_PARTITION, Table, partition_of


def quoted(identifier: str) -> str:
    """Quote an identifier or path with backticks for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def view_name(name: str, database: str | None = None) -> str:
    """Return the quoted view name, qualified with `database` if given."""
    return f"{quoted(database)}.{quoted(name)}" if database else quoted(name)


def table_query(table: Table) -> str:
    """Build a SQL query over the table's current snapshot for use in a view."""
    version = table.published()
    column_types = {
        field.name: field.dataType.simpleString() for field in version.schema
    }

    def cast_literal(value: str, name: str) -> str:
        return f"CAST({value} AS {column_types[name]}) AS {quoted(name)}"

    def build_folder_query(folder: str) -> str:
        value = partition_of(folder)
        value = "NULL" if value == NULL_PARTITION else string_literal(value)
        columns = (
            cast_literal(value, n) if n == version.partition_by else quoted(n)
            for n in column_types
        )
        return f"SELECT {', '.join(columns)} FROM parquet.{quoted(table.path(folder))}"

    empty_query = f"SELECT {', '.join(cast_literal('NULL', name) for name in column_types)} LIMIT 0"
    return " UNION ALL ".join(map(build_folder_query, version.folders)) or empty_query


def publish_view(
    spark: SparkSession, name: str, query: str, database: str | None = None
) -> DataFrame:
    """Create or replace a view in `database`, or a temporary view if no database is given.

    The view stores the SQL text rather than a plan, so each read picks up newly arrived files.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {view_name(name, database)} AS {query}")
    return spark.table(view_name(name, database))
