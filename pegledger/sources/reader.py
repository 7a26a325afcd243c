"""Read raw source tables by name."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from pegledger.functions.dates import in_time_range, on_days, utc
from pegledger.operators.joins import union_all
from pegledger.session import configure
from pegledger.sources.schemas import SCHEMAS
from pegledger.storage.table import Table
from pegledger.storage.views import quoted, table_query

MONTH = "month"
CATALOG_PREFIX = "catalog:"

_EPOCH = datetime.fromtimestamp(0, UTC)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a raw table or has the wrong type."""


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables at a location, with optional ingestion time and height filters.

    A table resolves to `<location>/<name>` if the loader wrote it there, otherwise to the Parquet
    file or folder `<location>/<name>.parquet`. `overrides` maps a name to another Parquet path, or
    to a catalog table as `catalog:<database>.<table>`. Creating an instance configures the session.
    """

    spark: SparkSession
    location: str
    overrides: Mapping[str, str] = field(default_factory=dict)
    ingested_after: datetime | None = None
    ingested_through: datetime | None = None
    lowest_height: int | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    def as_of(self, cutoff: datetime | None) -> Self:
        """Return sources limited to rows ingested at or before `cutoff`, for reproducible runs."""
        return replace(self, ingested_through=utc(cutoff)) if cutoff else self

    def arrived_after(self, watermark: datetime | None) -> Self:
        """Return sources limited to rows ingested after `watermark`."""
        return replace(self, ingested_after=utc(watermark)) if watermark else self

    def from_height(self, min_height: int | None) -> Self:
        """Return sources with home-chain tables limited to blocks at or above `min_height`."""
        return replace(self, lowest_height=min_height)

    def pinned(
        self, table_names: Iterable[str], watermark: datetime | None = None
    ) -> Self:
        """Return sources pinned to the tables' latest ingestion time, unless a cutoff is set.

        Pass an ingestion time known to have been reached as `watermark` to skip older rows in the
        lookup.
        """
        if self.ingested_through:
            return self
        incremental = self.arrived_after(watermark)
        ingested_df = union_all(
            incremental.read(name).select("ingested_at")
            for name in sorted(set(table_names))
        )
        micros = ingested_df.agg(unix_micros(F.max("ingested_at"))).first()[0]
        max_ingested_at = (
            None if micros is None else _EPOCH + timedelta(microseconds=micros)
        )
        return self.as_of(max_ingested_at or watermark or _EPOCH)

    def read(
        self,
        name: str,
        since: date | None = None,
        until: date | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read a table's declared columns, optionally filtered to [`since`, `until`) and `days`."""
        df = self._open(name)
        if since or until:
            df = df.filter(in_time_range(since, until))
        if days is not None:
            df = df.filter(on_days(days))
        if (MONTH, "date") in df.dtypes:
            df = _prune_month_partitions(df, since, until, days)
        for condition in self._conditions(name):
            df = df.filter(condition)
        declared_columns = SCHEMAS[name].names
        return df if df.columns == declared_columns else df.select(*declared_columns)

    def transactions(self) -> DataFrame:
        """Read the transaction outcomes table, which nearly every job needs."""
        return self.read("chain_transactions")

    def sql(self, name: str) -> str:
        """Build a SQL query over the table for use in a view."""
        source = self._origin(name)
        if isinstance(source, Table):
            relation = f"({table_query(source)})"
        elif source.startswith(CATALOG_PREFIX):
            relation = source.removeprefix(CATALOG_PREFIX)
        else:
            relation = f"parquet.{quoted(source)}"
        where_clause = " AND ".join(self._conditions(name)) or "true"
        return f"SELECT {', '.join(SCHEMAS[name].names)} FROM {relation} WHERE {where_clause}"

    def validate(self, name: str) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type."""
        actual_types = dict(self._open(name, declared=False).dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, not {expected_type}"
            for column in SCHEMAS[name]
            if actual_types.get(column.name)
            != (expected_type := column.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatchError(f"In {name}, " + "; ".join(mismatches))

    def _origin(self, name: str) -> Table | str:
        if name not in SCHEMAS:
            raise KeyError(
                f"Unknown source table {name!r}; known are {', '.join(SCHEMAS)}"
            )
        if name in self.overrides:
            return self.overrides[name]
        table = Table(self.spark, f"{self.location}/{name}")
        return table if table.exists() else f"{self.location}/{name}.parquet"

    def _open(self, name: str, declared: bool = True) -> DataFrame:
        source = self._origin(name)
        if isinstance(source, Table):
            return source.read()
        if source.startswith(CATALOG_PREFIX):
            return self.spark.table(source.removeprefix(CATALOG_PREFIX))
        return self.spark.read.load(
            source, "parquet", SCHEMAS[name] if declared else None
        )

    def _conditions(self, name: str) -> list[str]:
        """Return SQL predicates for the ingestion time and height bounds that apply to a table."""
        columns, conditions = SCHEMAS[name].names, []
        for operator, bound in (
            (">", self.ingested_after),
            ("<=", self.ingested_through),
        ):
            if bound and "ingested_at" in columns:
                conditions.append(
                    f"ingested_at {operator} TIMESTAMP '{utc(bound).isoformat()}'"
                )
        if self.lowest_height is not None and "block_height" in columns:
            conditions.append(f"block_height >= {self.lowest_height:d}")
        return conditions


def _prune_month_partitions(
    df: DataFrame, since: date | None, until: date | None, days: Collection[date] | None
) -> DataFrame:
    """Add month partition filters, which Spark cannot infer from the time filters."""
    month = col(MONTH)
    if since:
        df = df.filter(month >= since.replace(day=1))
    if until:
        df = df.filter(month < until)
    if days is not None:
        df = df.filter(month.isin(sorted({day.replace(day=1) for day in days})))
    return df
