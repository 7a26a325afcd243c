"""Model storage with isolated development and production environments."""

import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pegledger.clock import clock_sql
from pegledger.functions.amounts import drop_exact_columns
from pegledger.storage.scratch import new_scratch_location
from pegledger.storage.table import Properties, Table
from pegledger.storage.totals import read_current_totals
from pegledger.storage.views import publish_view, quoted, table_query

_VIEW_QUERY_KEY = "view_query"


@dataclass(frozen=True)
class Warehouse:
    """Model storage under `<root>/prod`, `<root>/dev`, or `<root>/dev_<suffix>` for a branch.

    If `database` is set, every model is also published to the catalog: in `<database>` for
    production, or in `<database>_dev[_<suffix>]` for development.
    """

    spark: SparkSession
    root: str
    production: bool = False
    suffix: str = ""
    database: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w*", self.suffix, re.ASCII):
            raise ValueError(
                f"A suffix may hold only letters, digits and _, not {self.suffix!r}"
            )
        if self.production and self.suffix:
            raise ValueError("Only a development target can have a suffix")

    @classmethod
    def scratch(cls, spark: SparkSession, production: bool = True) -> Self:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_location(spark, "warehouse"), production)

    @property
    def target(self) -> str:
        """The name of the environment."""
        if self.production:
            return "prod"
        return f"dev_{self.suffix}" if self.suffix else "dev"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table that stores a model."""
        return Table(self.spark, f"{self.root}/{self.target}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a model as it is exposed to downstream consumers."""
        table = self.table(name)
        if query := table.properties().get(_VIEW_QUERY_KEY):
            self.clock()
            return self.spark.sql(query)
        return drop_exact_columns(read_current_totals(table))

    def clock(self) -> str:
        """Return a SQL expression for the query time.

        Catalog views persist across sessions, so they cannot use the session clock.
        """
        session_clock_sql = clock_sql(self.spark)
        return "current_timestamp()" if self.database else session_clock_sql

    def store_view(self, name: str, query: str, properties: Properties) -> None:
        """Publish a view and persist its definition (no data) so other sessions can read it."""
        table = self.table(name)
        view_df = self._publish(name, query)
        table.publish(
            table.current(), [], view_df.schema, {**properties, _VIEW_QUERY_KEY: query}
        )

    def expose(self, name: str) -> None:
        """Publish a catalog view of the table's current data if a database is configured."""
        if self.database:
            columns = ", ".join(map(quoted, self.read(name).columns))
            self._publish(
                name, f"SELECT {columns} FROM ({table_query(self.table(name))})"
            )

    def _publish(self, name: str, query: str) -> DataFrame:
        if self.production:
            return publish_view(self.spark, name, query, self.database)
        if self.database:
            return publish_view(
                self.spark, name, query, f"{self.database}_{self.target}"
            )
        return publish_view(self.spark, f"{self.target}_{name}", query)
