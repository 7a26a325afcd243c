"""Session clock for runs and sliding-window views. Uses the current time unless overridden.

The override is a SQL session variable, so views can reference it without hardcoding a timestamp.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from pegledger.functions.dates import utc

_CLOCK_VARIABLE = "session.pegledger_clock"


def clock_sql(spark: SparkSession) -> str:
    """Return SQL that reads the clock at query time. Valid only in this session and its views."""
    try:
        spark.sql(f"DECLARE VARIABLE {_CLOCK_VARIABLE} STRING")
    except AnalysisException as error:
        if error.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise
    return f"coalesce(timestamp({_CLOCK_VARIABLE}), current_timestamp())"


def now(spark: SparkSession) -> datetime:
    """Return the session clock's current time in UTC."""
    return utc(_get_clock_setting(spark) or datetime.now().astimezone())


@contextmanager
def clock_set_to(spark: SparkSession, moment: datetime) -> Iterator[None]:
    """Temporarily freeze the clock at `moment`. DataFrames created in the block keep that time."""
    previous_setting = _get_clock_setting(spark)
    spark.sql(f"SET VARIABLE {_CLOCK_VARIABLE} = ?", [utc(moment).isoformat()])
    try:
        yield
    finally:
        spark.sql(f"SET VARIABLE {_CLOCK_VARIABLE} = ?", [previous_setting])


def _get_clock_setting(spark: SparkSession) -> str | None:
    clock_sql(spark)
    return spark.sql(f"VALUES ({_CLOCK_VARIABLE})").first()[0]
