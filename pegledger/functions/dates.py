"""UTC date helpers and time filters that support Parquet predicate pushdown."""

import operator
from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_trunc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
)

from pegledger.functions import ColumnOrName, as_column

_MAX_PUSHED_RANGES = 16


def utc(moment: date | datetime | str) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. Naive values are assumed UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_utc_date(moment: ColumnOrName = "block_timestamp") -> Column:
    """Convert a timestamp to its UTC date."""
    return to_date(moment)


def trunc_to_week(moment: ColumnOrName = "block_timestamp") -> Column:
    """Truncate to the Monday of the UTC week."""
    return trunc(moment, "week")


def trunc_to_month(moment: ColumnOrName = "block_timestamp") -> Column:
    """Truncate to the first day of the UTC month."""
    return trunc(moment, "month")


def trunc_to_hour(moment: ColumnOrName = "block_timestamp") -> Column:
    """Truncate to the start of the hour, returning a timestamp."""
    return date_trunc("hour", moment)


def trunc_to_day(moment: ColumnOrName = "block_timestamp") -> Column:
    """Truncate to the start of the UTC day, returning a timestamp."""
    return date_trunc("day", moment)


def period_starts(day: ColumnOrName) -> Column:
    """Return a date's day, week and month as an array of (grain, period_start) for `inline`."""
    starts = {
        "day": as_column(day),
        "week": trunc_to_week(day),
        "month": trunc_to_month(day),
    }
    return array(
        *(
            struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in starts.items()
        )
    )


def explode_periods(
    start: ColumnOrName, end: ColumnOrName, step: str = "1 day"
) -> Column:
    """Generate one row per `step` from `start` to `end`, inclusive."""
    return explode(sequence(start, end, expr(f"interval {step}")))


def in_time_range(since: date | None, until: date | None = None) -> Column:
    """Check whether `block_timestamp` is in [`since`, `until`). Either bound may be None."""
    timestamp = col("block_timestamp")
    predicate = lit(True)
    if since:
        predicate &= timestamp >= utc(since)
    if until:
        predicate &= timestamp < utc(until)
    return predicate


def on_days(days: Collection[date]) -> Column:
    """Check whether `block_timestamp` falls on one of the given UTC days.

    A filter on a derived date cannot be pushed down, so the predicate also includes a few
    timestamp ranges that cover the days and exclude the largest gaps between them.
    """
    if not days:
        return lit(False)
    days = sorted(days)
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHED_RANGES - 1
    ]
    starts = sorted([days[0], *(gap_end for _, gap_end in largest_gaps)])
    ends = sorted([days[-1], *(gap_start for gap_start, _ in largest_gaps)])
    ranges = [
        in_time_range(start, end + timedelta(days=1))
        for start, end in zip(starts, ends)
    ]
    return reduce(operator.or_, ranges) & to_utc_date().isin(days)


def lookback_start(run_time: datetime, days: int) -> date:
    """Return the first date whose UTC midnight is at most `days` days before `run_time`.

    A one-day lookback from 08:00 does not reach yesterday's midnight, so a daily job needs a
    two-day lookback to process all of yesterday.
    """
    earliest = utc(run_time) - timedelta(days=days)
    return earliest.date() + timedelta(days=0 if earliest.time() == time.min else 1)
