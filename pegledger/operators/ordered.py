"""Running sums, previous-value lookups and as-of joins over groups of any size.

A window function sends each group to a single task, and one exchange's address can account for a
third of the table. These operators range-partition rows by sort order instead, so a large group
spans many tasks. Each partition is scanned independently, then adjusted with the carry-over from
preceding partitions.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from pegledger.functions.amounts import or_zero
from pegledger.operators.joins import union_all
from pegledger.storage.scratch import materialize, materialize_with

_SLICE_COLUMN = "_slice"


class RangePartitionedFrame:
    """A DataFrame range-partitioned by `keys` and `order`, reusable across multiple scans.

    `order` should be unique within a group: tied rows stay in one partition, in undefined order.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
    ):
        self._keys = keys
        self._ordering = [(desc if descending else asc)(name) for name in order]
        self._latest = min_by if descending else max_by
        self._position = struct(*order)
        self._group = struct(*keys) if keys else lit(0)
        # Range boundaries are chosen by sampling, so materialize the rows to keep them stable.
        partitioned_df = df.repartitionByRange(*keys, *self._ordering)
        self.rows, metrics = materialize_with(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()),
            last_slice=F.max(_SLICE_COLUMN),
        )
        self._borders = (
            materialize(self._find_borders()) if metrics["last_slice"] else None
        )

    def scan(
        self,
        running: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Add columns computed from the preceding rows of each group.

        `running` defines cumulative sums that include the current row. `previous` defines columns
        holding the last non-null value before the current row. Pass `rows` to scan a version of
        `self.rows` that has been filtered or has extra columns.
        """
        running, previous = running or {}, previous or {}
        rows = self.rows if rows is None else rows
        window = Window.partitionBy(_SLICE_COLUMN, *self._keys).orderBy(*self._ordering)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        scanned = rows.withColumns(
            {
                name: or_zero(F.sum(value).over(running_window))
                for name, value in running.items()
            }
            | {
                name: last(value, True).over(preceding_window)
                for name, value in previous.items()
            }
        )
        if self._borders is None:
            return scanned
        is_next_partition = col(_SLICE_COLUMN) == col("_carry._next_slice")
        join_condition = is_next_partition & (self._group == col("_carry._last_group"))
        return (
            scanned.join(
                broadcast(self._carried(rows, running, previous)),
                join_condition,
                "left",
            )
            .withColumns(
                {name: col(name) + or_zero(f"_carry.{name}") for name in running}
                | {name: coalesce(name, f"_carry.{name}") for name in previous}
            )
            .drop("_carry")
        )

    def _find_borders(self) -> DataFrame:
        """Find each partition's last group, the only one that can continue into the next partition.

        There is one row per partition, so broadcasts are bounded by the shuffle partition count.
        """
        return (
            self.rows.groupBy(_SLICE_COLUMN)
            .agg(F.max(self._group).alias("_last_group"))
            .withColumn(
                "_next_slice", lead(_SLICE_COLUMN).over(Window.orderBy(_SLICE_COLUMN))
            )
        )

    def _carried(
        self,
        rows: DataFrame,
        running: Mapping[str, Column],
        previous: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the cumulative values that each partition's last group carries into the next."""
        boundary_keys = [_SLICE_COLUMN, "_last_group"]
        partial_aggs = (
            rows.withColumn("_last_group", self._group)
            .join(broadcast(self._borders), boundary_keys, "left_semi")
            .groupBy(*boundary_keys)
            .agg(
                *(F.sum(value).alias(name) for name, value in running.items()),
                *(
                    self._latest(value, when(value.isNotNull(), self._position)).alias(
                        name
                    )
                    for name, value in previous.items()
                ),
            )
        )
        running_window = Window.partitionBy("_last_group").orderBy(_SLICE_COLUMN)
        carry = struct(
            "_next_slice",
            "_last_group",
            *(F.sum(name).over(running_window).alias(name) for name in running),
            *(last(name, True).over(running_window).alias(name) for name in previous),
        )
        return self._borders.join(partial_aggs, boundary_keys, "left").select(
            carry.alias("_carry")
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Range-partition `df` and run a single scan. See `RangePartitionedFrame.scan`."""
    return (
        RangePartitionedFrame(df, keys, order, descending)
        .scan(running, previous)
        .drop(_SLICE_COLUMN)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, as the struct `output_col`.

    With `forward`, match the earliest right row at or after it instead. Time ties are broken by the
    other right columns, in column order. The struct is null if there is no match. To avoid a
    pairwise join, both sides are unioned and sorted, and right rows are filled along the sort order.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_tagged = right.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        lit(0).alias("_turn"),
        struct(time_col, *value_cols).alias("_offer"),
    )
    # Salt with a row hash so left rows with the same key and time can be split across partitions.
    left_tagged = left.withColumns(
        {"_turn": lit(-1 if forward else 1), "_spread": F.hash("*")}
    )
    matched = scan(
        union_all([left_tagged, right_tagged]),
        keys,
        [time_col, "_turn", "_offer", "_spread"],
        previous={output_col: col("_offer")},
        descending=forward,
    )
    match = when(isnotnull(time_col), col(output_col))
    return matched.filter("_turn != 0").select(*left.columns, match.alias(output_col))


def add_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add `trailing_count` and `trailing_sum` over the group's rows up to `lookback` earlier.

    Rows with the same timestamp as the current row are excluded. Each row is added to the totals at
    its own time and subtracted `lookback` later, which turns a sliding window into a running sum.
    """
    row = struct(*df.columns)
    amount = col(value_col)

    def make_event(event_time: Column, sign: int) -> Column:
        return struct(
            event_time.alias("_at"),
            lit(sign).alias("_sign"),
            (amount * sign).alias("_change"),
            when(lit(sign == 0), row).alias("_row"),
        )

    # At the same timestamp, read events (sign 0) sort before add and subtract events.
    events = array(
        make_event(col(time_col), 0),
        make_event(col(time_col), 1),
        make_event(col(time_col) + lookback, -1),
    )
    events_df = df.select(*keys, F.hash(row).alias("_spread"), inline(events))
    totals = scan(
        events_df.withColumn("_writes", col("_sign") != 0),
        keys,
        ["_at", "_writes", "_spread"],
        running={"trailing_count": col("_sign"), "trailing_sum": col("_change")},
    )
    return totals.filter("NOT _writes").select(
        "_row.*", "trailing_count", "trailing_sum"
    )
