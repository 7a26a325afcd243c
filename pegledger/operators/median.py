"""An exact median that avoids collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, shiftright

from pegledger.operators.ordered import scan
from pegledger.storage.scratch import materialize

_BINS_PER_DOUBLING = 32


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the median of each group's positive values, using the lower one for an even count.

    A log-scale histogram, with at most a few thousand bins per group, locates the bin containing
    the median. Only that bin's distinct values are then shuffled and sorted.
    """
    binned = df.withColumn("_bin", floor(log2(value_col) * _BINS_PER_DOUBLING))
    group_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum("count").over(group_window) + 1, 1)
    preceding_count = F.sum("count").over(group_window.orderBy("_bin")) - col("count")
    median_bins = materialize(
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumn("_wanted", median_rank - preceding_count)
        .filter("_wanted BETWEEN 1 AND count")
        .drop("count")
    )
    value_counts = (
        binned.join(median_bins, [*keys, "_bin"])
        .groupBy(*keys, "_wanted", value_col)
        .count()
    )
    return (
        scan(value_counts, keys, [value_col], running={"_rank": col("count")})
        .filter("_wanted > _rank - count AND _wanted <= _rank")
        .select(*keys, value_col)
    )
