"""Bounded, deterministic sampling for model fitting. Results always cover the full dataset."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, xxhash64


def sample_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows using a seeded hash of their values."""
    sample_key = xxhash64(lit(seed), *df.columns) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send `max_rows` rows to the final merge.
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return (
        df.filter(sample_key <= fraction).distinct().orderBy(sample_key).limit(max_rows)
    )


def collect_texts(sample: DataFrame, column: str, max_bytes: int) -> list[Row]:
    """Collect sample rows in hash order while their cumulative text size fits in `max_bytes`.

    Texts are never truncated. Empty texts and those over an eighth of `max_bytes` are skipped.
    """
    size = octet_length(column)
    cumulative_window = Window.partitionBy(size > 0).orderBy(xxhash64(*sample.columns))
    candidates = sample.filter(size.between(1, max_bytes // 8)).select(
        struct("*").alias("row"), F.sum(size).over(cumulative_window).alias("total")
    )
    collected = candidates.filter(col("total") <= max_bytes).collect()
    return [row for row, _ in sorted(collected, key=lambda pair: pair["total"])]
