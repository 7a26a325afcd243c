"""Spark execution helpers for corpus operators: Arrow batching, checkpointing and row keys."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pegledger.llm.arrays import counts_to_offsets, run_start_mask
from pegledger.session import configure, add_package_to_pythonpath
from pegledger.storage.scratch import materialize, materialize_with

type Columns = dict[str, Any]

ROW_KEY = ("doc_id", "text_hash")
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`, which may be a file or a directory."""
    return configure(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def select_with_row_key(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each document's `ROW_KEY`, followed by the given columns."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"), *columns
    )


def row_key_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Build a null-safe condition for joining `docs` to `keyed_df` on `ROW_KEY`."""
    same_id = docs["doc_id"].eqNullSafe(keyed_df["doc_id"])
    return same_id & (xxhash64(docs["text"]) == keyed_df["text_hash"])


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def stage_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` like `stage` and also return aggregate metrics computed in the same pass."""
    with freeing_shuffles(df.sparkSession):
        return materialize_with(df, **metrics)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes instead of waiting for garbage collection.

    A multi-step job then only needs enough shuffle disk space for its largest step.
    """
    previous_value = configure(spark).conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of column name to array or list."""
    _configure_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to batch slices of about 1 MiB of text. Individual texts are never split."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_slices(batches, column)), schema
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized predicate on `text`. Only that column is sent to Python."""
    _configure_python_workers(df.sparkSession)

    @arrow_udf("boolean")
    def should_keep(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(pa.table({"text": texts}).to_batches(), "text")
        return pa.array(
            [keep for rows in slices for keep in predicate(rows["text"])], pa.bool_()
        )

    return df.filter(should_keep("text"))


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns a column dict. Group size must be bounded."""
    _configure_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    # Without this repartition, Spark may reuse a partitioning on a key subset, defeating salting.
    grouped = df.repartition(*keys).groupBy(keys)
    return grouped.applyInArrow(lambda rows: pa.table(func(rows), arrow_schema), schema)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of text to keep working arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(sizes)[:-1] // SLICE_BYTES)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def _configure_python_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and make this package importable on Python workers."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(8 * SLICE_BYTES)
    )
    add_package_to_pythonpath(spark)
