"""Materialize intermediate results in the cluster's shared checkpoint directory.

Each result is written to its own new folder. These folders are the only data the library ever
deletes, either when a job no longer needs them or on application exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pegledger.storage.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder: executors could not share it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pegledger-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


class _MaterializedResult:
    """An intermediate result stored in its own scratch folder."""

    def __init__(self, df: DataFrame):
        self.location = new_scratch_location(df.sparkSession, "step")
        df.write.mode("errorifexists").parquet(self.location)
        self._fs, self._path = hadoop_path(df.sparkSession, self.location)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


_steps: WeakKeyDictionary[DataFrame, _MaterializedResult] = WeakKeyDictionary()
_scope: ContextVar[list[_MaterializedResult] | None] = ContextVar("scope", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. The result survives executor loss.

    Uses Parquet instead of `checkpoint()` so that downstream steps get column pruning and
    accurate size statistics for join planning.
    """
    result = _MaterializedResult(df)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(result.location)
    _steps[materialized_df] = result
    if (scope := _scope.get()) is not None:
        scope.append(result)
    return materialized_df


def materialize_with(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with aggregate `metrics` computed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def discard(*dfs: DataFrame) -> None:
    """Delete `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if result := _steps.pop(df, None):
            result.remove()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete every result that this thread materialized inside the block."""
    results: list[_MaterializedResult] = []
    token = _scope.set(results)
    try:
        yield
    finally:
        _scope.reset(token)
        for result in results:
            result.remove()
