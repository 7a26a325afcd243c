"""Required Spark session settings and a session builder for the CLI."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

THREADS = 4

REQUIRED_SETTINGS = {
    # Reports use UTC dates, and overflows must raise an error instead of returning null.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # A JSON object with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions at runtime, even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression makes planning ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Running all models compiles far more classes than the default cache of 100, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("pegledger")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def add_package_to_pythonpath(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH so it imports from any working directory.

    Executors without access to the path need the package installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses the available cores while avoiding tiny or oversized tasks."""
    return max(
        min(spark.sparkContext.defaultParallelism, row_count // 20_000),
        ceil(row_count / 2e6),
        1,
    )


def run_in_parallel[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = THREADS,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each call needs its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
