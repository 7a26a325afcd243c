"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from pegledger.plans.warehouse import Warehouse
from pegledger.session import build_session, configure
from pegledger.storage.table import Table
from tests.awkward import build_edge_case_ledger
from tests.faults import publish_or_stop
from tests.ledger import Ledger


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Start the SQL comparisons first and wait for them last, so other tests run concurrently."""
    comparison_tests = [item for item in items if "comparisons" in item.fixturenames]
    items[:] = (
        comparison_tests[:1]
        + [item for item in items if item not in comparison_tests]
        + comparison_tests[1:]
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs: no auto-broadcast or partition coalescing."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes() -> Iterator[None]:
    with patch.object(Table, "publish", publish_or_stop):
        yield


@pytest.fixture(scope="session")
def background(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool to run slow cases concurrently, as each alone leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Ledger:
    return build_edge_case_ledger(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward: Ledger) -> str:
    return awkward.write()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Ledger(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture
def ledger(tmp_path: Path) -> Ledger:
    return Ledger(tmp_path)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
