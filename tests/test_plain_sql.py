"""Every job expressible in SQL returns the same rows as its reference query.

Jobs run with the default settings on the sample tables. On the edge-case ledger they run across
many partitions to simulate execution on a cluster.
"""

from collections.abc import Callable
from concurrent.futures import Future
from importlib import import_module
from inspect import signature
from pkgutil import walk_packages

import pytest

import pegledger
from tests.compare import assert_matches_sql


def find_jobs_with_sql() -> dict[str, tuple[Callable, str]]:
    """Find (spark, source_dir) jobs whose uppercased name is a query in a sibling `_sql` module."""
    module_names = {
        module.name for module in walk_packages(pegledger.__path__, "pegledger.")
    }
    jobs = {}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        queries = vars(import_module(f"{name}_sql"))
        for job_name, job in vars(import_module(name)).items():
            is_candidate = (
                getattr(job, "__module__", None) == name and job_name.upper() in queries
            )
            if is_candidate and "source_dir" in signature(job).parameters:
                jobs[job_name] = (job, queries[job_name.upper()])
    return jobs


JOBS = find_jobs_with_sql()
INPUTS = {
    "sample": ("own_spark", "sample_dir"),
    "awkward": ("spread_spark", "awkward_dir"),
}


@pytest.fixture(scope="session")
def own_spark(spark):
    """Return an isolated session so its temp views cannot overwrite those of concurrent tests."""
    return spark.newSession()


@pytest.fixture(scope="session")
def comparisons(request, background) -> dict[tuple[str, str], Future]:
    """Submit all selected comparisons to run concurrently and return their futures."""

    def compare(name: str, session, source_dir: str) -> None:
        job, query = JOBS[name]
        assert_matches_sql(job(session, source_dir), query, source_dir)

    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    inputs = {
        key: list(map(request.getfixturevalue, names)) for key, names in INPUTS.items()
    }
    return {
        (name, key): background.submit(compare, name, *inputs[key])
        for name, key in selected
    }


def test_discovers_jobs_with_reference_sql():
    assert {"usdc_daily_vol", "vault_lot_matching", "address_rank", "raw_table"} <= set(
        JOBS
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", INPUTS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
