"""Tests that every job handles empty source tables, as on the first day of a new chain."""

from pegledger.catalog import ANALYSES
from pegledger.plans import builds, replays_sql
from pegledger.session import run_in_parallel
from tests.compare import assert_matches_sql, rows


def test_all_models_build(spark, empty_dir):
    totals = builds.build_all_models(spark, empty_dir)
    assert_matches_sql(totals, replays_sql.ALL_MODELS_AT, empty_dir)


def test_only_not_null_check_returns_rows(spark, empty_dir):
    row_counts = run_in_parallel(
        spark, lambda job: len(rows(job(spark, empty_dir))), ANALYSES.values()
    )
    assert {name: count for name, count in zip(ANALYSES, row_counts) if count} == {
        "source_not_null_check": 60
    }
