"""Test model execution, selection, publishing and quality checks. Malformed amounts are synthetic."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pegledger import chain
from pegledger.clock import clock_set_to
from pegledger.functions.dates import utc
from pegledger.plans import builds, replays, replays_sql
from pegledger.plans.checks import ChecksFailedError, require_checks_passed, run_checks
from pegledger.plans.drift import audit_drift
from pegledger.plans.models import MODELS, get_declared_checks, select_models
from pegledger.plans.replays import REPORTING_TIME
from pegledger.plans.run import RefreshOptions
from pegledger.plans.runner import RunFailedError, compute_control_totals, run_models
from pegledger.sources import Sources
from pegledger.sources.reader import SchemaMismatchError
from pegledger.storage.compaction import file_counts
from tests.compare import assert_matches_sql, create_df, rows
from tests.faults import stop_at_publish
from tests.ledger import coin, write_rows

USDC_LEDGER = "usdc_circulating_supply_daily"
USDN_LEDGER = "usdn_circulating_supply"
VIEW = "block_tx_counts_view"
MERGED = "block_tx_counts_merge"


def build(warehouse, source_dir, *names, **overrides):
    sources = Sources(warehouse.spark, source_dir, overrides)
    return run_models(
        sources, warehouse, select_models(names, with_upstream=True), REPORTING_TIME
    )


def get_table_versions(warehouse) -> dict[str, int]:
    current_versions = {name: warehouse.table(name).current() for name in MODELS}
    return {
        name: version.number for name, version in current_versions.items() if version
    }


def test_model_selection():
    assert len(select_models()) == 17 and len(get_declared_checks(select_models())) == 9
    assert [model.name for model in select_models([USDN_LEDGER])] == [USDN_LEDGER]
    assert len(select_models([USDN_LEDGER], with_upstream=True)) == 4
    with pytest.raises(ValueError, match="Unknown model usdx_dau"):
        select_models(["usdx_dau"])


def test_model_failure_preserves_table_and_skips_only_downstream_models(
    ledger, warehouse
):
    ledger.block_event("2025-03-01", chain.USDN_MINT_EVENT, amount='"1000000"')
    build(warehouse, ledger.write(), USDN_LEDGER)
    ledger.tx("2025-03-02").event(chain.USDN_BURN_EVENT, amount='"n/a"')
    ledger.tx("2025-03-02").event(chain.USDC_MINT_EVENTS[0], amount=coin(2_000_000))

    with pytest.raises(
        RunFailedError, match="Malformed amount in usdn_daily_burns"
    ) as exc_info:
        build(warehouse, ledger.write(), USDC_LEDGER, USDN_LEDGER)
    unsuccessful_models = {
        name: o.status for name, o in exc_info.value.outcomes.items() if not o.ok
    }
    assert unsuccessful_models == {"usdn_daily_burns": "failed", USDN_LEDGER: "skipped"}
    assert rows(warehouse.read("usdn_daily_burns")) == []
    assert rows(warehouse.read(USDN_LEDGER), "total_circulating") == [(1,)]
    assert rows(warehouse.read(USDC_LEDGER), "total_circulating") == [(2,)]


def test_missing_source_column_fails_run_before_any_write(
    awkward_dir, warehouse, tmp_path
):
    invalid_source_dir = str(tmp_path / "damaged")
    Sources(warehouse.spark, awkward_dir).transactions().drop("tx_code").write.parquet(
        invalid_source_dir
    )
    with pytest.raises(SchemaMismatchError, match="tx_code is missing"):
        build(
            warehouse,
            awkward_dir,
            USDN_LEDGER,
            "usdc_daily_vol",
            chain_transactions=invalid_source_dir,
        )
    assert get_table_versions(warehouse) == {}


def test_view_and_snapshot_use_current_time_when_run_time_is_omitted(
    spark, ledger, warehouse
):
    start_time = datetime.now(UTC)
    session = spark.newSession()
    source_dir = (
        ledger.evm(1, "2025-06-30").evm(2, start_time + timedelta(days=1)).write()
    )
    view_df = builds.block_tx_counts_view(spark, source_dir, warehouse=warehouse)
    assert rows(view_df, "block_number") == [(2,)]
    with clock_set_to(session, REPORTING_TIME):
        historical_view_df = replace(warehouse, spark=session).read(VIEW)
        snapshots = [builds.usdc_circulating_supply(session, source_dir)]
    snapshots.append(builds.usdc_circulating_supply(session, source_dir))
    assert rows(historical_view_df, "block_number") == [(1,), (2,)]
    frozen_time, current_time = (utc(rows(snapshot)[0][0]) for snapshot in snapshots)
    assert frozen_time == REPORTING_TIME and start_time <= current_time <= datetime.now(
        UTC
    )


def test_drift_audit_joins_rows_by_key_and_stores_both_sides(spark, warehouse):
    name = "usdc_daily_mints"
    production = replace(warehouse, production=True)
    mints_by_target = {
        production: {1: 1.0, 2: None, 3: 1.0, 4: None, 5: 1.0},
        warehouse: {1: 1 + 1e-10, 2: None, 3: 1 + 1e-8, 4: 0.0, 6: 2.0},
    }
    for target, daily_mints in mints_by_target.items():
        data = [(datetime(2025, 3, day), minted) for day, minted in daily_mints.items()]
        target.table(name).replace(
            create_df(spark, data, "date timestamp, usdc_minted double")
        )
    drift_table = warehouse.table("drift")
    summary_df = audit_drift(
        production, warehouse, select_models([name, VIEW]), drift_table
    )
    assert rows(summary_df) == [(name, 1, 1, 2, 2, date(2025, 3, 3))]
    assert [
        row[1:] for row in rows(drift_table.read(), "date", "production", "development")
    ][1:] == [
        ('{"usdc_minted":null}', '{"usdc_minted":0.0}'),
        ('{"usdc_minted":1.0}', None),
        (None, '{"usdc_minted":2.0}'),
    ]
    assert get_table_versions(production) == get_table_versions(warehouse) == {name: 1}


def test_run_interrupted_during_writes_resumes_with_same_result(
    spark, awkward_dir, warehouse
):
    sources = Sources(spark, awkward_dir)
    models = select_models()
    first_run_time, second_run_time = replays.DAILY_RUN_TIMES
    run_models(sources.as_of(first_run_time), warehouse, models, first_run_time)
    with (
        stop_at_publish(warehouse.table("usdc_daily_burns")),
        stop_at_publish(warehouse.table(MERGED)),
        stop_at_publish(warehouse.table("block_tx_counts_append"), after=True),
        pytest.raises(RunFailedError),
    ):
        run_models(sources.as_of(second_run_time), warehouse, models, second_run_time)

    outcomes = run_models(
        sources.as_of(second_run_time), warehouse, models, second_run_time, resume=True
    )
    written_models = {
        name for name, outcome in outcomes.items() if outcome.status == "written"
    }
    assert written_models == {"usdc_daily_burns", USDC_LEDGER, MERGED}
    totals_df = compute_control_totals(warehouse, models)
    assert_matches_sql(totals_df, replays_sql.SCHEDULED_DAILY_RUN, awkward_dir)


def test_selective_refresh_reads_no_sources_and_updates_only_selected_model(
    spark, awkward_dir, warehouse
):
    build(warehouse, awkward_dir, USDN_LEDGER)
    versions_before = get_table_versions(warehouse)
    ledger_rows = rows(warehouse.read(USDN_LEDGER))
    missing_sources = Sources(spark, f"{awkward_dir}/missing")
    run_models(
        missing_sources,
        warehouse,
        select_models([USDN_LEDGER]),
        REPORTING_TIME,
        RefreshOptions(full=True),
    )
    assert get_table_versions(warehouse) == {**versions_before, USDN_LEDGER: 2}
    assert rows(warehouse.read(USDN_LEDGER)) == ledger_rows


def test_targets_are_isolated_and_only_production_is_compacted(
    spark, ledger, warehouse
):
    production = replace(warehouse, production=True)
    branch = replace(warehouse, suffix="pr7")
    first_source_dir = ledger.evm(1, "2025-06-30").write()
    second_source_dir = ledger.evm(2, "2025-06-30").write()
    name = "block_tx_counts_append"
    for target, expected_file_count in ((production, 1), (warehouse, 2)):
        build(target, first_source_dir, name)
        build(target, second_source_dir, name, VIEW)
        assert rows(file_counts(target.table(name))) == [
            ("2025-06-30", expected_file_count, 2)
        ]
    build(branch, first_source_dir, VIEW)
    assert not branch.table(name).exists()
    assert [
        spark.table(prefix + VIEW).count() for prefix in ("", "dev_", "dev_pr7_")
    ] == [2, 2, 1]
    with pytest.raises(ValueError, match="suffix"):
        replace(warehouse, suffix="../prod")


def test_view_is_not_materialized_and_reads_new_files(
    spark, ledger, warehouse, tmp_path
):
    landing_dir = tmp_path / "arriving"
    block_rows = ledger.evm(1, "2025-06-30").rows["evm_transactions"]
    write_rows("evm_transactions", block_rows, landing_dir / "first.parquet")
    build(warehouse, ledger.write(), VIEW, evm_transactions=str(landing_dir))
    write_rows("evm_transactions", block_rows, landing_dir / "second.parquet")
    new_session_warehouse = replace(warehouse, spark=spark.newSession())
    for view_df in (spark.table(f"dev_{VIEW}"), new_session_warehouse.read(VIEW)):
        assert rows(view_df, "total_tx_per_block") == [(2,)]
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_models_can_be_published_in_the_catalog(spark, awkward_dir, warehouse):
    catalog_warehouse = replace(warehouse, database="coins")
    build(catalog_warehouse, awkward_dir, "usdn_daily_mints", VIEW, MERGED)
    for name in ("usdn_daily_mints", VIEW, MERGED):
        assert (
            rows(spark.table(f"coins_dev.{name}"))
            == rows(catalog_warehouse.read(name))
            != []
        )


def test_all_checks_run_and_report_violations(awkward_dir, warehouse):
    build(warehouse, awkward_dir, USDN_LEDGER)
    table = warehouse.table(USDN_LEDGER)
    first_day_df = table.read().orderBy("date").limit(1)
    null_date_df = first_day_df.withColumn("date", lit(None).cast("timestamp"))
    table.replace(
        first_day_df.union(first_day_df).union(null_date_df).union(null_date_df)
    )
    versions_before = get_table_versions(warehouse)

    outcomes = run_checks(warehouse, get_declared_checks(select_models()))
    outcomes_by_check = {(o.model, o.check.kind): o for o in outcomes}
    assert outcomes_by_check[USDN_LEDGER, "not_null"].violations == 2
    assert rows(outcomes_by_check[USDN_LEDGER, "unique"].violating_rows, "n_rows") == [
        (2,)
    ]
    assert isinstance(
        outcomes_by_check[MERGED, "unique_combination"].error, FileNotFoundError
    )
    assert sum(outcome.passed for outcome in outcomes) == 3
    assert get_table_versions(warehouse) == versions_before
    with pytest.raises(
        ChecksFailedError, match=r"unique\(date\): 1 violations in 4 rows"
    ):
        require_checks_passed(outcomes)
