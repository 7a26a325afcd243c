"""DuckDB reference queries for the final state of each replayed schedule."""

from pegledger.plain_sql import as_of
from pegledger.plans.builds_sql import (
    FIRST_BUILD,
    FIRST_BUILD_CHECKS,
    FIRST_BUILD_TOTALS,
    LAST_DAY_BLOCK_COUNTS,
    USDC_CHANGES,
    USDC_DAILY_VOL,
    USDC_SNAPSHOT,
    USDN_CHANGES,
    USDN_CIRCULATING_SUPPLY,
    USDN_DAU,
    block_counts,
    control_totals_sql,
    ledger,
)

_LEDGER_RUN_TIMES = ("2025-03-05 08:00:00", "2025-05-14 08:00:00", None)
_DAILY_RUN_TIMES = ("2025-06-29 08:00:00", "2025-06-30 08:00:00")
_BLOCK_RUN_TIMES = ("2025-06-29 08:00:00", "2025-06-30 00:00:00", "2025-06-30 08:00:00")
_USDC = ("minted", "burned")
_USDN = ("minted", "burned", "yield")

USDC_SUPPLY_AT = USDC_SNAPSHOT
BLOCK_VIEW_AT = LAST_DAY_BLOCK_COUNTS
ALL_MODELS_AT = FIRST_BUILD_TOTALS
DECLARED_CHECKS_AT = FIRST_BUILD_CHECKS

SLIDING_LOOKBACK_VIEW = " UNION ALL ".join(
    f"SELECT TIMESTAMP '{read_time}' AS read_at, * FROM ({block_counts(read_time, 1)})"
    for read_time in (
        "2025-06-28 08:00:00",
        "2025-06-30 00:00:00",
        "2025-06-30 08:00:00",
    )
)


def _incremental_changes_sql(
    changes_sql: str, run_times: tuple[str | None, ...], reopen_days: int = 0
) -> str:
    """Build a query for the supply changes a ledger contains after the incremental runs."""
    stored_sql = as_of(run_times[0], changes_sql)
    for run_time in run_times[1:]:
        cutoff_sql = f"(SELECT max(date) - INTERVAL {reopen_days} DAYS FROM stored)"
        stored_sql = f"""
            WITH stored AS MATERIALIZED ({stored_sql})
            FROM stored WHERE date <= {cutoff_sql}
            UNION ALL FROM ({as_of(run_time, changes_sql)}) WHERE coalesce(date > {cutoff_sql}, true)"""
    return stored_sql


USDC_SUPPLY_INCREMENTAL = ledger(
    _incremental_changes_sql(USDC_CHANGES, _LEDGER_RUN_TIMES), *_USDC
)
USDN_SUPPLY_INCREMENTAL = ledger(
    _incremental_changes_sql(USDN_CHANGES, _LEDGER_RUN_TIMES), *_USDN
)
USDC_SUPPLY_REOPEN_REFRESH = ledger(
    _incremental_changes_sql(USDC_CHANGES, _LEDGER_RUN_TIMES, 1), *_USDC
)
USDN_SUPPLY_REOPEN_REFRESH = ledger(
    _incremental_changes_sql(USDN_CHANGES, _LEDGER_RUN_TIMES, 1), *_USDN
)

SELECTED_MODEL_FULL_REFRESH = f"""
    SELECT refreshed.*, stale.total_circulating AS previous_total
    FROM ({USDN_CIRCULATING_SUPPLY}) AS refreshed
    LEFT JOIN ({USDN_SUPPLY_INCREMENTAL}) AS stale USING (date)"""

USDC_VOLUME_LATE_RESTATEMENT = f"""
    SELECT restated.*, stale.total_daily_volume AS previous_total
    FROM ({USDC_DAILY_VOL}) AS restated
    LEFT JOIN ({as_of("2025-06-25 08:00:00", USDC_DAILY_VOL)}) AS stale USING (date)"""

USDN_DAU_INCREMENTAL = USDN_DAU


def _incremental_block_counts_sql(
    run_times: tuple[str, ...], agg_func: str, lookback_days: int = 1
) -> str:
    """Build a query for each key's count from its first (`arg_min`) or last (`arg_max`) batch."""
    batches_sql = " UNION ALL ".join(
        f"SELECT *, {batch_index} AS batch"
        f" FROM ({as_of(run_time, block_counts(run_time, lookback_days if batch_index else 7))})"
        for batch_index, run_time in enumerate(run_times)
    )
    return f"""
        SELECT block_number, block_date, {agg_func}(total_tx_per_block, batch) AS total_tx_per_block
        FROM ({batches_sql}) GROUP BY ALL"""


BLOCK_TX_COUNTS_TABLE = as_of(
    _DAILY_RUN_TIMES[-1], block_counts(_DAILY_RUN_TIMES[-1], 1)
)
BLOCK_TX_COUNTS_MERGE = _incremental_block_counts_sql(_BLOCK_RUN_TIMES, "arg_max")
BLOCK_TX_COUNTS_DELETE_INSERT = _incremental_block_counts_sql(
    _BLOCK_RUN_TIMES, "arg_max"
)
BLOCK_TX_COUNTS_APPEND = _incremental_block_counts_sql(_BLOCK_RUN_TIMES, "arg_min")
BLOCK_TX_COUNTS_WIDE_LOOKBACK = _incremental_block_counts_sql(
    _DAILY_RUN_TIMES, "arg_max", lookback_days=2
)

_PRODUCTION_QUERIES = {
    name: as_of(_DAILY_RUN_TIMES[-1], query)
    for name, (_, _, query) in FIRST_BUILD.items()
} | {
    "usdc_circulating_supply_daily": ledger(
        _incremental_changes_sql(USDC_CHANGES, _DAILY_RUN_TIMES), *_USDC
    ),
    "usdn_circulating_supply": ledger(
        _incremental_changes_sql(USDN_CHANGES, _DAILY_RUN_TIMES), *_USDN
    ),
    "block_tx_counts_merge": _incremental_block_counts_sql(_DAILY_RUN_TIMES, "arg_max"),
    "block_tx_counts_delete_insert": _incremental_block_counts_sql(
        _DAILY_RUN_TIMES, "arg_max"
    ),
    "block_tx_counts_append": _incremental_block_counts_sql(
        _DAILY_RUN_TIMES, "arg_min"
    ),
}

SCHEDULED_DAILY_RUN = control_totals_sql(_PRODUCTION_QUERIES)


def _drift_sql(name: str) -> str:
    """Build one model's drift query. Assumes non-key columns are numeric and counts are small."""
    key_columns, date_column = (
        ("block_number, block_date", "block_date")
        if "block" in name
        else ("date", "date")
    )
    if name == "usdc_circulating_supply":
        key_columns, date_column = "updated_at", "NULL"
    measures_sql = (
        f"SELECT {key_columns}, list_value(*COLUMNS(* EXCLUDE ({key_columns})))"
    )
    return f"""
        SELECT '{name}' AS model, count(*) FILTER (fresh IS NULL) AS only_production,
            count(*) FILTER (kept IS NULL) AS only_development,
            count(*) FILTER (paired AND NOT alike) AS changed,
            count(*) FILTER (paired AND alike) AS unchanged,
            min({date_column}::DATE) FILTER (NOT (paired AND alike)) AS first_drift_date
        FROM (
            SELECT *, kept IS NOT NULL AND fresh IS NOT NULL AS paired, list_bool_and([
                coalesce(abs(p[1] - p[2]) <= 1e-9 * greatest(abs(p[1]), abs(p[2])),
                    p[1] IS NULL AND p[2] IS NULL)
                FOR p IN list_zip(kept, fresh)]) AS alike
            FROM ({measures_sql} AS kept FROM ({_PRODUCTION_QUERIES[name]}))
            FULL JOIN ({measures_sql} AS fresh FROM ({FIRST_BUILD[name][2]})) USING ({key_columns})
        )"""


MODEL_DRIFT_AUDIT = " UNION ALL ".join(
    _drift_sql(name)
    for name, (materialization, _, _) in FIRST_BUILD.items()
    if materialization != "view"
)
