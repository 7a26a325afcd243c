"""DuckDB reference queries for the warehouse models."""

from pegledger.plain_sql import (
    UTC_DATE,
    UNQUOTED_VALUE,
    USDC_BURN,
    USDC_MINT,
    USDN_BURN,
    USDN_MINT,
    USDN_YIELD,
    number,
    scalar,
    tokens,
)
from pegledger.reports import breakdowns_sql as rules

REPORTING_TIME = "2025-06-30 08:00:00"

COIN_AMOUNT = number(scalar("attribute_value", "$.amount"))


def _supply_changes_sql(measure: str, table: str, amount: str, condition: str) -> str:
    return f"""
        SELECT {UTC_DATE}::TIMESTAMP AS date, '{measure}' AS measure, {amount} AS amount
        FROM {table} WHERE {condition}"""


USDC_CHANGES = f"""
    {_supply_changes_sql("minted", "message_events", COIN_AMOUNT, USDC_MINT)}
    UNION ALL {_supply_changes_sql("burned", "message_events", COIN_AMOUNT, USDC_BURN)}"""
USDN_CHANGES = f"""
    FROM (
        {_supply_changes_sql("minted", "block_events", number(UNQUOTED_VALUE), USDN_MINT)}
        UNION ALL {_supply_changes_sql("burned", "message_events", number(UNQUOTED_VALUE), USDN_BURN)}
        UNION ALL {_supply_changes_sql("yield", "block_events", number(UNQUOTED_VALUE), USDN_YIELD)}
    ) WHERE date >= '2025-03-01'"""


def _staging_sql(changes_query: str, token: str, measure: str) -> str:
    return f"""
        SELECT date, {tokens("sum(amount)")} AS {token}_{measure}
        FROM ({changes_query}) WHERE measure = '{measure}' GROUP BY date"""


USDC_DAILY_MINTS = _staging_sql(USDC_CHANGES, "usdc", "minted")
USDC_DAILY_BURNS = _staging_sql(USDC_CHANGES, "usdc", "burned")
USDN_DAILY_MINTS = _staging_sql(USDN_CHANGES, "usdn", "minted")
USDN_DAILY_BURNS = _staging_sql(USDN_CHANGES, "usdn", "burned")
USDN_DAILY_YIELDS = _staging_sql(USDN_CHANGES, "usdn", "yield")


def ledger(changes_query: str, *measures: str) -> str:
    """Return a query that aggregates supply changes into a daily ledger."""
    measure_sums = ", ".join(
        tokens(f"coalesce(sum(amount) FILTER (measure = '{name}'), 0)")
        + f" AS daily_{name}"
        for name in measures
    )
    net_flow = "coalesce(sum(if(measure = 'burned', -amount, amount)), 0)"
    return f"""
        SELECT date, {measure_sums}, {tokens(net_flow)} AS daily_net_flow,
            {tokens(f"sum({net_flow}) OVER (ORDER BY date)")} AS total_circulating
        FROM ({changes_query}) GROUP BY date ORDER BY date"""


USDC_CIRCULATING_SUPPLY_DAILY = ledger(USDC_CHANGES, "minted", "burned")
USDN_CIRCULATING_SUPPLY = ledger(USDN_CHANGES, "minted", "burned", "yield")

USDC_SNAPSHOT = f"""
    WITH per_type AS (
        SELECT event_type, {USDC_MINT} AS is_mint, sum({COIN_AMOUNT}) AS total
        FROM message_events WHERE {USDC_MINT} OR {USDC_BURN} GROUP BY ALL
    ), complete AS (
        SELECT is_mint, sum(total) AS total FROM per_type GROUP BY ALL HAVING count(total) = 2
    ), sides AS (
        SELECT max(total) FILTER (is_mint) AS minted, max(total) FILTER (NOT is_mint) AS burned
        FROM complete
    )
    SELECT TIMESTAMP '{REPORTING_TIME}' AS updated_at, {tokens("minted")} AS total_minted,
        {tokens("burned")} AS total_burned, {tokens("minted - burned")} AS circulating_supply
    FROM sides"""

USDC_CHANNELS = {
    "cctp": [
        rules.USDC_CURRENT_CCTP_VOLUME,
        rules.USDC_LEGACY_CCTP_INFLOW,
        rules.USDC_LEGACY_CCTP_OUTFLOW,
    ],
    "ibc": [rules.USDC_IBC_VOLUME],
    "swap": [rules.USDC_SWAP_VOLUME],
    "send": [rules.USDC_SEND_VOLUME],
}
USDN_CHANNELS = {
    "swap": [rules.USDN_SWAP_VOLUME],
    "mint": [rules.USDN_MINT_VOLUME],
    "burn": [rules.USDN_BURN_VOLUME],
    "vault": [rules.USDN_VAULT_VOLUME],
    "send": [rules.USDN_SEND_VOLUME],
    "bridge": [rules.USDN_BRIDGE_VOLUME],
}


def channel_volume_sql(channels: dict[str, list[str]]) -> str:
    """Union every channel's rule queries into rows of `date`, `volume` and `channel`."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS channel FROM ({query})"
        for name, queries in channels.items()
        for query in queries
    )


def _volume_report_sql(channels: dict[str, list[str]], start_date: str) -> str:
    channel_sums = ", ".join(
        f"coalesce(sum(volume) FILTER (channel = '{name}'), 0) AS {name}_volume"
        for name in channels
    )
    return f"""
        SELECT *, sum(total_daily_volume) OVER (ORDER BY date) AS cumulative_volume
        FROM (
            SELECT date, {channel_sums}, coalesce(sum(volume), 0) AS total_daily_volume
            FROM (SELECT DISTINCT {UTC_DATE} AS date FROM block_events WHERE {UTC_DATE} >= '{start_date}')
            LEFT JOIN ({channel_volume_sql(channels)}) USING (date)
            GROUP BY date
        ) ORDER BY date DESC"""


USDC_DAILY_VOL = _volume_report_sql(USDC_CHANNELS, "2023-11-17")
USDN_DAILY_VOL = _volume_report_sql(USDN_CHANNELS, "2025-03-05")


def _user_report_sql(activity_query: str) -> str:
    return f"""
        WITH active AS (SELECT DISTINCT activity_date AS date, user_address FROM ({activity_query})),
        debuts AS (SELECT min(date) AS debut FROM active GROUP BY user_address)
        SELECT date, count(*) AS daily_active_users,
            (SELECT count(*) FROM debuts WHERE debut = date) AS new_users,
            (SELECT count(*) FROM debuts WHERE debut <= date) AS cumulative_users
        FROM active GROUP BY date ORDER BY date DESC"""


USDC_DAU = _user_report_sql(rules.USDC_ACTIVITY)
USDN_DAU = _user_report_sql(rules.USDN_ACTIVITY)


def block_counts(run_time: str, lookback_days: int) -> str:
    """Return a query that counts transactions per block within the lookback window."""
    return f"""
        SELECT block_number, block_date, count(*) AS total_tx_per_block FROM evm_transactions
        WHERE block_date >= TIMESTAMP '{run_time}' - INTERVAL {lookback_days} DAYS GROUP BY ALL"""


LAST_DAY_BLOCK_COUNTS = block_counts(REPORTING_TIME, 1)

# Each model's materialization, control column, and query for its rows after the initial build.
FIRST_BUILD = {
    "usdc_daily_mints": ("table", "usdc_minted", USDC_DAILY_MINTS),
    "usdc_daily_burns": ("table", "usdc_burned", USDC_DAILY_BURNS),
    "usdn_daily_mints": ("table", "usdn_minted", USDN_DAILY_MINTS),
    "usdn_daily_burns": ("table", "usdn_burned", USDN_DAILY_BURNS),
    "usdn_daily_yields": ("table", "usdn_yield", USDN_DAILY_YIELDS),
    "usdc_circulating_supply_daily": (
        "incremental",
        "total_circulating",
        USDC_CIRCULATING_SUPPLY_DAILY,
    ),
    "usdn_circulating_supply": (
        "incremental",
        "total_circulating",
        USDN_CIRCULATING_SUPPLY,
    ),
    "usdc_circulating_supply": ("table", "circulating_supply", USDC_SNAPSHOT),
    "usdc_daily_vol": ("table", "total_daily_volume", USDC_DAILY_VOL),
    "usdn_daily_vol": ("table", "total_daily_volume", USDN_DAILY_VOL),
    "usdc_dau": ("table", "daily_active_users", USDC_DAU),
    "usdn_dau": ("table", "daily_active_users", USDN_DAU),
    "block_tx_counts_view": ("view", "total_tx_per_block", LAST_DAY_BLOCK_COUNTS),
    "block_tx_counts_table": ("table", "total_tx_per_block", LAST_DAY_BLOCK_COUNTS),
    **dict.fromkeys(
        (
            "block_tx_counts_merge",
            "block_tx_counts_delete_insert",
            "block_tx_counts_append",
        ),
        ("incremental", "total_tx_per_block", block_counts(REPORTING_TIME, 7)),
    ),
}


def control_totals_sql(model_queries: dict[str, str]) -> str:
    """Return a query for each model's row count and control total, given a query for its rows."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS model, '{materialization}' AS materialization,
            count(*) AS row_count, sum({column})::DOUBLE AS control_total FROM ({model_queries[name]})"""
        for name, (materialization, column, _) in FIRST_BUILD.items()
    )


FIRST_BUILD_TOTALS = control_totals_sql(
    {name: query for name, (_, _, query) in FIRST_BUILD.items()}
)


def _check_sql(model: str, kind: str, columns: str) -> str:
    violations = (
        f"sum(n) FILTER ({columns} IS NULL)"
        if kind == "not_null"
        else "count_if(n > 1)"
    )
    return f"""
        SELECT '{model}' AS model, '{kind}' AS check_name,
            coalesce(sum(n), 0)::BIGINT AS rows_checked,
            coalesce({violations}, 0)::BIGINT AS violations, violations = 0 AS passed
        FROM (SELECT {columns}, count(*) AS n FROM ({FIRST_BUILD[model][2]}) GROUP BY ALL)"""


FIRST_BUILD_CHECKS = " UNION ALL ".join(
    [
        _check_sql("usdn_daily_mints", "not_null", "date"),
        _check_sql("usdn_daily_burns", "not_null", "date"),
        _check_sql("usdn_daily_yields", "not_null", "date"),
        _check_sql("usdn_circulating_supply", "not_null", "date"),
        _check_sql("usdn_circulating_supply", "unique", "date"),
        _check_sql("usdc_circulating_supply", "not_null", "updated_at"),
        _check_sql(
            "block_tx_counts_merge", "unique_combination", "block_number, block_date"
        ),
        _check_sql(
            "block_tx_counts_delete_insert",
            "unique_combination",
            "block_number, block_date",
        ),
        _check_sql(
            "block_tx_counts_append", "unique_combination", "block_number, block_date"
        ),
    ]
)
