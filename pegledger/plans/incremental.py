"""Refresh stored reports incrementally, without rebuilding their history.

Each refresh derives its state from the stored table alone and publishes that table once, so it is
safe to rerun after an interruption at any point.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from pegledger.functions.amounts import drop_token_columns, with_token_columns
from pegledger.functions.dates import trunc_to_month, utc
from pegledger.operators.joins import bloom_prefilter, union_all
from pegledger.operators.outcomes import TX_ID_KEY, TX_HEIGHT_KEY, join_success_counts
from pegledger.operators.series import get_distinct_dates
from pegledger.plans.intake import (
    IncrementalBatch,
    get_watermark,
    plan_incremental_batch,
)
from pegledger.reports.supply import CIRCULATING, build_supply_ledger
from pegledger.reports.users import (
    USER_DAY,
    activity,
    get_first_seen_dates,
    user_days,
    with_cumulative_users,
)
from pegledger.reports.volume import (
    build_date_spine,
    build_volume_report,
    compute_volumes_for_days,
    with_cumulative_volume,
)
from pegledger.sources import Sources
from pegledger.storage.journal import Journal
from pegledger.storage.scratch import materialize, temporary_steps
from pegledger.storage.table import Properties, Table
from pegledger.storage.writers import delete_insert
from pegledger.tokens import Token
from pegledger.tokens.rules import (
    Rule,
    group_rules,
    get_matching_tx_keys,
    read_matching_rows,
)


def refresh_ledger(
    table: Table,
    changes: DataFrame,
    token: Token,
    lookback_days: int = 0,
    properties: Properties | None = None,
) -> None:
    """Extend a supply ledger past its latest date, continuing from the stored balance.

    The last `lookback_days` calendar days are also recomputed, which completes any day first stored
    with partial data. Earlier days never change. An empty ledger is built in full.
    """
    closed_through, opening_balance = _get_last_closed_balance(table, lookback_days)
    if closed_through:
        changes = changes.filter(col("date") > utc(closed_through))
    updates = with_token_columns(build_supply_ledger(changes, token, opening_balance))
    delete_insert(table, updates, ["date"], properties=properties)


def _get_last_closed_balance(
    ledger: Table, lookback_days: int
) -> tuple[date | None, Column | None]:
    if not ledger.exists():
        return None, None
    cutoff = date_sub(F.max("date").over(Window.partitionBy()), lookback_days)
    balance = max_by(CIRCULATING, when(col("date") <= col("cut_off"), col("date")))
    ledger_df = ledger.read().withColumn("cut_off", cutoff)
    cutoff_date, amount = ledger_df.agg(F.max("cut_off"), balance).first()
    return cutoff_date, amount and struct(
        *(lit(v).alias(field) for field, v in amount.asDict().items())
    )


def restate_volume(
    table: Table, sources: Sources, token: Token, properties: Properties | None = None
) -> list[date] | None:
    """Recompute the volume report for dates affected by new rows, and return those dates.

    Later dates keep their daily volumes, but their cumulative volume is corrected. A table without
    a usable watermark is built in full, and None is returned.
    """
    batch = plan_incremental_batch(
        table, sources, get_source_tables(token.volume_rules, "block_events")
    )
    properties = {**(properties or {}), **batch.properties}
    if batch.after is None:
        table.replace(
            with_token_columns(build_volume_report(batch.sources, token)), properties
        )
        return None
    stored = drop_token_columns(table.read())
    restate_dates = _find_dates_to_restate(stored, batch, token)
    unaffected = stored.filter(~col("date").isin(restate_dates))
    report = with_cumulative_volume(
        union_all(
            [unaffected, compute_volumes_for_days(batch.sources, token, restate_dates)]
        )
    )
    table.replace(with_token_columns(report), properties)
    return restate_dates


def _find_dates_to_restate(
    stored: DataFrame, batch: IncrementalBatch, token: Token
) -> list[date]:
    """Return stored dates with new or newly successful rows, plus dates new to the date spine."""
    new_sources = batch.new
    rules_by_source = group_rules(token.volume_rules, "source")
    affected_dates = [
        get_distinct_dates(read_matching_rows(new_sources, rules))
        for rules in rules_by_source
    ]
    if success_rules := [rule for rule in token.volume_rules if rule.success]:
        # A late-arriving transaction can settle a row of any age. Scan old IDs without shuffling.
        candidate_keys = bloom_prefilter(
            get_matching_tx_keys(batch.old, success_rules),
            new_sources.transactions(),
            TX_ID_KEY,
        )
        affected_dates.append(
            join_success_counts(
                candidate_keys, new_sources.transactions(), TX_ID_KEY
            ).select("date")
        )
    dates_by_flag = {
        "touched": union_all(affected_dates),
        "listed": stored,
        "blocks": build_date_spine(new_sources, token),
    }
    restate_dates = (
        union_all(
            df.select("date", lit(True).alias(flag))
            for flag, df in dates_by_flag.items()
        )
        .groupBy("date")
        .agg(*((count(flag) > 0).alias(flag) for flag in dates_by_flag))
        .filter("IF(listed, touched, blocks)")
    )
    return sorted(row.date for row in restate_dates.collect())


def refresh_users(
    report: Table, sources: Sources, token: Token, properties: Properties | None = None
) -> None:
    """Merge activity from newly ingested rows into a stored user report."""
    batch = plan_incremental_batch(
        report, sources, get_source_tables(token.activity_rules)
    )
    if batch.after is None and get_watermark(report):
        # The watermark is ahead of these sources. Clear the properties to force a full rebuild.
        report.replace(report.read())
    activity_df = (
        _get_new_activity(batch, token)
        if batch.after
        else activity(batch.sources, token)
    )
    add_activity(report, activity_df, {**(properties or {}), **batch.properties})


def _get_new_activity(batch: IncrementalBatch, token: Token) -> DataFrame:
    """Return activity from new rows and from old rows whose transaction arrived in this batch."""
    old_sources = batch.old
    new_sources = batch.new
    sources = batch.sources
    success_rules = [rule for rule in token.activity_rules if rule.success]
    if not success_rules:
        return activity(new_sources, token)
    if all(rule.success == TX_HEIGHT_KEY for rule in success_rules):
        # The join key includes block height, so rows below the minimum new height cannot match.
        heights = union_all(
            new_sources.read(n).select("block_height")
            for n in get_source_tables(success_rules)
        )
        min_height = heights.agg(F.min("block_height")).first()[0]
        old_sources = old_sources.from_height(min_height)
        sources = sources.from_height(min_height)
    candidate_txs = bloom_prefilter(
        sources.transactions(),
        get_matching_tx_keys(new_sources, success_rules),
        TX_ID_KEY,
    )
    return union_all(
        [
            activity(new_sources, token, transactions=candidate_txs),
            activity(
                old_sources,
                token,
                success_rules,
                transactions=new_sources.transactions(),
            ),
        ]
    )


@temporary_steps()
def add_activity(
    report: Table, active: DataFrame, properties: Properties | None = None
) -> None:
    """Merge activity from any date into a user report, tracking state in two journals.

    One stores each address's active dates and is scanned only around the batch's dates. The other
    gets a row only when an address is new or its first-seen date moves earlier, and is sorted by
    address.
    """
    activity_journal = Journal(report, "user_days", USER_DAY, "month", "activity_date")
    first_seen_journal = Journal(
        report, "first_days", ["first_seen_date"], "month", "user_address"
    )
    new_user_days = activity_journal.record(
        user_days(active).withColumn("month", trunc_to_month("activity_date"))
    )
    first_seen_updates = get_first_seen_dates(new_user_days).withColumn(
        "formerly", lit(None).cast("date")
    )
    count_dfs = [
        new_user_days.selectExpr("activity_date AS date", "1 AS daily_active_users")
    ]
    if activity_journal.step > 1:
        first_seen_updates = materialize(
            _find_first_seen_updates(
                get_first_seen_dates(new_user_days), first_seen_journal.earlier()
            )
        )
        count_dfs.append(report.read())
    first_seen_journal.note(
        first_seen_updates.drop("formerly").withColumn(
            "month", trunc_to_month("first_seen_date")
        )
    )
    count_dfs += [
        first_seen_updates.selectExpr(
            "stack(2, first_seen_date, 1, formerly, -1) AS (date, new_users)"
        )
    ]
    aggregations = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("daily_active_users", "new_users")
    )
    daily_counts = (
        union_all(count_dfs)
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(*aggregations)
    )
    report.replace(
        with_cumulative_users(daily_counts),
        {**(properties or {}), **activity_journal.completed},
    )


def _find_first_seen_updates(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return addresses that are new or first seen earlier than their stored date (`formerly`)."""
    stored_by_address = bloom_prefilter(stored, candidates, ["user_address"]).groupBy(
        "user_address"
    )
    return candidates.join(
        stored_by_address.agg(F.min("first_seen_date").alias("formerly")),
        "user_address",
        "left",
    ).filter("formerly IS NULL OR first_seen_date < formerly")


def get_source_tables(rules: Sequence[Rule], *extra_tables: str) -> tuple[str, ...]:
    """Return the sorted names of the raw tables that the rules depend on, plus `extra_tables`."""
    tx_tables = ["chain_transactions"] if any(rule.success for rule in rules) else []
    return tuple(sorted({*tx_tables, *extra_tables, *(rule.source for rule in rules)}))
