"""Rules that extract values from raw rows, and helpers that apply many rules in a single scan."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode_outer,
    split,
    struct,
    when,
)

from pegledger.functions.dates import to_utc_date, in_time_range
from pegledger.functions.json import BODY, json_array, with_body
from pegledger.operators.joins import bloom_prefilter, union_all
from pegledger.operators.outcomes import (
    TX_HEIGHT_KEY,
    join_success_counts,
    join_success_counts_by_height_rule,
    with_packed_ids,
    prune_to_height_range,
)
from pegledger.sources import Sources

COIN = "coin"


@dataclass(frozen=True, kw_only=True)
class Rule(ABC):
    """Extracts a value from each matching row of `source` in the date range [`since`, `until`).

    `success` lists the join keys used to match a row to a successful transaction. If it is
    empty, the transaction outcome is not checked.
    """

    name: str
    source: str
    since: date | None = None
    until: date | None = None
    success: tuple[str, ...] = ()

    @property
    def json_column(self) -> str | None:
        """The JSON column to parse into `body` for `keeps` and `value`, if any."""
        return "message" if self.source == "tx_messages" else None

    @property
    def per_coin(self) -> bool:
        """Whether the rule runs once per `coin` in a message, or once with null if it has none."""
        return False

    @abstractmethod
    def takes(self) -> Column:
        """Return the rule's row filter. It uses only raw columns to allow predicate pushdown."""

    def keeps(self) -> Column | None:
        """Return an optional additional filter, which may reference the parsed JSON."""
        return None

    @abstractmethod
    def value(self) -> Column:
        """Return the address or amount to extract."""


def apply_rules(
    sources: Sources,
    rules: Sequence[Rule],
    days: Collection[date] | None = None,
    transactions: DataFrame | None = None,
) -> DataFrame:
    """Return the `rule`, `source`, `date` and `value` of each match, weighted by `successes`.

    Rules with a success check share one scan per table and one join to the transactions. Unless
    `days` or `transactions` narrow that join, both sides grow over time, so neither is broadcast.
    """
    result_dfs = []
    for group in split_by_success_check(rules):
        candidates = extract_candidates(sources, group, days)
        if group[0].success and transactions is None:
            transactions = outcomes_for(sources, group, days)
            if days is None:
                candidates = candidates.hint("merge")
        result_dfs.append(filter_successful(candidates, group, transactions))
    return union_all(result_dfs)


def filter_successful(
    df: DataFrame, rules: Sequence[Rule], transactions: DataFrame | None
) -> DataFrame:
    """Keep rows that pass their success check. Either all or none of `rules` must have one."""
    join_keys = rules[0].success
    if not join_keys:
        return df.withColumn("successes", lit(1))
    df = with_packed_ids(df)
    transactions = with_packed_ids(transactions)
    if all(rule.success == join_keys for rule in rules):
        return join_success_counts(df, transactions, join_keys).drop(*TX_HEIGHT_KEY)
    same_height = col("rule").isin(
        [rule.name for rule in rules if rule.success == TX_HEIGHT_KEY]
    )
    return join_success_counts_by_height_rule(df, transactions, same_height).drop(
        *TX_HEIGHT_KEY
    )


def split_by_success_check(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Split rules into those without and those with a success check, omitting empty groups."""
    groups = (
        [rule for rule in rules if bool(rule.success) == has_check]
        for has_check in (False, True)
    )
    return [group for group in groups if group]


def outcomes_for(
    sources: Sources, rules: Sequence[Rule], days: Collection[date] | None = None
) -> DataFrame:
    """Return the transactions needed for the rules' success checks, pruning others where cheap."""
    transactions = sources.transactions()
    if all(rule.success == TX_HEIGHT_KEY for rule in rules):
        transactions = prune_to_height_range(
            transactions, get_matching_tx_keys(sources, rules, days)
        )
    if days is not None:
        transactions = bloom_prefilter(
            transactions, get_matching_tx_keys(sources, rules, days), ["tx_id"]
        )
    return transactions


def get_matching_tx_keys(
    sources: Sources, rules: Sequence[Rule], days: Collection[date] | None = None
) -> DataFrame:
    """Return the transaction key and `date` of each matching row, without reading payloads."""
    return union_all(
        read_matching_rows(sources, group, days).select(
            *TX_HEIGHT_KEY, to_utc_date().alias("date")
        )
        for group in group_rules(rules, "source")
    )


def tag_rules[AnyRule: Rule](symbol: str, rules: Iterable[AnyRule]) -> list[AnyRule]:
    """Prefix rule names with the token symbol so that multiple tokens can share a scan."""
    return [replace(rule, name=f"{symbol}:{rule.name}") for rule in rules]


def with_token(df: DataFrame) -> DataFrame:
    """Split rule names prefixed by `tag_rules` into `token` and `rule` columns."""
    name_parts = split("rule", ":", 2)
    return df.withColumns({"token": name_parts[0], "rule": name_parts[1]})


def extract_candidates(
    sources: Sources, rules: Sequence[Rule], days: Collection[date] | None = None
) -> DataFrame:
    """Extract rule values before any success check, along with the join keys the check needs."""
    source_groups = group_rules(rules, "source")
    return union_all(
        _extract_values(read_matching_rows(sources, group, days), group)
        for group in source_groups
    )


def group_rules(rules: Sequence[Rule], field: str) -> list[list[Rule]]:
    """Group rules by the given field."""
    key = operator.attrgetter(field)
    return [list(group) for _, group in groupby(sorted(rules, key=key), key)]


def read_matching_rows(
    sources: Sources, rules: Sequence[Rule], days: Collection[date] | None = None
) -> DataFrame:
    """Read the rows matching any of `rules`, which must share a source table."""
    starts = [rule.since for rule in rules]
    ends = [rule.until for rule in rules]
    since = min(starts) if all(starts) else None
    until = max(ends) if all(ends) else None
    df = sources.read(rules[0].source, since, until, days)
    return df.filter(reduce(operator.or_, map(_rule_predicate, rules)))


def _rule_predicate(rule: Rule) -> Column:
    return rule.takes() & in_time_range(rule.since, rule.until)


def _extract_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if json_column := next(
        (rule.json_column for rule in rules if rule.json_column), None
    ):
        df = with_body(df, json_column)
    if explode_coins := any(rule.per_coin for rule in rules):
        coins = posexplode_outer(json_array(BODY, "$.amount"))
        df = df.select("*", coins.alias("coin_index", COIN))

    def match_rule(rule: Rule) -> Column:
        conditions = [
            _rule_predicate(rule) if len(rules) > 1 else lit(True),
            rule.keeps(),
        ]
        if explode_coins and not rule.per_coin:
            conditions.append(expr("nvl(coin_index, 0) = 0"))
        is_match = reduce(
            operator.and_, (cond for cond in conditions if cond is not None)
        )
        return when(
            is_match, struct(lit(rule.name).alias("rule"), rule.value().alias("value"))
        )

    return (
        df.withColumn("hit", explode(array(*map(match_rule, rules))))
        .filter("hit IS NOT NULL")
        .select(
            *dict.fromkeys(column for rule in rules for column in rule.success),
            lit(rules[0].source).alias("source"),
            to_utc_date().alias("date"),
            "hit.*",
        )
    )
