"""Amount extraction rules and their daily aggregation.

Strict rules only flag malformed amounts. The error is deferred to `checked_total`, so rows from
failed transactions or from days excluded from the report do not fail the job.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    format_string,
    isnull,
    lit,
    nvl2,
    raise_error,
    struct,
    when,
)

from pegledger import chain
from pegledger.functions.addresses import (
    differ,
    enters_home_domain,
    is_native,
    leaves_home_domain,
)
from pegledger.functions.amounts import (
    WHOLE_UNITS,
    parse_exact_amount,
    units_to_exact_amount,
    apply_to_parts,
    is_digits,
    to_micro_units,
    to_tokens,
    unquote,
)
from pegledger.functions.denoms import (
    is_attribute,
    swap_leg_amount,
    swap_involves_denom,
)
from pegledger.functions.json import BODY, json_array, json_has, json_scalar, json_text
from pegledger.sources import Sources
from pegledger.tokens.rules import COIN, Rule, apply_rules


class AmountFormat(Enum):
    """How an event's amount is encoded, and how invalid values are handled."""

    JSON = (
        auto()
    )  # The `amount` field of a JSON object. Invalid values are ignored in sums.
    NUMBER = (
        auto()
    )  # An optionally quoted number. Invalid values are flagged as malformed.
    DIGITS = (
        auto()
    )  # Optionally quoted digits. Rows with invalid values are filtered out.


class AmountRule(Rule):
    """A rule that extracts amounts in micro-units, as either string `text` or numeric `units`."""

    @property
    def strict(self) -> bool:
        """Whether non-numeric text is flagged as malformed rather than ignored."""
        return True

    def text(self) -> Column:
        """Return the amount if the source stores it as text, otherwise null."""
        return lit(None).cast("string")

    def units(self) -> Column:
        """Return the amount if the source stores it as a number, otherwise null."""
        return lit(None).cast(WHOLE_UNITS)

    def value(self) -> Column:
        return struct(self.text().alias("text"), self.units().alias("units"))


@dataclass(frozen=True, kw_only=True)
class EventAmounts(AmountRule):
    """Extracts the amount from one attribute of the given event types."""

    event_types: tuple[str, ...]
    key: str = "amount"
    form: AmountFormat = AmountFormat.NUMBER

    @property
    def json_column(self) -> str | None:
        return "attribute_value" if self.form is AmountFormat.JSON else None

    @property
    def strict(self) -> bool:
        return self.form is not AmountFormat.JSON

    def takes(self) -> Column:
        return is_attribute(self.event_types, self.key)

    def keeps(self) -> Column | None:
        return is_digits(self.text()) if self.form is AmountFormat.DIGITS else None

    def text(self) -> Column:
        if self.form is AmountFormat.JSON:
            return json_scalar(BODY, "$.amount")
        return unquote("attribute_value")


@dataclass(frozen=True, kw_only=True)
class CctpAmounts(AmountRule):
    """Extracts outbound cross-domain amounts, plus inbound ones if `inbound_denom` is set."""

    source: str = "cctp_transactions"
    outbound_denom: str
    inbound_denom: str | None = None

    def takes(self) -> Column:
        condition = leaves_home_domain(self.outbound_denom)
        if self.inbound_denom:
            condition |= enters_home_domain(self.inbound_denom)
        return condition & differ("src_domain", "dst_domain")

    def units(self) -> Column:
        return col("token_amount")


@dataclass(frozen=True, kw_only=True)
class BridgeAmounts(AmountRule):
    """Extracts bridged amounts. `native_end` requires distinct parties, at least one native."""

    source: str = "bridge_transfers"
    denom: str
    protocol: str | None = None
    native_end: bool = False

    def takes(self) -> Column:
        condition = col("token_denom") == self.denom
        if self.protocol:
            condition &= col("protocol") == self.protocol
        if self.native_end:
            condition &= differ("sender", "receiver") & (
                is_native("sender") | is_native("receiver")
            )
        return condition

    def units(self) -> Column:
        return col("token_amount")


@dataclass(frozen=True, kw_only=True)
class SwapAmounts(AmountRule):
    """Extracts amounts from swaps involving `denom`: its leg if `own_leg`, else the input leg."""

    source: str = "swaps"
    denom: str
    own_leg: bool = True

    def takes(self) -> Column:
        return swap_involves_denom(self.denom)

    def units(self) -> Column:
        return swap_leg_amount(self.denom) if self.own_leg else col("token_amount_in")


@dataclass(frozen=True, kw_only=True)
class MessageAmounts(AmountRule):
    """Extracts the scalar `amount` from messages of the given types."""

    source: str = "tx_messages"
    message_types: tuple[str, ...]

    def takes(self) -> Column:
        return col("message_type").isin(*self.message_types)

    def text(self) -> Column:
        return json_scalar(BODY, "$.amount")


@dataclass(frozen=True, kw_only=True)
class SendAmounts(AmountRule):
    """Extracts the amount of each coin matching `denom` in a bank send.

    `between_natives` requires two distinct native addresses. A non-array `amount` is flagged as
    malformed if `strict_shape` is set, and ignored otherwise.
    """

    source: str = "tx_messages"
    denom: str
    between_natives: bool = False
    strict_shape: bool = False

    @property
    def per_coin(self) -> bool:
        return True

    def takes(self) -> Column:
        return col("message_type") == chain.SEND_MESSAGE

    def keeps(self) -> Column:
        condition = json_text(COIN, "$.denom") == self.denom
        if self.strict_shape:
            is_not_array = isnull(COIN) & json_array(BODY, "$.amount").isNull()
            condition |= is_not_array & json_has(BODY, "$.amount")
        if self.between_natives:
            sender, receiver = (
                json_text(BODY, f"$.{side}_address") for side in ("from", "to")
            )
            condition &= (
                is_native(sender) & is_native(receiver) & differ(sender, receiver)
            )
        return condition

    def text(self) -> Column:
        return when(isnull(COIN), "not an array").otherwise(
            json_scalar(COIN, "$.amount")
        )


def compute_daily_flows(
    sources: Sources, rules: Sequence[AmountRule], days: Collection[date] | None = None
) -> DataFrame:
    """Compute the exact `total` and `malformed` count per `date` and `rule` with matching rows.

    Rows are not deduplicated: each counts once per successful transaction row it matches. The
    total is null if the day has no valid amounts.
    """
    return sum_by_day(apply_rules(sources, rules, days), rules)


def sum_by_day(df: DataFrame, rules: Sequence[AmountRule]) -> DataFrame:
    """Aggregate already extracted rule values by date and rule, as in `compute_daily_flows`."""
    is_strict = col("rule").isin([rule.name for rule in rules if rule.strict])
    parse_failed = expr("value.text IS NOT NULL AND amount.whole IS NULL")
    amount = nvl2(
        "value.text",
        parse_exact_amount("value.text"),
        units_to_exact_amount("value.units"),
    )
    return (
        df.withColumn("amount", amount)
        .groupBy("date", "rule")
        .agg(
            apply_to_parts(lambda part: F.sum(part * col("successes")), "amount").alias(
                "total"
            ),
            count_if(parse_failed & is_strict).alias("malformed"),
        )
    )


def checked_total() -> Column:
    """Return a daily flow's `total`. Evaluating it fails the job if any amount was malformed."""
    message = format_string(
        "Malformed amount in %s on %s", "rule", col("date").cast("string")
    )
    return when(col("malformed") > 0, raise_error(message)).otherwise(col("total"))


def checked_tokens() -> Column:
    """Return `checked_total` converted from micro-units to tokens."""
    return to_tokens(to_micro_units(checked_total()))
