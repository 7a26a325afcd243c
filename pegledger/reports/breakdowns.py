"""Per-rule breakdowns of the volume and user reports, used to explain daily totals.

A volume breakdown has `date` and `volume` columns and includes dates missing from the report. An
activity breakdown has `activity_date`, `user_address` and `occurrences`, which counts each row,
including duplicates, once per matching successful transaction row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from pegledger.functions.addresses import is_native
from pegledger.sources import Sources
from pegledger.tokens import USDC, USDN, Token
from pegledger.tokens.flows import checked_tokens, compute_daily_flows
from pegledger.tokens.rules import Rule, apply_rules


def compute_rule_volume(sources: Sources, token: Token, rule_name: str) -> DataFrame:
    """Compute daily volume for one of the token's volume rules."""
    flows = compute_daily_flows(sources, [_named(token.volume_rules, rule_name)])
    return flows.select("date", checked_tokens().alias("volume"))


def compute_rule_activity(
    sources: Sources,
    token: Token,
    rule_name: str,
    address_filter: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Count daily occurrences per address for one activity rule, with an optional `address_filter`."""
    matches = apply_rules(sources, [_named(token.activity_rules, rule_name)])
    return (
        (matches.filter(address_filter("value")) if address_filter else matches)
        .groupBy(col("date").alias("activity_date"), col("value").alias("user_address"))
        .agg(F.sum("successes").alias("occurrences"))
    )


def _named(rules: Sequence[Rule], rule_name: str) -> Rule:
    return {rule.name: rule for rule in rules}[rule_name]


def usdc_current_cctp_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDC volume to and from other domains since the cutover, from the transfer table."""
    return compute_rule_volume(Sources(spark, source_dir), USDC, "current")


def usdc_legacy_cctp_inflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDC inflow from other domains before the cutover, from the event log."""
    return compute_rule_volume(Sources(spark, source_dir), USDC, "legacy_in")


def usdc_legacy_cctp_outflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDC outflow to other domains before the cutover."""
    return compute_rule_volume(Sources(spark, source_dir), USDC, "legacy_out")


def usdc_ibc_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDC IBC volume with a native sender or receiver, excluding self-transfers."""
    return compute_rule_volume(Sources(spark, source_dir), USDC, "ibc")


def usdc_swap_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the volume of the USDC leg of swaps."""
    return compute_rule_volume(Sources(spark, source_dir), USDC, "swap")


def usdc_send_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDC volume sent between native addresses, excluding self-transfers."""
    return compute_rule_volume(Sources(spark, source_dir), USDC, "send")


def usdn_swap_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the input volume of swaps involving USDN, regardless of the input token."""
    return compute_rule_volume(Sources(spark, source_dir), USDN, "swap")


def usdn_mint_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inbound USDN portal volume."""
    return compute_rule_volume(Sources(spark, source_dir), USDN, "mint")


def usdn_burn_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outbound USDN portal volume."""
    return compute_rule_volume(Sources(spark, source_dir), USDN, "burn")


def usdn_vault_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDN vault volume, counting both locks and unlocks as positive."""
    return compute_rule_volume(Sources(spark, source_dir), USDN, "vault")


def usdn_send_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDN bank send volume, regardless of sender or receiver."""
    return compute_rule_volume(Sources(spark, source_dir), USDN, "send")


def usdn_bridge_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USDN volume across all bridges, regardless of sender or receiver."""
    return compute_rule_volume(Sources(spark, source_dir), USDN, "bridge")


def usdc_bridge_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return native senders of successful USDC bridge transfers."""
    return compute_rule_activity(
        Sources(spark, source_dir), USDC, "bridge_sender", is_native
    )


def usdc_bridge_receivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return native receivers of successful USDC bridge transfers."""
    return compute_rule_activity(
        Sources(spark, source_dir), USDC, "bridge_receiver", is_native
    )


def usdc_cctp_receivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return receivers of successful inbound USDC CCTP transfers."""
    return compute_rule_activity(Sources(spark, source_dir), USDC, "cctp_in", isnotnull)


def usdc_cctp_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return senders of successful outbound USDC CCTP transfers."""
    return compute_rule_activity(
        Sources(spark, source_dir), USDC, "cctp_out", isnotnull
    )


def usdc_issuers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return signers of successful mints and burns with legacy message types; null if unparseable."""
    return compute_rule_activity(Sources(spark, source_dir), USDC, "mint_burn")


def usdc_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return senders of successful sends whose first coin is USDC; null if unparseable."""
    return compute_rule_activity(Sources(spark, source_dir), USDC, "send")


def usdc_swappers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return native senders of successful swaps involving USDC."""
    return compute_rule_activity(Sources(spark, source_dir), USDC, "swap", is_native)


def usdn_bridge_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return senders of USDN bridge transfers, including failed transfers."""
    return compute_rule_activity(
        Sources(spark, source_dir), USDN, "bridge_sender", isnotnull
    )


def usdn_bridge_receivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return receivers of USDN bridge transfers, including failed transfers."""
    return compute_rule_activity(
        Sources(spark, source_dir), USDN, "bridge_receiver", isnotnull
    )


def usdn_swappers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return senders of swaps involving USDN, including failed swaps."""
    return compute_rule_activity(Sources(spark, source_dir), USDN, "swap", isnotnull)


def usdn_portal_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recipients of USDN portal transfers; null if unparseable."""
    return compute_rule_activity(Sources(spark, source_dir), USDN, "portal")


def usdn_signers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return signers of settled portal transfers, vault actions and claims; null if unparseable."""
    return compute_rule_activity(Sources(spark, source_dir), USDN, "signer")


def usdn_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return senders of settled sends, counted once per USDN coin; null if unparseable."""
    return compute_rule_activity(Sources(spark, source_dir), USDN, "send_from")


def usdn_receivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return receivers of settled sends, counted once per USDN coin; null if unparseable."""
    return compute_rule_activity(Sources(spark, source_dir), USDN, "send_to")
