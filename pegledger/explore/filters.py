"""Row filters. Each predicate is pushed down to the Parquet scan or applied directly after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from pegledger import chain
from pegledger.functions.addresses import (
    differ,
    enters_home_domain,
    is_native,
    leaves_home_domain,
)
from pegledger.functions.amounts import is_digits, unquote
from pegledger.functions.denoms import is_attribute
from pegledger.operators.checks import null_rows
from pegledger.plans.replays import REPORTING_TIME
from pegledger.reports.blocks import in_lookback
from pegledger.sources import Sources


def raw_table(
    spark: SparkSession, source_dir: str, name: str = "bridge_transfers"
) -> DataFrame:
    """Validate a raw table's files against its declared schema, then read it with that schema."""
    sources = Sources(spark, source_dir)
    sources.validate(name)
    return sources.read(name)


def home_domain_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cross-domain USDC transfers to or from the home chain."""
    is_home_transfer = enters_home_domain(chain.USDC_DENOM) | leaves_home_domain(
        chain.USDC_OUTBOUND_DENOM
    )
    return Sources(spark, source_dir).read("cctp_transactions").filter(is_home_transfer)


def usdc_mint_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amount attributes of USDC mints, matching both legacy and current event names."""
    events = Sources(spark, source_dir).read("message_events")
    return events.filter(is_attribute(chain.USDC_MINT_EVENTS, "amount"))


def transfers_between_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bridge transfers whose sender and receiver are non-null and different."""
    return (
        Sources(spark, source_dir)
        .read("bridge_transfers")
        .filter(differ("sender", "receiver"))
    )


def swaps_with_sender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return swaps with a non-null sender."""
    return Sources(spark, source_dir).read("swaps").filter(isnotnull("sender"))


def transactions_without_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions with a null `tx_code`, which all reports treat as unsuccessful."""
    return null_rows(Sources(spark, source_dir).transactions(), "tx_code")


def transfers_with_native_party(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bridge transfers whose sender or receiver is a home-chain address."""
    transfers = Sources(spark, source_dir).read("bridge_transfers")
    return transfers.filter(is_native("sender") | is_native("receiver"))


def legacy_cctp_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cross-domain transfers from USDC's launch (inclusive) to the cutover (exclusive)."""
    sources = Sources(spark, source_dir)
    return sources.read(
        "cctp_transactions", since=chain.USDC_LAUNCH, until=chain.CCTP_CUT_OVER
    )


def evm_transactions_in_lookback(
    spark: SparkSession,
    source_dir: str,
    run_time: datetime = REPORTING_TIME,
    days: int = 1,
) -> DataFrame:
    """Return the EVM transactions within the run's lookback window."""
    return (
        Sources(spark, source_dir)
        .read("evm_transactions")
        .filter(in_lookback(run_time, days))
    )


def readable_cctp_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return amount attributes of inbound cross-domain events that are all digits once unquoted."""
    events = Sources(spark, source_dir).read("message_events")
    amounts = events.filter(is_attribute([chain.CCTP_INBOUND_EVENT], "amount"))
    return amounts.filter(is_digits(unquote("attribute_value")))
