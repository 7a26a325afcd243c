"""Queries that extract strings, timestamps, amounts and JSON fields from raw rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, size

from pegledger import chain
from pegledger.analytics.transfers import parse_messages, explode_sent_coins
from pegledger.clock import now
from pegledger.functions.amounts import (
    in_tokens,
    parse_number,
    try_parse_number,
    or_zero,
    to_tokens,
    unquote,
)
from pegledger.functions.dates import to_utc_date, trunc_to_day, utc
from pegledger.functions.denoms import (
    home_denom,
    is_attribute,
    swap_leg_amount,
    swap_involves_denom,
)
from pegledger.functions.json import BODY, json_array, json_has, json_scalar, with_body
from pegledger.plans.replays import REPORTING_TIME
from pegledger.reports.blocks import in_lookback
from pegledger.reports.supply import CIRCULATING, build_full_ledger
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY
from pegledger.tokens import USDN


def cctp_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date, route, home-chain denom and token amount of each cross-domain transfer."""
    transfers = Sources(spark, source_dir).read("cctp_transactions")
    return transfers.select(
        *MESSAGE_KEY,
        to_utc_date().alias("date"),
        concat("src_domain", lit(">"), "dst_domain").alias("route"),
        home_denom("token_denom").alias("denom"),
        to_tokens("token_amount").alias("tokens"),
    )


def portal_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the recipient of each USDN mint, with double quotes removed."""
    events = Sources(spark, source_dir).read("block_events")
    return events.filter(is_attribute([chain.USDN_MINT_EVENT], "recipient")).select(
        "block_height", "event_index", unquote("attribute_value").alias("recipient")
    )


def transaction_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event date and ingestion date of each transaction, in UTC."""
    transactions = Sources(spark, source_dir).transactions()
    return transactions.select(
        "tx_id",
        to_utc_date().alias("date"),
        to_utc_date("ingested_at").alias("ingested_on"),
    )


def swap_midnights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate each swap's timestamp to midnight to match the supply ledger's join key."""
    swaps = Sources(spark, source_dir).read("swaps")
    return swaps.select(*MESSAGE_KEY, trunc_to_day().alias("date"))


def lookback_coverage(
    spark: SparkSession, source_dir: str, run_time: datetime | None = REPORTING_TIME
) -> DataFrame:
    """Flag whether each EVM date is in the daily and full refresh lookback windows at `run_time`.

    If `run_time` is None, use the session clock's current time.
    """
    run_time = run_time or now(spark)
    dates = (
        Sources(spark, source_dir)
        .read("evm_transactions")
        .select("block_date")
        .distinct()
    )
    return dates.withColumns(
        {
            "run_time": lit(utc(run_time)),
            "in_daily_run": in_lookback(run_time, 1),
            "in_full_refresh": in_lookback(run_time, 7),
        }
    )


def usdn_mint_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each USDN mint's token amount since launch. A non-numeric amount fails the job."""
    events = Sources(spark, source_dir).read("block_events", since=chain.USDN_LAUNCH)
    token_amount = to_tokens(parse_number(unquote("attribute_value")))
    return events.filter(is_attribute([chain.USDN_MINT_EVENT], "amount")).select(
        "block_height", "event_index", token_amount.alias("tokens")
    )


def cctp_event_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the token amount of each inbound cross-domain event, or null if non-numeric."""
    events = Sources(spark, source_dir).read("message_events")
    token_amount = to_tokens(try_parse_number(unquote("attribute_value")))
    return events.filter(is_attribute([chain.CCTP_INBOUND_EVENT], "amount")).select(
        "tx_id", "attribute_value", token_amount.alias("tokens")
    )


def usdn_net_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily USDN net flows (mints plus yield minus burns) in tokens."""
    return in_tokens(
        build_full_ledger(Sources(spark, source_dir), USDN).drop(CIRCULATING)
    )


def swap_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each swap's output amount, replacing nulls from failed swaps with 0."""
    swaps = Sources(spark, source_dir).read("swaps")
    amount_out = or_zero("token_amount_out").alias("amount_out")
    return swaps.select(*MESSAGE_KEY, "token_denom_out", amount_out)


def usdc_swap_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the USDC leg in micro-units for each swap with USDC as its input or output."""
    swaps = (
        Sources(spark, source_dir)
        .read("swaps")
        .filter(swap_involves_denom(chain.USDC_DENOM))
    )
    return swaps.select(
        *MESSAGE_KEY, swap_leg_amount(chain.USDC_DENOM).alias("usdc_amount")
    )


def message_signers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each message's `signer` and `amount` as strings; null if missing or non-scalar."""
    messages = with_body(Sources(spark, source_dir).read("tx_messages"), "message")
    fields = (
        json_scalar(BODY, f"$.{name}").alias(name) for name in ("signer", "amount")
    )
    return messages.select(*MESSAGE_KEY, "message_type", *fields)


def first_coin_denoms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each send's first coin denom, which determines whether it counts as USDC activity."""
    sends = parse_messages(Sources(spark, source_dir), chain.SEND_MESSAGE)
    return sends.select(
        *MESSAGE_KEY, json_scalar(BODY, "$.amount[0].denom").alias("denom")
    )


def coins_per_send(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the coins in each send and flag any `amount` that is present but not an array."""
    sends = parse_messages(Sources(spark, source_dir), chain.SEND_MESSAGE)
    coins = json_array(BODY, "$.amount")
    return sends.select(
        *MESSAGE_KEY,
        size(coins).alias("coins"),
        (json_has(BODY, "$.amount") & coins.isNull()).alias("misshapen"),
    )


def coins_as_delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode sends into one row per coin, including duplicates and failed transactions."""
    return explode_sent_coins(Sources(spark, source_dir))
