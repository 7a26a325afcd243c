"""Quarantine rows that the reports would skip or fail on, recording a reason for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, isnull, lit, size, when

from pegledger import chain
from pegledger.analytics.transfers import parse_messages
from pegledger.functions.amounts import unquote, parse_whole_units
from pegledger.functions.denoms import is_attribute
from pegledger.functions.json import (
    BODY,
    json_array,
    json_has,
    json_is_object,
    json_string,
    json_whole_units,
    with_body,
)
from pegledger.operators.joins import union_all
from pegledger.operators.outcomes import flag_settled
from pegledger.sources import Sources
from pegledger.sources.schemas import ATTRIBUTE_KEY, MESSAGE_KEY
from pegledger.storage.scratch import new_scratch_location
from pegledger.storage.table import Table


def find_invalid_event_amounts(sources: Sources) -> DataFrame:
    """Return distinct supply and volume events whose amount is not a valid whole number."""
    coin_events = (*chain.USDC_MINT_EVENTS, *chain.USDC_BURN_EVENTS)
    filters_by_table = {
        "message_events": is_attribute(
            [*coin_events, chain.CCTP_INBOUND_EVENT, chain.USDN_BURN_EVENT], "amount"
        ),
        "block_events": is_attribute([chain.USDN_MINT_EVENT], "amount")
        | is_attribute([chain.USDN_YIELD_EVENT], "yield_accrued"),
    }
    events = union_all(
        sources.read(name).filter(condition).withColumn("source", lit(name))
        for name, condition in filters_by_table.items()
    ).fillna({"tx_id": ""})

    is_coin = col("event_type").isin(*coin_events)
    value = col("attribute_value")
    units = when(is_coin, json_whole_units(BODY, "$.amount")).otherwise(
        parse_whole_units(unquote(value))
    )
    reason = (
        when(value.isNull(), "null_value")
        .when(is_coin & ~json_is_object(BODY), "not_object")
        .when(is_coin & ~json_has(BODY, "$.amount"), "no_amount")
        .when(units.isNull(), "not_digits")
    )
    return (
        with_body(events, when(is_coin, value))
        .select("source", *ATTRIBUTE_KEY, "event_type", value, reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def find_invalid_messages(sources: Sources) -> DataFrame:
    """Return distinct send and vault messages that do not match their expected JSON schema."""
    is_send = col("message_type") == chain.SEND_MESSAGE
    sender, receiver, signer = (
        json_string(BODY, f"$.{field}")
        for field in ("from_address", "to_address", "signer")
    )
    is_missing_address = when(is_send, sender.isNull() | receiver.isNull()).otherwise(
        signer.isNull()
    )
    coins = json_array(BODY, "$.amount")
    has_invalid_coin = exists(
        coins,
        lambda coin: json_string(coin, "$.denom").isNull()
        | json_whole_units(coin, "$.amount").isNull(),
    )
    reason = (
        when(isnull("message"), "null_message")
        .when(~json_is_object(BODY), "not_object")
        .when(is_missing_address, "no_party")
        .when(is_send & (coins.isNull() | (size(coins) == 0)), "no_coins")
        .when(is_send & has_invalid_coin, "bad_coin")
        .when(~is_send & json_whole_units(BODY, "$.amount").isNull(), "bad_amount")
    )
    invalid_messages = (
        parse_messages(sources, chain.SEND_MESSAGE, *chain.VAULT_MESSAGES)
        .select(*MESSAGE_KEY, "message_type", "message", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
    return flag_settled(invalid_messages, sources.transactions()).distinct()


def event_amount_quarantine(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write events with invalid amounts to a quarantine table at `target` and return them."""
    return _stored(find_invalid_event_amounts(Sources(spark, source_dir)), target)


def message_quarantine(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write malformed messages in full to `target` and return them without the raw payload."""
    return _stored(find_invalid_messages(Sources(spark, source_dir)), target).drop(
        "message"
    )


def _stored(df: DataFrame, target: str | None) -> DataFrame:
    table = Table(
        df.sparkSession, target or new_scratch_location(df.sparkSession, "quarantine")
    )
    table.replace(df)
    return table.read()
