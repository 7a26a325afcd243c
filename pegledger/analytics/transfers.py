"""A unified ledger of settled transfers and the volume reports derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    when,
)

from pegledger import chain
from pegledger.functions.addresses import is_native, remote_chain
from pegledger.functions.amounts import sum_if
from pegledger.functions.dates import to_utc_date, period_starts
from pegledger.functions.denoms import home_denom
from pegledger.functions.json import (
    BODY,
    json_array,
    json_string,
    json_whole_units,
    with_body,
)
from pegledger.operators.joins import union_all
from pegledger.operators.median import lower_median
from pegledger.operators.outcomes import flag_settled, settled
from pegledger.operators.series import running_total
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY
from pegledger.storage.scratch import materialize

CHANNELS = ("send", "bridge", "cctp")
TRANSFER_KEY = ("channel", *MESSAGE_KEY, "coin_index")


def parse_messages(sources: Sources, *message_types: str) -> DataFrame:
    """Read messages of the given types and parse their JSON into `body`."""
    messages = sources.read("tx_messages").filter(
        col("message_type").isin(*message_types)
    )
    return with_body(messages, "message")


def explode_sent_coins(sources: Sources) -> DataFrame:
    """Explode bank sends, settled or not, into one row per coin. Unparseable fields are null."""
    return (
        parse_messages(sources, chain.SEND_MESSAGE)
        .withColumn("from_address", json_string(BODY, "$.from_address"))
        .withColumn("to_address", json_string(BODY, "$.to_address"))
        .select(
            "*", posexplode(json_array(BODY, "$.amount")).alias("coin_index", "coin")
        )
        .select(
            *MESSAGE_KEY,
            "coin_index",
            "block_timestamp",
            "from_address",
            "to_address",
            json_string("coin", "$.denom").alias("denom"),
            json_whole_units("coin", "$.amount").alias("amount"),
        )
    )


def get_settled_transfers(
    sources: Sources,
    denoms: Sequence[str] | None = None,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Return deduplicated, settled transfers with a positive amount.

    Includes self-transfers and transfers with a null sender or receiver.
    """
    columns = [
        *TRANSFER_KEY,
        "block_timestamp",
        "denom",
        "sender",
        "receiver",
        "amount",
    ]
    transfers = union_all(
        _read_channel_transfers(sources, channel)
        .withColumn("channel", lit(channel))
        .select(*columns)
        for channel in channels
    )
    denom_filter = isnotnull("denom") if denoms is None else col("denom").isin(*denoms)
    return settled(
        transfers.filter(denom_filter & (col("amount") > 0)), sources.transactions()
    )


def get_stablecoin_transfers(
    sources: Sources, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return settled USDC and USDN transfers."""
    return get_settled_transfers(sources, chain.STABLECOIN_DENOMS, channels)


def _read_channel_transfers(sources: Sources, channel: str) -> DataFrame:
    if channel == "send":
        column_mapping = {"from_address": "sender", "to_address": "receiver"}
        return explode_sent_coins(sources).withColumnsRenamed(column_mapping)
    table = {"bridge": "bridge_transfers", "cctp": "cctp_transactions"}[channel]
    denom = home_denom("token_denom") if channel == "cctp" else col("token_denom")
    return sources.read(table).withColumns(
        {"coin_index": lit(0), "denom": denom, "amount": col("token_amount")}
    )


def send_coins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per bank send and coin, with its addresses and a `settled` flag."""
    sources = Sources(spark, source_dir)
    return flag_settled(explode_sent_coins(sources), sources.transactions()).distinct()


def token_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return settled sends, bridge transfers and cross-domain transfers for all tokens."""
    return get_settled_transfers(Sources(spark, source_dir))


def all_token_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily volume and native user counts, using the same rules for every token.

    Volume is in the token's smallest unit. Each transfer is unpivoted into sender and receiver
    rows, with the amount on the sender row only, so volume and users aggregate in a single pass.
    """
    parties = (
        get_settled_transfers(Sources(spark, source_dir))
        .withColumn("date", to_utc_date())
        .selectExpr(
            "denom",
            "date",
            "stack(2, sender, amount, receiver, NULL) AS (party, amount)",
        )
    )
    is_first_day = col("date") == F.min("date").over(
        Window.partitionBy("denom", "user")
    )
    daily = (
        parties.groupBy(
            "denom", "date", when(is_native("party"), col("party")).alias("user")
        )
        .agg(count("amount").alias("transfers"), F.sum("amount").alias("volume"))
        .withColumn("new_user", when(is_first_day, col("user")))
        .groupBy("denom", "date")
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("volume").alias("volume"),
            count("user").alias("active_users"),
            count("new_user").alias("new_users"),
        )
    )
    return daily.select(
        "denom",
        "date",
        "transfers",
        "volume",
        running_total("volume", "denom").alias("cumulative_volume"),
        "active_users",
        "new_users",
        running_total("new_users", "denom").alias("cumulative_users"),
    )


def volume_period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute stablecoin volume, exact distinct senders and exact median by day, week and month.

    Each period is reported per channel, and across all channels as `all`.
    """
    transfers = materialize(
        get_stablecoin_transfers(Sources(spark, source_dir)).select(
            "denom", to_utc_date().alias("date"), "channel", "sender", "amount"
        )
    )
    keys = ["denom", "grain", "period_start", "channel"]

    def explode_rollup_groups(df: DataFrame) -> DataFrame:
        with_periods = df.select("*", inline(period_starts("date")))
        return with_periods.withColumn("channel", explode(array("channel", lit("all"))))

    per_sender = transfers.groupBy("denom", "date", "channel", "sender").agg(
        count("*").alias("transfers"), F.sum("amount").alias("volume")
    )
    totals = (
        explode_rollup_groups(per_sender)
        .groupBy(*keys)
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("volume").alias("volume"),
            count_distinct("sender").alias("senders"),
        )
    )
    medians = lower_median(explode_rollup_groups(transfers), keys, "amount")
    return totals.join(medians.withColumnRenamed("amount", "median_amount"), keys)


def cross_chain_net_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily stablecoin inflow, outflow and cumulative net flow per remote chain or domain.

    Bridge flows cover both stablecoins, but cross-domain (CCTP) flows cover only USDC.
    """
    sources = Sources(spark, source_dir)
    is_inbound = col("inward")
    cctp = (
        _read_channel_transfers(sources, "cctp")
        .filter(col("denom") == chain.USDC_DENOM)
        .withColumn("inward", col("dst_domain") == chain.HOME_DOMAIN)
        .filter(is_inbound != (col("src_domain") == chain.HOME_DOMAIN))
        .withColumn("remote", expr("IF(inward, src_domain, dst_domain)"))
    )
    bridge = (
        _read_channel_transfers(sources, "bridge")
        .filter(col("denom").isin(*chain.STABLECOIN_DENOMS))
        .withColumn("inward", is_native("receiver"))
        .filter(is_inbound != is_native("sender"))
        .withColumn("remote", remote_chain(expr("IF(inward, sender, receiver)")))
    )
    series_keys = ["channel", "remote", "denom"]
    flows = union_all(
        df.filter("amount > 0")
        .withColumns({"channel": lit(channel), "date": to_utc_date()})
        .select(*MESSAGE_KEY, *series_keys, "date", "inward", "amount")
        for channel, df in (("cctp", cctp), ("bridge", bridge))
    )
    return (
        settled(flows, sources.transactions())
        .groupBy(*series_keys, "date")
        .agg(
            sum_if(is_inbound, "amount").alias("inflow"),
            sum_if(~is_inbound, "amount").alias("outflow"),
        )
        .withColumn(
            "cumulative_net", running_total(expr("inflow - outflow"), *series_keys)
        )
    )
