"""Address-level analytics: activity profiles, sessions, and the USDN adoption funnel."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from pegledger import chain
from pegledger.analytics.transfers import parse_messages
from pegledger.functions import as_column
from pegledger.functions.addresses import enters_home_domain, is_native
from pegledger.functions.amounts import sum_columns
from pegledger.functions.dates import to_utc_date
from pegledger.functions.denoms import is_attribute, is_swap_pair
from pegledger.functions.json import BODY, json_scalar, json_whole_units, with_body
from pegledger.operators.joins import union_all
from pegledger.operators.outcomes import (
    TX_HEIGHT_KEY,
    join_success_counts,
    settled,
    prune_to_height_range,
)
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY
from pegledger.storage.scratch import materialize

ROLES = (
    "sends_out",
    "sends_in",
    "bridge_out",
    "bridge_in",
    "cctp_out",
    "cctp_in",
    "swap_count",
    "vault_count",
)


def get_address_actions(sources: Sources, details: bool = False) -> DataFrame:
    """Return one row per native `address` and `role` in each settled message, transfer or swap.

    `details` adds the `counterparty`, if any, and the `amount` of the first coin.
    """
    sender = col("sender")
    receiver = col("receiver")
    null_address = lit(None).cast("string")
    is_send = col("message_type") == chain.SEND_MESSAGE
    message_roles = when(
        is_send,
        _sender_receiver_roles(
            "sends",
            json_scalar(BODY, "$.from_address"),
            json_scalar(BODY, "$.to_address"),
        ),
    ).otherwise(
        array(_role_struct("vault_count", json_scalar(BODY, "$.signer"), null_address))
    )
    message_amount = when(
        is_send, json_whole_units(BODY, "$.amount[0].amount")
    ).otherwise(json_whole_units(BODY, "$.amount"))
    messages = parse_messages(sources, chain.SEND_MESSAGE, *chain.VAULT_MESSAGES)
    action_sources = [
        (messages, message_roles, message_amount),
        (
            sources.read("bridge_transfers"),
            _sender_receiver_roles("bridge", sender, receiver),
            "token_amount",
        ),
        (
            sources.read("cctp_transactions"),
            _sender_receiver_roles("cctp", sender, receiver),
            "token_amount",
        ),
        (
            sources.read("swaps"),
            array(_role_struct("swap_count", sender, null_address)),
            "token_amount_in",
        ),
    ]
    actions = union_all(
        df.withColumn("amount", as_column(amount)).select(
            *MESSAGE_KEY, "block_timestamp", "amount", inline(roles)
        )
        for df, roles, amount in action_sources
    ).filter(is_native("address"))
    if not details:
        actions = actions.drop("counterparty", "amount")
    return settled(actions, sources.transactions())


def _role_struct(role: str, address: Column, counterparty: Column) -> Column:
    return struct(
        lit(role).alias("role"),
        address.alias("address"),
        counterparty.alias("counterparty"),
    )


def _sender_receiver_roles(channel: str, sender: Column, receiver: Column) -> Column:
    return array(
        _role_struct(f"{channel}_out", sender, receiver),
        _role_struct(f"{channel}_in", receiver, sender),
    )


def build_profiles(actions: DataFrame) -> DataFrame:
    """Aggregate action counts by role, active days, and first and last dates for each address."""
    return (
        actions.withColumn("date", to_utc_date())
        .groupBy("address")
        .agg(
            *(count_if(col("role") == role).alias(role) for role in ROLES),
            count_distinct("date").alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def address_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count send, receive, bridge, swap and vault actions for each native address."""
    return build_profiles(get_address_actions(Sources(spark, source_dir)))


def sessionize(actions: DataFrame, idle_gap: timedelta) -> DataFrame:
    """Group each address's actions into sessions, splitting on gaps longer than `idle_gap`.

    Actions in the same `idle_gap`-wide time bucket always share a session, so they are aggregated
    before the shuffle. The window then has one row per bucket, even for high-volume addresses.
    """
    time_bucket = floor(
        unix_micros("block_timestamp") / (idle_gap // timedelta(microseconds=1))
    )
    address_window = Window.partitionBy("address").orderBy("first")
    is_new_session = col("first") > lag("last").over(address_window) + idle_gap
    return (
        actions.groupBy("address", time_bucket)
        .agg(
            F.min("block_timestamp").alias("first"),
            F.max("block_timestamp").alias("last"),
            count("*").alias("actions"),
        )
        .withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(address_window))
        .groupBy("address", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("actions").alias("actions"),
        )
        .drop("session")
    )


def address_sessions(
    spark: SparkSession, source_dir: str, idle_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each address's settled transactions into sessions."""
    sources = Sources(spark, source_dir)
    senders = (
        sources.read("message_events")
        .filter(is_attribute(["message"], "sender") & isnotnull("attribute_value"))
        .selectExpr("attribute_value AS address", *TX_HEIGHT_KEY, "block_timestamp")
    )
    return sessionize(settled(senders, sources.transactions()), idle_gap)


def build_funnel(events: DataFrame, steps: list[str]) -> DataFrame:
    """Return when each address first reached each `step`, strictly after the previous step."""

    def get_first_timestamps(df: DataFrame, step: str) -> DataFrame:
        step_events = df.filter(col("step") == step)
        return step_events.groupBy("address").agg(F.min("block_timestamp").alias(step))

    events = materialize(events)
    funnel = get_first_timestamps(events, steps[0])
    for prev_step, step in zip(steps, steps[1:]):
        funnel = materialize(funnel)
        later_events = events.join(funnel, "address").filter(
            col("block_timestamp") > col(prev_step)
        )
        funnel = funnel.join(
            get_first_timestamps(later_events, step), "address", "left"
        )
    return funnel.withColumn(
        "steps_done", sum_columns(isnotnull(s).cast("int") for s in steps)
    )


def usdn_adoption_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the per-address funnel since USDN's launch: inbound USDC, swap to USDN, vault lock."""
    events = get_adoption_steps(Sources(spark, source_dir))
    return build_funnel(events, ["arrived_at", "swapped_at", "locked_at"])


def get_adoption_steps(sources: Sources) -> DataFrame:
    """Return each settled funnel `step` by `address`. Months before USDN's launch are not read."""
    launch = chain.USDN_LAUNCH
    cctp_transfers = sources.read("cctp_transactions", launch)
    inflows = cctp_transfers.filter(enters_home_domain(chain.USDC_DENOM))
    swaps = sources.read("swaps", launch).filter(
        is_swap_pair(chain.USDC_DENOM, chain.USDN_DENOM)
    )
    locks = sources.read("tx_messages", launch).filter(
        col("message_type") == chain.LOCK_MESSAGE
    )
    step_sources = {
        "arrived_at": (inflows, col("receiver")),
        "swapped_at": (swaps, col("sender")),
        "locked_at": (with_body(locks, "message"), json_scalar(BODY, "$.signer")),
    }
    events = union_all(
        df.withColumns({"step": lit(step), "address": address}).select(
            *TX_HEIGHT_KEY, "block_timestamp", "step", "address"
        )
        for step, (df, address) in step_sources.items()
    )
    transactions = prune_to_height_range(
        sources.transactions(), union_all([inflows, swaps, locks])
    )
    return join_success_counts(events.filter("address IS NOT NULL"), transactions).drop(
        *TX_HEIGHT_KEY
    )
