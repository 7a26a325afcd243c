"""USDN vault reports: daily locked totals and FIFO lot matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from pegledger import chain
from pegledger.analytics.transfers import parse_messages
from pegledger.functions.amounts import sum_if
from pegledger.functions.dates import to_utc_date
from pegledger.functions.json import BODY, json_string, json_whole_units
from pegledger.operators.ordered import scan
from pegledger.operators.outcomes import settled
from pegledger.operators.series import running_total
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY, MESSAGE_ORDER


def get_vault_messages(sources: Sources) -> DataFrame:
    """Return lock and unlock messages with a signer and a positive amount, settled or not."""
    return (
        parse_messages(sources, *chain.VAULT_MESSAGES)
        .select(
            *MESSAGE_KEY,
            "block_timestamp",
            json_string(BODY, "$.signer").alias("signer"),
            (col("message_type") == chain.LOCK_MESSAGE).alias("is_lock"),
            json_whole_units(BODY, "$.amount").alias("amount"),
        )
        .filter("signer IS NOT NULL AND amount > 0")
    )


def vault_locked_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily locked and unlocked micro-units, distinct signers and the locked balance."""
    sources = Sources(spark, source_dir)
    is_lock = col("is_lock")
    return (
        settled(get_vault_messages(sources), sources.transactions())
        .groupBy(to_utc_date().alias("date"))
        .agg(
            sum_if(is_lock, "amount").alias("locked"),
            sum_if(~is_lock, "amount").alias("unlocked"),
            count_distinct("signer").alias("signers"),
        )
        .withColumn("total_locked", running_total(expr("locked - unlocked")))
    )


def match_lots_fifo(actions: DataFrame) -> DataFrame:
    """Match each signer's unlocks to their locks in FIFO order.

    Separate running totals map locks and unlocks to intervals of cumulative amount. The interval
    endpoints define segments that each belong to one lock and at most one unlock. A sweep line
    finds these segments in one pass, avoiding the all-pairs comparison of a range join.
    """
    intervals = scan(
        actions,
        ["signer", "is_lock"],
        MESSAGE_ORDER,
        running={"seq": lit(1), "stop": col("amount")},
    )
    lot = struct("seq", "stop", "block_timestamp")
    is_start = expr("point < stop")
    endpoints = (
        intervals.withColumn("point", explode(array(expr("stop - amount"), "stop")))
        .groupBy("signer", "point")
        .agg(
            F.max(when(is_start & col("is_lock"), lot)).alias("lock"),
            F.max(when(is_start & ~col("is_lock"), lot)).alias("unlock"),
        )
    )
    previous_lots = {"earlier_lock": col("lock"), "earlier_unlock": col("unlock")}
    lock = coalesce("lock", "earlier_lock")
    unlock = coalesce("unlock", "earlier_unlock")
    return (
        scan(endpoints, ["signer"], ["point"], previous=previous_lots)
        .withColumns(
            {"lock": lock, "unlock": when(unlock["stop"] > col("point"), unlock)}
        )
        .filter("lock.stop > point")
        .selectExpr(
            "signer",
            "lock.seq AS lock_seq",
            "coalesce(unlock.seq, 0) AS unlock_seq",
            "least(lock.stop, unlock.stop) - point AS amount",
            "lock.block_timestamp AS locked_at",
            "unlock.block_timestamp AS unlocked_at",
        )
    )


def vault_lot_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the matched amount per lock/unlock pair. `unlock_seq` 0 marks amounts still locked."""
    sources = Sources(spark, source_dir)
    return match_lots_fifo(settled(get_vault_messages(sources), sources.transactions()))
