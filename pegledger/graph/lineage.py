"""Funding lineage: each address's first funder and the root of its funding chain.

Many apparent users that share a root may be a single person.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from pegledger.analytics.transfers import get_settled_transfers
from pegledger.functions.addresses import differ, is_native
from pegledger.operators.joins import skew_safe_join, union_all
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_ORDER
from pegledger.storage.scratch import discard, materialize, materialize_with


def get_first_fundings(transfers: DataFrame) -> DataFrame:
    """Return each native `address`'s first `funder` and `funded_at`, ignoring self-transfers."""
    earliest = F.min(struct(*MESSAGE_ORDER, "coin_index", "channel", "sender"))
    return (
        transfers.filter(is_native("receiver") & differ("sender", "receiver"))
        .filter("sender != ''")
        .groupBy(col("receiver").alias("address"))
        .agg(
            earliest["sender"].alias("funder"),
            earliest["block_timestamp"].alias("funded_at"),
        )
    )


def trace_to_roots(fundings: DataFrame) -> DataFrame:
    """Add `root` and `depth` by following funders that were themselves funded earlier.

    Uses pointer jumping: each iteration advances an address to its ancestor's ancestor, so a chain
    of length n takes about log2(n) iterations. Only unresolved addresses are shuffled on the left
    side of the join.
    """
    fundings = materialize(fundings)
    funders = fundings.selectExpr("address AS funder", "funded_at AS funder_since")
    lineage = fundings.join(funders, "funder", "left").selectExpr(
        *fundings.columns,
        "funder AS root",
        "1 AS depth",
        "coalesce(funder_since < funded_at, false) AS is_climbing",
    )
    previous = fundings
    while True:
        lineage, metrics = materialize_with(lineage, climbing=count_if("is_climbing"))
        discard(previous)
        if not metrics["climbing"]:
            return lineage.drop("is_climbing")
        ancestors = lineage.selectExpr(
            "address AS root", "struct(root, depth, is_climbing) AS above"
        )
        advanced = (
            lineage.filter("is_climbing")
            .join(ancestors, "root")
            .selectExpr(
                *fundings.columns,
                "above.root",
                "depth + above.depth AS depth",
                "above.is_climbing",
            )
        )
        previous = lineage
        lineage = union_all([lineage.filter("NOT is_climbing"), advanced])


def funding_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each funded address with its funder, root, depth and the root's address count."""
    lineage = trace_to_roots(
        get_first_fundings(get_settled_transfers(Sources(spark, source_dir)))
    )
    return skew_safe_join(
        lineage, lineage.groupBy("root").agg(count("*").alias("family_size")), ["root"]
    )
