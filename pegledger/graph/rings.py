"""Detection of rings: cycles of stablecoin sends among three addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, least, struct

from pegledger.analytics.patterns import get_sends_between_addresses
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return one row per directed triangle in `edges` (denom, sender, receiver, sends, volume).

    Each triangle is enumerated only from its lowest-degree node. A hub such as an exchange is then
    never the middle of a two-edge path, and for m edges no address has more than about sqrt(m)
    edges to higher-degree nodes (Suri and Vassilvitskii, 2011).
    """
    edges = materialize(edges)
    degrees = materialize(
        edges.select("denom", explode(array("sender", "receiver")).alias("address"))
        .groupBy("denom", "address")
        .count()
        .filter("count > 1")
    )
    oriented = materialize(
        edges.join(degrees.toDF("denom", "sender", "sender_legs"), ["denom", "sender"])
        .join(degrees.toDF("denom", "receiver", "receiver_legs"), ["denom", "receiver"])
        .withColumn(
            "to_busier", expr("(sender_legs, sender) < (receiver_legs, receiver)")
        )
        .withColumn("leg", struct("sends", "volume"))
    )
    out_edges = oriented.filter("to_busier").selectExpr(
        "denom", "sender AS quietest", "receiver AS second", "leg AS leaving"
    )
    in_edges = oriented.filter("NOT to_busier").selectExpr(
        "denom", "sender AS third", "receiver AS quietest", "leg AS returning"
    )
    closing_edges = oriented.selectExpr(
        "denom", "sender AS second", "receiver AS third", "leg AS closing"
    )
    canonical_rotation = least(
        array("quietest", "second", "third"),
        array("second", "third", "quietest"),
        array("third", "quietest", "second"),
    )
    return (
        out_edges.join(in_edges, ["denom", "quietest"])
        .filter("second != third")
        .join(closing_edges, ["denom", "second", "third"])
        .select(
            "denom",
            *(
                canonical_rotation[i].alias(f"address_{suffix}")
                for i, suffix in enumerate("abc")
            ),
            expr("leaving.sends + closing.sends + returning.sends").alias("sends"),
            least("leaving.volume", "closing.volume", "returning.volume").alias(
                "ring_volume"
            ),
        )
    )


def circular_send_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ring with its send count and the volume that could have completed the cycle."""
    return find_directed_triangles(
        get_sends_between_addresses(Sources(spark, source_dir))
        .groupBy("denom", "sender", "receiver")
        .agg(count("*").alias("sends"), F.sum("amount").alias("volume"))
    )
