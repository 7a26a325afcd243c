"""PageRank of addresses in the send graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, pmod

from pegledger.functions.amounts import or_zero
from pegledger.graph.network import build_send_edges
from pegledger.session import task_count
from pegledger.sources import Sources
from pegledger.storage.scratch import discard, materialize_with


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 50_000,
) -> DataFrame:
    """Compute each `node`'s weighted PageRank `score`. Dangling nodes distribute theirs evenly.

    Edges are partitioned once and cached; only scores are shuffled. To mitigate skew, a high-degree
    sender's edges are split into shards and its score is replicated to each shard.

    All joins are hinted as sort-merge joins. Materialized scores look small enough to broadcast
    even for a large graph, which would collect them on the driver in every iteration.
    """
    edges, edge_metrics = materialize_with(edges, edges=count("*"))
    # Numeric IDs are far cheaper to shuffle than addresses. Materializing keeps the IDs stable.
    nodes, node_metrics = materialize_with(
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            expr(f"count(weight) div {edges_per_shard} + 1").alias("shards"),
        )
        .withColumn("id", monotonically_increasing_id()),
        nodes=count("*"),
    )
    transitions = (
        edges.join(
            nodes.toDF("src", "out_weight", "sender_shards", "sender").hint("merge"),
            "src",
        )
        .join(nodes.selectExpr("node AS dst", "id", "shards").hint("merge"), "dst")
        .withColumn("shard", pmod(F.hash("dst"), "sender_shards"))
        .selectExpr("sender", "shard", "id", "shards", "weight / out_weight AS share")
        .repartition(
            task_count(edges.sparkSession, edge_metrics["edges"]), "sender", "shard"
        )
        .sortWithinPartitions("sender", "shard")
        .persist()
    )

    # A score is the sum of in-edge contributions (`earned`) plus a uniform `base_score` that
    # makes the scores sum to 1.
    node_count = max(node_metrics["nodes"], 1)
    base_score = 1 / node_count
    earned = nodes.selectExpr("id", "shards", "0D AS earned").limit(0)
    try:
        for _ in range(iterations):
            contributions = _propagate_scores(transitions, earned, base_score, damping)
            next_earned, metrics = materialize_with(
                contributions, earned=or_zero(F.sum("earned"))
            )
            discard(earned)
            earned, base_score = next_earned, (1 - metrics["earned"]) / node_count
    finally:
        transitions.unpersist()
    discard(edges)
    score = or_zero("earned") + base_score
    return nodes.join(earned.hint("merge"), "id", "left").select(
        "node", score.alias("score")
    )


def _propagate_scores(
    transitions: DataFrame, earned: DataFrame, base_score: float, damping: float
) -> DataFrame:
    shard_expr = "explode(sequence(0, shards - 1)) AS shard"
    senders = earned.selectExpr("id AS sender", shard_expr, "earned")
    return (
        transitions.join(senders.hint("merge"), ["sender", "shard"], "left")
        .groupBy("id", "shards")
        .agg(
            (damping * F.sum((or_zero("earned") + base_score) * col("share"))).alias(
                "earned"
            )
        )
    )


def address_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each address's PageRank over settled sends, weighted by send count."""
    return page_rank(build_send_edges(Sources(spark, source_dir))).toDF(
        "address", "score"
    )
