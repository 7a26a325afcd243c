"""Connected components and community detection on the send graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from pegledger.functions.amounts import safe_divide, sum_if
from pegledger.graph.network import (
    contract_graph,
    assign_group_ids,
    build_send_edges,
    to_undirected,
)
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize, materialize_with


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's component in an undirected graph, in the `assign_group_ids` schema.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hash node among itself and its neighbours. The hash is reseeded on every iteration, so
    even a long chain shrinks by a constant factor each time.
    """

    def label_by_min_hash(graph: DataFrame, seed: int) -> DataFrame:
        hashed_endpoints = (
            struct(
                xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("name")
            )
            for endpoint in ("src", "dst")
        )
        min_hash_node = F.min(least(*hashed_endpoints))["name"]
        return graph.groupBy(col("src").alias("node")).agg(min_hash_node.alias("label"))

    return assign_group_ids(contract_graph(materialize(edges), label_by_min_hash))


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return the communities of a weighted, undirected graph, in the `assign_group_ids` schema.

    Uses greedy modularity optimization with many merges per iteration. Each community picks the
    neighbour with the highest modularity gain and merges into it if that neighbour is larger and
    is not itself merging into another. A hub gains little from any single edge, so it does not
    absorb groups that merely trade with it.

    In a chain of merge proposals, that rule alone would accept only the last. To break symmetry,
    each community also flips a coin, and heads may merge into tails of at least half its size.
    Chains then shrink by a constant factor per iteration, until no merge improves modularity. A
    higher `resolution` gives smaller communities.
    """

    def label_by_modularity_gain(graph: DataFrame, seed: int) -> DataFrame:
        size = struct(F.sum("weight").alias("volume"), xxhash64(lit(seed), "src"))
        sizes, metrics = materialize_with(
            graph.groupBy("src").agg(size.alias("size")), volume=F.sum("size.volume")
        )
        expected_weight = expr("double(size.volume) * other.volume") / lit(
            metrics["volume"]
        )
        # The tie-breaker is symmetric, so the globally best merge is always applied.
        tie_breaker = xxhash64(lit(seed), least("src", "dst"), greatest("src", "dst"))
        src_heads, dst_heads = (
            xxhash64(lit(-seed), column) < 0 for column in ("src", "dst")
        )
        proposal = struct(
            "dst",
            expr("other > size").alias("is_larger"),
            (src_heads & ~dst_heads & expr("2 * other.volume >= size.volume")).alias(
                "won_toss"
            ),
        )
        proposals = materialize(
            graph.filter("src != dst")
            .join(sizes, "src")
            .join(sizes.toDF("dst", "other"), "dst")
            .withColumn("gain", col("weight") - resolution * expected_weight)
            .filter("gain > 0")
            .groupBy("src")
            .agg(max_by(proposal, struct("gain", tie_breaker)).alias("wish"))
            .select("src", "wish.*")
        )
        merges = _select_compatible_merges(proposals)
        return sizes.join(merges, "src", "left").selectExpr(
            "src AS node", "coalesce(dst, src) AS label"
        )

    return assign_group_ids(
        contract_graph(edges, label_by_modularity_gain, keep_loops=True)
    )


def _select_compatible_merges(proposals: DataFrame) -> DataFrame:
    """Select merge proposals that can be applied together, with no target also being a source."""
    into_larger = proposals.filter("is_larger")
    accepted_by_size = into_larger.join(
        into_larger.selectExpr("src AS dst"), "dst", "left_anti"
    )
    accepted_by_coin_flip = (
        proposals.filter("won_toss")
        .join(accepted_by_size.selectExpr("src AS dst"), "dst", "left_anti")
        .join(
            accepted_by_size.selectExpr("stack(2, src, dst) AS src"), "src", "left_anti"
        )
    )
    return accepted_by_size.unionByName(accepted_by_coin_flip)


def address_clusters(
    spark: SparkSession, source_dir: str, service_above: int = 50
) -> DataFrame:
    """Cluster addresses that are directly or transitively connected by sends.

    An address with more than `service_above` counterparties is treated as a service. It would
    connect unrelated addresses, so it is placed in a singleton cluster.
    """
    edges = materialize(to_undirected(build_send_edges(Sources(spark, source_dir))))
    addresses = materialize(
        edges.groupBy(col("src").alias("node"))
        .agg(count("*").alias("counterparties"))
        .withColumn("is_service", col("counterparties") > service_above)
    )
    services = materialize(addresses.filter("is_service").select("node"))
    for endpoint in ("src", "dst"):
        edges = edges.join(services.toDF(endpoint), endpoint, "left_anti")
    return addresses.join(connected_components(edges), "node", "left").selectExpr(
        "node AS address",
        "counterparties",
        "is_service",
        "coalesce(group_id, node) AS cluster_id",
        "coalesce(group_size, 1) AS cluster_size",
    )


def address_communities(
    spark: SparkSession, source_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Return each address's community and the share of its sends that are intra-community.

    A large community with a high `inside_share` indicates one group of related users rather than
    many independent ones.
    """
    edges = materialize(to_undirected(build_send_edges(Sources(spark, source_dir))))
    members = materialize(detect_communities(edges, resolution))
    internal_weight = sum_if(col("community_id") == col("other_community"), "weight")
    return (
        edges.join(
            members.selectExpr("node AS dst", "group_id AS other_community"), "dst"
        )
        .join(members.toDF("src", "community_id", "community_size"), "src")
        .groupBy(col("src").alias("address"), "community_id", "community_size")
        .agg(
            F.sum("weight").alias("sends"),
            safe_divide(internal_weight, F.sum("weight")).alias("inside_share"),
        )
    )
