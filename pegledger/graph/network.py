"""Send graph construction, and the graph contraction used by clustering and community detection."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from pegledger import chain
from pegledger.analytics.transfers import parse_messages
from pegledger.functions.addresses import differ
from pegledger.functions.json import BODY, json_string
from pegledger.operators.joins import skew_safe_join
from pegledger.operators.outcomes import settled
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY
from pegledger.storage.scratch import discard, materialize, materialize_with


def build_send_edges(sources: Sources) -> DataFrame:
    """Build directed edges from `src` to `dst`, with the number of settled sends as `weight`."""
    sends = parse_messages(sources, chain.SEND_MESSAGE).select(
        *MESSAGE_KEY,
        json_string(BODY, "$.from_address").alias("src"),
        json_string(BODY, "$.to_address").alias("dst"),
    )
    return (
        settled(sends.filter(differ("src", "dst")), sources.transactions())
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with the weights of the two directions summed."""
    return _sum_edge_weights(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )


def contract_graph(
    edges: DataFrame,
    assign_labels: Callable[[DataFrame, int], DataFrame],
    keep_loops: bool = False,
) -> DataFrame:
    """Merge nodes iteratively until convergence and return each `node`'s final `label`.

    `assign_labels` takes the current edges and the iteration number, and returns a label for
    every node. Nodes with the same label are merged, so each iteration works on a smaller graph.
    """
    label_history = []
    for iteration in count(1):
        labels, metrics = materialize_with(
            assign_labels(edges, iteration), moves=count_if(differ("node", "label"))
        )
        label_history.append(labels)
        if not metrics["moves"]:
            break
        merged = edges
        for endpoint in ("src", "dst"):
            merged = merged.join(labels.toDF(endpoint, "label"), endpoint).drop(
                endpoint
            )
            merged = merged.withColumnRenamed("label", endpoint)
        merged = materialize(
            _sum_edge_weights(
                merged if keep_loops else merged.filter(differ("src", "dst"))
            )
        )
        if iteration > 1:
            discard(edges)
        edges = merged

    # Compose the label mappings in reverse so the full node set is joined only once.
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        final_labels = labels.join(
            final_labels.toDF("label", "later"), "label", "left"
        ).selectExpr("node", "coalesce(later, label) AS label")
    return final_labels


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return each `node` with its `group_id` (the smallest node in its group) and `group_size`."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_safe_join(labels, groups, ["label"]).drop("label")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
