"""Near-duplicate detection using an exact Jaccard similarity self-join on word n-grams.

Identical shingle sets are deduplicated first. The distinct sets are ordered (see `shingle_sets`)
and partitioned into cells of bounded size, each of which is joined using a prefix tree. A cell
emits connected components rather than pairs, and sets known to be connected are not compared
again. A group of near duplicates therefore costs about as much as reading it, even if it makes up
a third of the corpus.
"""

from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pegledger.graph.groups import connected_components
from pegledger.graph.network import to_undirected
from pegledger.llm.prefix_tree import OrderedSet, PrefixTree
from pegledger.llm.runtime import (
    ROW_KEY,
    Columns,
    row_key_join_condition,
    select_with_row_key,
    map_groups,
    stage,
    stage_with_metrics,
)
from pegledger.llm.shingle_sets import (
    SET_KEY,
    order_shingles_by_frequency,
    summarize_shingle_sets,
)
from pegledger.operators.joins import skew_safe_join
from pegledger.storage.scratch import discard

# Approximate block size in n-grams. Each set adds `_PER_SET_COST` of overhead to its own size.
MAX_BLOCK_COST = 400_000
_PER_SET_COST = 1000

# Bit flags for the `traits` column. Two blocks of a bucket that share a flag need not be compared.
_IN_LARGEST_COMPONENT, _NOT_INDEXED = 1, 2


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_load: int = MAX_BLOCK_COST,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `ROW_KEY`, `n_shingles`, `component_id` and `is_first` flag.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Documents are linked if their similarity is at
    least `threshold`. `component_id` is the smallest id in the connected component, and `is_first`
    marks the component's first document. `block_load` does not affect the result.

    `count_links` adds `n_links`, the number of other rows a row is linked to, and
    `best_similarity`, which is null if there are none. Cell sizes stay bounded, but every link
    between distinct sets is then visited, so the cost is quadratic in the size of a near-duplicate
    group. Exact duplicates add no cost.

    A null, empty or blank text has no shingles and no links. Duplicate rows are linked like any
    other exact duplicates. Null ids sort last, so `component_id` is null only if the component has
    no other id. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word")
    bar = Fraction(threshold).limit_denominator(10**6)
    rows, shingle_sets = summarize_shingle_sets(docs, shingle_words, bar)
    ordered_sets = order_shingles_by_frequency(docs, shingle_sets, shingle_words, bar)
    labels = _cluster_within_primary_buckets(ordered_sets, bar, block_load)
    edges = _find_cross_component_edges(ordered_sets, labels, bar, block_load)
    if count_links:
        rows = _add_link_counts(rows, shingle_sets, ordered_sets, bar, block_load)
    discard(ordered_sets)

    merged_labels = connected_components(to_undirected(edges)).selectExpr(
        "node AS label", "group_id"
    )
    components = stage(
        shingle_sets.join(
            labels.join(stage(merged_labels), "label", "left"), "node", "left"
        ).select(
            *SET_KEY, "first", coalesce("group_id", "label", "node").alias("component")
        )
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("head"))
    representatives = skew_safe_join(components, representatives, ["component"]).select(
        *SET_KEY, "head"
    )
    is_representative = expr("doc_id <=> head.doc_id AND text_hash = head.text_hash")
    return rows.join(representatives, list(SET_KEY), "left").select(
        *ROW_KEY,
        col("size").alias("n_shingles"),
        coalesce("head.doc_id", "doc_id").alias("component_id"),
        (isnull("head") | is_representative).alias("is_first"),
        *(("n_links", "best_similarity") if count_links else ()),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged.

    Rows with the same id and text are deduplicated deterministically, even if their other columns
    differ. Only those rows go through the tie-breaking aggregation.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    is_duplicate = col("count") > 1
    key_counts, metrics = stage_with_metrics(
        groups.filter("is_first").groupBy(*ROW_KEY).count(),
        repeated=count_if(is_duplicate),
    )
    unique_keys = key_counts.filter(~is_duplicate)
    unique_docs = docs.join(
        unique_keys, row_key_join_condition(docs, unique_keys), "left_semi"
    )
    if not metrics["repeated"]:
        return unique_docs
    # Stage the duplicate keys separately so the join is planned on their own, usually small, size.
    duplicate_keys = stage(key_counts.filter(is_duplicate))
    return unique_docs.union(
        _deduplicate_by_key(
            docs.join(
                duplicate_keys,
                row_key_join_condition(docs, duplicate_keys),
                "left_semi",
            )
        )
    )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest content hash for each `ROW_KEY`."""
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    rows = (
        select_with_row_key(docs, struct("*").alias("row"))
        .groupBy(*ROW_KEY)
        .agg(min_hash_row)
    )
    return rows.select(inline(array("row")))


def _cluster_within_primary_buckets(
    ordered_sets: DataFrame, bar: Fraction, block_load: int
) -> DataFrame:
    """Assign each `node` a `label` by joining the sets that share a primary bucket (`home`).

    This finds most links while shuffling each set once. A large bucket is split into blocks, and
    the representatives of the blocks' components are joined again until a round merges at most 10%
    of them.
    """
    active_sets, labels = ordered_sets, None
    for seed in count():
        block_counts = active_sets.groupBy("home").agg(
            _num_blocks(F.sum(_estimate_set_cost()), block_load).alias("blocks")
        )
        cells = skew_safe_join(active_sets, block_counts, ["home"]).withColumns(
            {
                "label": col("node"),
                "block": pmod(xxhash64(lit(seed), "node"), "blocks"),
                "is_split": col("blocks") > 1,
            }
        )
        label_mapping, metrics = stage_with_metrics(
            _cluster_cells(cells, ["home", "block"], bar),
            split=count_if("is_split"),
            merged=count_if(expr("is_split AND src != dst")),
        )
        if labels is None:
            labels = label_mapping.selectExpr("src AS node", "dst AS label")
        else:
            remapped = labels.join(label_mapping, col("label") == col("src"), "left")
            labels = stage(remapped.selectExpr("node", "coalesce(dst, label) AS label"))
        if 10 * metrics["merged"] <= metrics["split"]:
            return labels
        representatives = label_mapping.filter("is_split AND src = dst").selectExpr(
            "src AS node"
        )
        active_sets = ordered_sets.join(representatives, "node", "left_semi")


def _find_cross_component_edges(
    ordered_sets: DataFrame, labels: DataFrame, bar: Fraction, block_load: int
) -> DataFrame:
    """Find edges between labels in every bucket that still has several. No connection is missed.

    A small bucket is a single cell. A large one is split into blocks of sets with the same flags,
    with one cell for each pair of blocks that could contain a new edge.
    """
    members = stage(_explode_buckets(ordered_sets.join(labels, "node")))
    candidate_buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"), bool_or("is_indexed").alias("is_indexed"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "label"))["label"].alias("largest"),
            (F.sum("load") > block_load).alias("is_split"),
            ((F.count("*") > 1) & bool_or("is_indexed")).alias("is_open"),
        )
        .filter("is_open")
    )
    flags = expr(
        f"IF(label = largest, {_IN_LARGEST_COMPONENT}, 0) + IF(is_indexed, 0, {_NOT_INDEXED})"
    )
    candidates, metrics = stage_with_metrics(
        skew_safe_join(members, candidate_buckets, ["bucket"]).withColumn(
            "traits", when(col("is_split"), flags).otherwise(0)
        ),
        count=F.count("*"),
    )
    discard(members)
    cells = _assign_block_pairs(
        candidates if metrics["count"] else candidates.limit(0), block_load
    )
    label_mapping = _cluster_cells(
        cells.join(ordered_sets, "node"), ["bucket", "low", "high"], bar
    )
    return stage(
        label_mapping.filter("src != dst").select("src", "dst", lit(1).alias("weight"))
    )


def _add_link_counts(
    rows: DataFrame,
    shingle_sets: DataFrame,
    ordered_sets: DataFrame,
    bar: Fraction,
    block_load: int,
) -> DataFrame:
    """Add `n_links` and `best_similarity` to the rows. Cells emit aggregates rather than pairs."""
    copy_counts = rows.groupBy(*SET_KEY).agg(F.count("*").alias("copies"))
    copy_counts = stage(
        shingle_sets.join(copy_counts, list(SET_KEY)).select(*SET_KEY, "node", "copies")
    )
    members = _explode_buckets(ordered_sets.withColumn("label", col("node")))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("sets"), (F.sum("load") > block_load).alias("is_split"))
        .filter("sets > 1")
    )
    flags = expr(f"IF(is_split AND NOT is_indexed, {_NOT_INDEXED}, 0)")
    candidates = stage(
        skew_safe_join(members, candidate_buckets, ["bucket"]).withColumn(
            "traits", flags
        )
    )
    weighted_sets = ordered_sets.join(copy_counts.select("node", "copies"), "node")
    cell_counts = map_groups(
        _assign_block_pairs(candidates, block_load).join(weighted_sets, "node"),
        ["bucket", "low", "high"],
        partial(_count_cell_links, bar),
        "node long, links long, similarity double",
    )
    totals = cell_counts.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("similarity").alias("similarity")
    )
    link_counts = stage(copy_counts.join(totals, "node", "left"))
    discard(candidates, copy_counts)
    return rows.join(link_counts, list(SET_KEY), "left").selectExpr(
        *rows.columns,
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "IF(copies > 1, 1D, similarity) AS best_similarity",
    )


def _explode_buckets(labeled_sets: DataFrame) -> DataFrame:
    """Return one row per set and `bucket`, with whether the set `is_indexed` in that bucket."""
    bucket = explode("buckets").alias("bucket")
    return (
        labeled_sets.select(
            "node", "label", "indexed_buckets", _estimate_set_cost(), bucket
        )
        .withColumn("is_indexed", array_contains("indexed_buckets", col("bucket")))
        .drop("indexed_buckets")
    )


def _assign_block_pairs(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate each bucket member to every cell (`low`, `high`) that includes its block."""
    block_counts = (
        members.groupBy("bucket", "traits")
        .agg(_num_blocks(F.sum("load"), block_load).alias("blocks"))
        .withColumn(
            "kinds",
            collect_list(struct("traits", "blocks")).over(Window.partitionBy("bucket")),
        )
    )

    def make_block_id(flags: Column, index: Column) -> Column:
        return 4 * index + flags

    def list_block_ids(group: Column) -> Column:
        indices = sequence(lit(0), group["blocks"] - 1)
        return transform(indices, lambda index: make_block_id(group["traits"], index))

    candidate_groups = F.filter(
        "kinds", lambda group: group["traits"].bitwiseAND(col("traits")) == 0
    )
    block_id = make_block_id(col("traits"), pmod(xxhash64("bucket", "node"), "blocks"))
    return (
        skew_safe_join(members, block_counts, ["bucket", "traits"])
        .withColumn(
            "other", explode(flatten(transform(candidate_groups, list_block_ids)))
        )
        .withColumns(
            {"low": least(block_id, "other"), "high": greatest(block_id, "other")}
        )
        .select(
            "bucket",
            "low",
            "high",
            block_id.alias("block"),
            "is_split",
            "node",
            "label",
        )
    )


def _cluster_cells(
    members: DataFrame, cell_keys: list[str], bar: Fraction
) -> DataFrame:
    """Map each label `src` to the representative label `dst` of its component within each cell."""
    projected = members.select(
        *cell_keys, "is_split", "commonness", "size", "label", "grams"
    )
    schema = "src long, dst long, is_split boolean"
    return map_groups(projected, cell_keys, partial(_cluster_cell, bar), schema)


def _cluster_cell(bar: Fraction, rows: pa.Table) -> Columns:
    rows = rows.sort_by([("commonness", "descending"), ("label", "ascending")])
    labels = rows["label"].to_pylist()
    grams = (set_grams.tolist() for set_grams in rows["grams"].to_numpy())
    tree = PrefixTree(bar)
    tree.add_all(map(OrderedSet, rows["size"].to_pylist(), labels, grams))
    labels, representatives = list(dict.fromkeys(labels)), {}
    return {
        "src": labels,
        "dst": [
            representatives.setdefault(tree.component(label), label) for label in labels
        ],
        "is_split": rows["is_split"][: len(labels)],
    }


def _count_cell_links(bar: Fraction, rows: pa.Table) -> Columns:
    """Count each set's links, weighted by the copy count of the linked set.

    A pair of sets may occur in many cells. To avoid double counting, its link is counted only in
    the lowest bucket that contains both sets and indexes either, in the cell for exactly their
    pair of blocks.
    """
    bucket, low, high = (rows[name][0].as_py() for name in ("bucket", "low", "high"))
    blocks = rows["block"].to_pylist()
    copy_counts = rows["copies"].to_pylist()
    buckets, indexed = (
        list(map(set, rows[n].to_pylist())) for n in ("buckets", "indexed_buckets")
    )
    grams = (set_grams.tolist() for set_grams in rows["grams"].to_numpy())
    members = map(OrderedSet, rows["size"].to_pylist(), count(), grams)
    link_counts, max_similarity = Counter(), Counter()
    for a, b, similarity in PrefixTree(bar).links(members):
        shared_buckets = buckets[a] & indexed[b] | buckets[b] & indexed[a]
        if {blocks[a], blocks[b]} == {low, high} and min(
            shared_buckets, default=None
        ) == bucket:
            for src, dst in ((a, b), (b, a)):
                link_counts[src] += copy_counts[dst]
                max_similarity[src] = max(max_similarity[src], similarity)
    return {
        "node": rows["node"].take(pa.array(list(link_counts), pa.int64())),
        "links": list(link_counts.values()),
        "similarity": [max_similarity[src] for src in link_counts],
    }


def _estimate_set_cost() -> Column:
    return (col("size") + _PER_SET_COST).alias("load")


def _num_blocks(total_cost: Column, block_load: int) -> Column:
    return ceil(total_cost / block_load)
