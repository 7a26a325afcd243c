"""Fund tracing: find the addresses that USDC from flagged addresses could have reached."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, octet_length, pmod

from pegledger.analytics.transfers import get_settled_transfers
from pegledger.chain import USDC_DENOM
from pegledger.functions.addresses import differ
from pegledger.operators.joins import bloom_prefilter, union_all
from pegledger.sources import Sources
from pegledger.storage.scratch import discard, materialize, materialize_with

_BUCKETS = 4096
_MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_RUNS_PER_MERGE = 4


def get_flagged_addresses(sources: Sources, kind: str) -> DataFrame:
    """Return each `address` that analysts have labelled as `kind`."""
    return sources.read("address_labels").filter(col("kind") == kind).select("address")


def compute_temporal_reachability(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find addresses reachable from an origin along edges with strictly increasing timestamps.

    After iteration k, each address has its earliest arrival time within k hops. The iteration in
    which it first appears is therefore its `fewest_hops`, and only addresses whose arrival time
    just improved form the next frontier. The search stops when the frontier is empty.

    Each edge is traversed at most once overall. Edges are stored sorted by sender hash bucket, so
    a small frontier reads only the data for its own buckets. Each iteration shuffles only the
    addresses it reaches and materializes only those it improves.
    """
    sort_keys = ("bucket", "block_timestamp", "receiver")
    edges = materialize(
        edges.filter(differ("sender", "receiver"))
        .join(origins.toDF("receiver"), "receiver", "left_anti")
        .select(
            "sender",
            "receiver",
            "block_timestamp",
            _hash_bucket("sender").alias("bucket"),
        )
        .distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    next_edges = edges.join(origins.toDF("sender"), "sender", "left_semi")
    visited = _ArrivalStore()
    for hops in count(1):
        arrivals = next_edges.selectExpr(
            "receiver AS address",
            "block_timestamp AS reached_at",
            f"{hops} AS fewest_hops",
        )
        prev_arrival = expr(
            f"min(reached_at) FILTER (WHERE fewest_hops < {hops}) AS reached_before"
        )
        is_improved = expr(f"fewest_hops = {hops} OR NOT reached_before <=> reached_at")
        frontier, metrics = materialize_with(
            _get_earliest_arrivals(
                [arrivals, *visited.among(arrivals)], prev_arrival
            ).filter(is_improved),
            rows=F.count("*"),
            bytes=F.sum(octet_length("address") + _ROW_OVERHEAD_BYTES),
            buckets=collect_set(_hash_bucket("address")),
        )
        visited.add(frontier, metrics["rows"])
        if not metrics["rows"]:
            discard(edges)
            return visited.all()
        senders = frontier.withColumnRenamed("address", "sender")
        if metrics["bytes"] <= _MAX_BROADCAST_BYTES:
            senders = broadcast(senders)
        next_edges = _get_newly_reachable_steps(edges, senders, metrics["buckets"])


def fund_tracing(spark: SparkSession, source_dir: str, kind: str = "farm") -> DataFrame:
    """Return the earliest arrival and fewest hops for USDC sent from addresses labelled `kind`."""
    sources = Sources(spark, source_dir)
    sends = get_settled_transfers(sources, [USDC_DENOM], ["send"])
    return compute_temporal_reachability(sends, get_flagged_addresses(sources, kind))


class _ArrivalStore:
    """Arrivals from all iterations so far, kept in materialized runs with size-tiered compaction.

    This keeps both the number of runs and the number of rewrites per row logarithmic.
    """

    def __init__(self):
        self._runs: list[DataFrame] = []
        self._sizes: list[int] = []

    def add(self, frontier: DataFrame, rows: int) -> None:
        """Add an iteration's materialized frontier, which stays readable until the next call."""
        num_runs = 1
        while num_runs < len(self._runs) and self._sizes[-num_runs - 1] <= 2 * sum(
            self._sizes[-num_runs:]
        ):
            num_runs += 1
        if num_runs >= _RUNS_PER_MERGE:
            merged, metrics = materialize_with(
                _get_earliest_arrivals(self._runs[-num_runs:]), rows=F.count("*")
            )
            discard(*self._runs[-num_runs:])
            self._runs[-num_runs:], self._sizes[-num_runs:] = [merged], [
                metrics["rows"]
            ]
        self._runs.append(frontier)
        self._sizes.append(rows)

    def among(self, arrivals: DataFrame) -> list[DataFrame]:
        """Return stored rows for the addresses in `arrivals`, plus Bloom filter false positives."""
        return (
            [bloom_prefilter(union_all(self._runs), arrivals, ["address"])]
            if self._runs
            else []
        )

    def all(self) -> DataFrame:
        """Merge all runs into one row per address."""
        return _get_earliest_arrivals(self._runs)


def _get_earliest_arrivals(
    arrivals: Sequence[DataFrame], *extra_aggs: Column
) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("reached_at", "fewest_hops"))
    return union_all(arrivals).groupBy("address").agg(*min_aggs, *extra_aggs)


def _get_newly_reachable_steps(
    edges: DataFrame, senders: DataFrame, buckets: Sequence[int]
) -> DataFrame:
    """Return the edges that become traversable with the senders' improved arrival times."""
    return (
        edges.filter(f"bucket IN ({', '.join(map(str, buckets))})")
        .join(senders, "sender")
        .filter("block_timestamp > reached_at")
        .filter("reached_before IS NULL OR block_timestamp <= reached_before")
    )


def _hash_bucket(address: str) -> Column:
    return pmod(F.hash(address), _BUCKETS)
