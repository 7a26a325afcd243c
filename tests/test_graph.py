"""Test graph algorithms against sequential implementations on graphs with hubs and long chains."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise
from random import Random
from unittest.mock import patch

import pytest

from pegledger.analytics.balances_sql import COIN_MOVEMENTS
from pegledger.graph import rank, taint, tracing
from pegledger.graph.groups import (
    address_communities,
    detect_communities,
    connected_components,
)
from pegledger.graph.lineage import funding_lineage, trace_to_roots
from pegledger.graph.network import build_send_edges, to_undirected
from pegledger.graph.network_sql import SEND_EDGES
from pegledger.graph.rank import page_rank
from pegledger.graph.taint import compute_taint_shares, tainted_balance_shares
from pegledger.graph.tracing import compute_temporal_reachability
from pegledger.sources import Sources
from tests.compare import create_df, plan_of, rows, sql_rows
from tests.ledger import ANN, BOB, CAT, DAN, FOREIGN_ADDRESS, coin


def edges(spark, pairs):
    return create_df(
        spark, [(*pair, 1) for pair in pairs], "src string, dst string, weight bigint"
    )


def test_connected_components_handles_long_chain_and_hub(spread_spark):
    chain = [f"c{i:03d}" for i in range(300)]
    spokes = [f"s{i:03d}" for i in range(100)]
    edges_df = to_undirected(
        edges(spread_spark, [*pairwise(chain), *(("x", s) for s in spokes)])
    )
    expected = [(node, "c000", 300) for node in chain] + [
        (n, "s000", 101) for n in [*spokes, "x"]
    ]
    assert rows(connected_components(edges_df)) == expected


def test_community_detection_recovers_cliques_connected_by_hub(spread_spark):
    cliques = [[f"{prefix}{i}" for i in range(8)] for prefix in "abcde"]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    hub_edges = [("hub", member) for clique in cliques for member in clique[:3]]
    edges_df = to_undirected(edges(spread_spark, clique_edges + hub_edges))
    group = dict(rows(detect_communities(edges_df), "node", "group_id"))
    assert all(group[member] == clique[0] for clique in cliques for member in clique)


def test_increasing_weight_chain_merges_until_no_modularity_gain(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}", i + 1) for i in range(999)]
    edges_df = to_undirected(
        create_df(spark, chain, "src string, dst string, weight bigint")
    )
    group = dict(rows(detect_communities(edges_df), "node", "group_id"))
    volume = Counter()
    for src, dst, weight in chain:
        volume.update({group[src]: weight})
        volume.update({group[dst]: weight})
    cut_edges = [
        (group[src], group[dst], w) for src, dst, w in chain if group[src] != group[dst]
    ]
    assert cut_edges and all(
        w * volume.total() <= volume[a] * volume[b] for a, b, w in cut_edges
    )


def test_sample_communities_have_high_modularity(spark, sample_dir):
    result = rows(address_communities(spark, sample_dir))
    sends = sql_rows(SEND_EDGES, sample_dir)
    community = {address: community_id for address, community_id, *_ in result}
    volume = Counter()
    internal_weight = 0
    total = sum(weight for *_, weight in sends)
    for src, dst, weight in sends:
        volume.update({community[src]: weight})
        volume.update({community[dst]: weight})
        internal_weight += weight * (community[src] == community[dst])
    assert len(result) == len({address for *pair, _ in sends for address in pair})
    assert sum(count * share for *_, count, share in result) == pytest.approx(
        2 * internal_weight
    )
    assert (
        internal_weight / total
        - sum((vol / (2 * total)) ** 2 for vol in volume.values())
        > 0.4
    )


def test_page_rank_matches_reference_when_hub_is_sharded(spread_spark):
    rng = Random(1)
    pairs = {("hub", f"n{i}") for i in range(30)}
    pairs |= {
        (f"n{rng.randrange(20)}", rng.choice(["hub", "n25", "n29"])) for _ in range(30)
    }
    nodes = {node for pair in pairs for node in pair}
    out_deg = Counter(src for src, _ in pairs)
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_share = sum(score[node] for node in nodes - set(out_deg)) / len(nodes)
        inflow = {
            node: sum(score[s] / out_deg[s] for s, d in pairs if d == node)
            for node in nodes
        }
        score = {
            node: 0.15 / len(nodes) + 0.85 * (inflow[node] + dangling_share)
            for node in nodes
        }
    ranked = page_rank(edges(spread_spark, pairs), iterations=4, edges_per_shard=4)
    assert dict(rows(ranked)) == pytest.approx(score, rel=1e-12)


def test_page_rank_does_not_broadcast_scores_or_edges(spark):
    ring = [(f"n{i}", f"n{(i + 1) % 10}") for i in range(10)]
    with patch.object(
        rank, "materialize_with", wraps=rank.materialize_with
    ) as materialize_spy:
        ranked = page_rank(edges(spark, ring), iterations=3)
    steps = [call.args[0] for call in materialize_spy.call_args_list]
    assert len(steps) == 5 and not any(
        "Broadcast" in plan_of(step) for step in [*steps, ranked]
    )
    assert dict(rows(ranked)) == pytest.approx(
        {node: 0.1 for node, _ in ring}, rel=1e-12
    )


def test_build_send_edges_does_not_broadcast(spark, sample_dir):
    assert "Broadcast" not in plan_of(build_send_edges(Sources(spark, sample_dir)))


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    transfers = [("o", "a", 1), ("a", "b", 2), ("o", "b", 9), ("b", "c", 3)]
    transfers += [("c", "d", 3), ("b", "o", 4)]
    reachable = compute_temporal_reachability(
        create_df(
            spark, transfers, "sender string, receiver string, block_timestamp int"
        ),
        create_df(spark, [("o",)], "address string"),
    )
    assert rows(reachable) == [("a", 1, 1), ("b", 2, 1), ("c", 3, 3)]


def test_temporal_reachability_matches_hop_by_hop_reference(spread_spark):
    rng = Random(5)
    nodes = [*(f"n{i}" for i in range(60)), *["hub"] * 6]
    transfers = [(*rng.choices(nodes, k=2), rng.randrange(40)) for _ in range(260)]
    transfers += [*transfers[:30], ("n0", "n1", 0), ("n0", "hub", 25)]
    reached_at, min_hops = {"n0": -1}, {}
    for hops in range(1, 41):
        for _, receiver, ts in [
            row for row in transfers if reached_at.get(row[0], 99) < row[2]
        ]:
            reached_at[receiver] = min(reached_at.get(receiver, ts), ts)
            min_hops.setdefault(receiver, hops)
    expected = sorted((n, ts, min_hops[n]) for n, ts in reached_at.items() if n != "n0")
    assert max(hops for *_, hops in expected) > 3
    reachable = compute_temporal_reachability(
        create_df(
            spread_spark,
            transfers,
            "sender string, receiver string, block_timestamp int",
        ),
        create_df(spread_spark, [("n0",)], "address string"),
    )
    assert rows(reachable) == expected


def test_long_path_does_not_rematerialize_high_fanout_first_hop(spark):
    fanout = [("n0", f"leaf{i}", 1) for i in range(200)]
    path = [(f"n{i}", f"n{i + 1}", i + 1) for i in range(10)]
    original_materialize = tracing.materialize_with
    row_counts = []

    def materialize_and_count(df, **metrics):
        materialized, observed_metrics = original_materialize(df, **metrics)
        if dict(materialized.dtypes)["reached_at"] == "int":
            row_counts.append(materialized.count())
        return materialized, observed_metrics

    with patch.object(tracing, "materialize_with", materialize_and_count):
        reachable = compute_temporal_reachability(
            create_df(
                spark,
                fanout + path,
                "sender string, receiver string, block_timestamp int",
            ),
            create_df(spark, [("n0",)], "address string"),
        )
    assert rows(reachable) == sorted(
        (receiver, ts, ts) for _, receiver, ts in fanout + path
    )
    assert sum(row_counts) < 2 * len(fanout)


def compute_taint_sequentially(movements, flagged) -> dict[str, float]:
    """Replay (block_height, tx_id, address, change) in order, propagating taint pro rata per tx."""
    balance = defaultdict(int)
    share = defaultdict(float)
    ordered = sorted(
        (height, tx or "", addr, int(delta)) for height, tx, addr, delta in movements
    )
    for _, tx_movements in groupby(ordered, key=lambda movement: movement[:2]):
        net = defaultdict(int)
        for *_, address, delta in tx_movements:
            net[address] += delta
        debits = {address: -delta for address, delta in net.items() if delta < 0}
        tainted = sum(
            (
                amount
                if address in flagged
                else min(amount, max(balance[address], 0)) * share[address]
            )
            for address, amount in debits.items()
        )
        total = max(
            sum(debits.values()), sum(delta for delta in net.values() if delta > 0)
        )
        for address, delta in net.items():
            if delta > 0:
                bal = max(balance[address], 0)
                share[address] = (bal * share[address] + delta * tainted / total) / (
                    bal + delta
                )
            balance[address] += delta
    return {
        a: 1.0 if a in flagged else share[a] * (bal > 0) for a, bal in balance.items()
    }


def test_taint_propagates_pro_rata_in_chronological_order(spark, ledger):
    payments = [(None, BOB, 300), (BOB, DAN, 100), (ANN, BOB, 200)]
    payments += [(BOB, CAT, 100), (None, CAT, 100)]
    for day, (spender, receiver, amount) in enumerate(payments, start=1):
        ledger.tx(f"2025-03-0{day}").move(spender, receiver, f"{amount}uusdc")
    ledger.tx("2025-03-09", code=5).move(ANN, DAN, "500uusdc")
    result = rows(tainted_balance_shares(spark, ledger.label(ANN, "farm").write()))
    assert [row[:3] for row in result] == [
        (ANN, True, -200),
        (BOB, False, 300),
        (CAT, False, 200),
        (DAN, False, 100),
    ]
    assert [row[3] for row in result] == pytest.approx([0, 150, 50, 0])


def test_taint_matches_sequential_replay_on_sample_data(spark, sample_dir):
    movements_query = f"""
        SELECT block_height, coalesce(printf('%020d', tx_position), 'z') || tx_id, address, change
        FROM ({COIN_MOVEMENTS})
        LEFT JOIN (SELECT DISTINCT tx_id, block_height, tx_position FROM tx_positions)
        USING (tx_id, block_height)"""
    flagged = sql_rows(
        "SELECT address FROM address_labels WHERE kind = 'farm'", sample_dir
    )
    expected = compute_taint_sequentially(
        sql_rows(f"{movements_query} WHERE denom = 'uusdc'", sample_dir),
        {a for (a,) in flagged},
    )
    shares = dict(
        rows(tainted_balance_shares(spark, sample_dir), "address", "tainted_share")
    )
    assert shares == pytest.approx(expected, abs=1e-9)


def test_taint_propagates_through_repeatedly_drained_hub(spread_spark):
    rng, movements, balance = Random(2), [], 0
    for height in range(600):
        if balance and rng.random() < 0.4:
            payer = "hub"
            payee = f"out{height}"
            amount = rng.choice([balance, balance // 2 + 1])
        else:
            payer = rng.choice(["bad", "good"])
            payee = "hub"
            amount = rng.randrange(2, 99)
        balance += amount if payee == "hub" else -amount
        movements += [(height, None, payer, -amount), (height, None, payee, amount)]
    assert_taint_matches_replay(spread_spark, movements)


def assert_taint_matches_replay(spark, movements, **options):
    shares = compute_taint_shares(
        create_df(
            spark,
            movements,
            "block_height int, tx_id string, address string, change int",
        ),
        create_df(spark, [("bad",)], "address string"),
        **options,
    )
    expected = compute_taint_sequentially(movements, {"bad"})
    assert dict(rows(shares, "address", "tainted_share")) == pytest.approx(
        expected, abs=1e-9
    )


def test_taint_iteration_count_is_bounded_for_cyclic_payments(spark):
    payments = [
        ("bad", "a", 500),
        ("good", "b", 300),
        *[("a", "b", 450), ("b", "a", 450)] * 500,
    ]
    movements = [
        (height, None, address, delta)
        for height, (payer, payee, amount) in enumerate(payments)
        for address, delta in ((payer, -amount), (payee, amount))
    ]
    with patch.object(
        taint, "materialize_with", wraps=taint.materialize_with
    ) as materialize_spy:
        assert_taint_matches_replay(spark, movements)
    assert materialize_spy.call_count <= spark.sparkContext.defaultParallelism + 1


def test_taint_propagates_through_transaction_spanning_multiple_periods(spread_spark):
    savers = [f"saver{i}" for i in range(100)]
    movements = [(1, "t", "bad", -500), *((1, "t", saver, 10) for saver in savers)]
    movements += [(2, "u", saver, -7) for saver in savers] + [(2, "u", "sink", 700)]
    assert_taint_matches_replay(spread_spark, movements, movements_per_period=20)


def test_taint_orders_transactions_by_position_within_block(spark, ledger):
    for tx_id, position, payer, payee in (("a", 9, BOB, CAT), ("b", 4, ANN, BOB)):
        tx = ledger.tx("2025-03-01", tx_id=tx_id).move(payer, payee, "10uusdc")
        ledger.rows["tx_positions"].append({**tx.header, "tx_position": position})
    shares = tainted_balance_shares(spark, ledger.label(ANN, "farm").write())
    assert rows(shares, "address", "tainted_share") == [(ANN, 1), (BOB, 0), (CAT, 1)]


def test_lineage_follows_only_funders_funded_strictly_earlier(spark, ledger):
    ledger.tx("2025-03-01", code=5).send(DAN, ANN, coin(1))
    ledger.tx("2025-03-01").send(ANN, ANN, coin(1)).bridge("", ANN, 1).bridge(
        None, ANN, 1
    )
    ledger.tx("2025-03-02").bridge(FOREIGN_ADDRESS, ANN, 1).bridge(ANN, "osmo1out", 1)
    ledger.tx("2025-03-03").send(ANN, BOB, coin(1, "agilt")).send(BOB, CAT, coin(1))
    ledger.tx("2025-03-04").send(CAT, DAN, coin(1)).send(DAN, BOB, coin(1))
    lineage = funding_lineage(spark, ledger.write())
    assert rows(lineage, "address", "funder", "root", "depth", "family_size") == [
        (ANN, FOREIGN_ADDRESS, FOREIGN_ADDRESS, 1, 2),
        (BOB, ANN, FOREIGN_ADDRESS, 2, 2),
        (CAT, BOB, BOB, 1, 2),
        (DAN, CAT, BOB, 2, 2),
    ]


def test_long_funding_chain_is_traced_to_root(spread_spark):
    chain = [(f"n{i + 1:04d}", f"n{i:04d}", i) for i in range(1000)]
    fundings = create_df(
        spread_spark, chain, "address string, funder string, funded_at int"
    )
    lineage = trace_to_roots(fundings)
    assert rows(lineage, "root", "depth") == [
        ("n0000", depth) for depth in range(1, 1001)
    ]
