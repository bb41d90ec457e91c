"""Compare the graph algorithms with brute-force reference implementations."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from flagfall.operators.graphs import connected_components, page_rank, shortest_paths
from flagfall.reports import network
from flagfall.schemas import BIGINT, INT, schema
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import facts, make_df, trip


def make_edges_df(spark, edges, weight_col="weight"):
    rows = [
        {"src": src, "dst": dst, weight_col: weight}
        for (src, dst), weight in edges.items()
    ]
    return make_df(spark, rows, schema(src=INT, dst=INT, **{weight_col: BIGINT}))


def exact_ranks(edges):
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_separates_long_chain_star_and_ring(spark):
    chain = range(200)
    star = range(1_000, 1_300)
    ring = range(-9, -2)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_edges_df(spark, dict.fromkeys(edges, 1)))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(ring),
        set(chain),
        set(star),
    ]


def test_page_rank_handles_dangling_nodes_self_loops_and_closed_cycles(spark):
    rng = Random(3)
    edges = {
        (rng.randrange(12), rng.randrange(15)): rng.randint(1, 50) for _ in range(60)
    }
    edges |= {(20, 20): 4, (21, 22): 1, (22, 21): 1, (23, 21): 1}
    assert dict(collect_rows(page_rank(make_edges_df(spark, edges)))) == pytest.approx(
        exact_ranks(edges), abs=1e-10
    )


def test_flow_rank_counts_intra_zone_trips_and_skips_null_zones(spark):
    routes = [(1, 1), (1, 2), (1, 2), (2, 3), (None, 4), (1, None)]
    ranked = network.flow_rank(
        facts(spark, [trip(PULocationID=src, DOLocationID=dst) for src, dst in routes])
    )
    scores = exact_ranks({(1, 1): 1, (1, 2): 2, (2, 3): 1})
    assert_same_rows(
        ranked, [(1, scores[1], 1, 3), (2, scores[2], 2, 1), (3, scores[3], 1, 0)]
    )


def test_shortest_paths_minimizes_cost_then_hop_count(spark):
    rng = Random(5)
    edges = {tuple(rng.sample(range(10), 2)): rng.randint(1, 4) for _ in range(25)}
    edges |= {(node, node + 1): 1 for node in range(9, 30)}
    best_paths = {pair: (cost, 1) for pair, cost in edges.items()}
    for via, src, dst in product(range(31), repeat=3):
        if src != dst and (src, via) in best_paths and (via, dst) in best_paths:
            candidate = tuple(
                map(sum, zip(best_paths[src, via], best_paths[via, dst], strict=True))
            )
            best_paths[src, dst] = min(best_paths.get((src, dst), candidate), candidate)
    expected = [(*pair, *path, edges.get(pair)) for pair, path in best_paths.items()]
    assert_same_rows(shortest_paths(make_edges_df(spark, edges, "cost")), expected)


def test_fastest_paths_sums_lower_medians_of_routes_with_at_least_three_trips(spark):
    durations = {
        (1, 2): [100, 200, 300, 400],
        (2, 3): [50] * 3,
        (1, 3): [900] * 3,
        (3, 4): [10] * 2,
        (3, 3): [5] * 3,
    }
    rows = [
        trip(seconds=seconds, PULocationID=src, DOLocationID=dst)
        for (src, dst), route_durations in durations.items()
        for seconds in route_durations
    ]
    expected = [(1, 2, 200, 1, 200), (2, 3, 50, 1, 50), (1, 3, 250, 2, 900)]
    assert_same_rows(network.fastest_paths(facts(spark, rows)), expected)
