"""Tests for graph algorithms against exact solutions, on long chains, and with and without broadcast joins."""

import itertools
from collections import Counter

import numpy as np
import pytest

from skyledger.operators.execution import BROADCAST_LIMIT_KEY
from skyledger.operators.graph.communities import detect_communities
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.pagerank import pagerank
from skyledger.operators.graph.paths import (
    earliest_arrivals,
    count_reachable_by_hops,
    shortest_paths,
)
from skyledger.plans.network.routes import airport_communities, airport_pagerank
from tests.support import group_rows, read_sample_rows, to_sorted_tuples


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_LIMIT_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def count_flights_by_route(data_dir: str) -> Counter:
    flown = (
        row for row in read_sample_rows(data_dir, "flights") if row["cancelled"] != 1
    )
    routes = (
        (row["origin"].upper(), row["dest"].upper())
        for row in flown
        if None not in (row["origin"], row["dest"])
    )
    return Counter((src, dst) for src, dst in routes if src != dst)


def exact_pagerank(weights: dict) -> dict:
    nodes = sorted(set(itertools.chain(*weights)))
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    coefficients = (
        np.eye(len(nodes)) - 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    )
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes))),
            strict=True,
        )
    )


def weighted_edges(spark, weights: dict):
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "src int, dst int, weight int",
    )


def test_airport_pagerank_matches_exact_solution(spark, data):
    route_counts = count_flights_by_route(data)
    scores = airport_pagerank(spark, data).collect()
    assert {row.airport_code: row.score for row in scores} == pytest.approx(
        exact_pagerank(route_counts), rel=1e-8
    )
    for row in scores:
        assert row.departures == sum(
            count for (src, _), count in route_counts.items() if src == row.airport_code
        )


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 2): 1},
        {(1, 2): 1, (2, 1): 1, (3, 1): 5},
        {(n, n + 1): 1 for n in range(14)},
    ],
    ids=["dead end", "two-cycle", "chain"],
)
def test_pagerank_converges_on_degenerate_graphs(spark, weights):
    assert dict(pagerank(weighted_edges(spark, weights)).collect()) == pytest.approx(
        exact_pagerank(weights), rel=1e-8
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = itertools.pairwise(np.random.default_rng(1).permutation(200).tolist())
    edges_df = spark.createDataFrame(
        [*chain, *((spoke, 999) for spoke in range(500, 800))], "src int, dst int"
    )
    assert Counter(
        row.component for row in connected_components(edges_df).collect()
    ) == {0: 200, 500: 301}


def test_hop_counts_support_more_sources_than_bitmask_width(spark, no_broadcasts):
    spokes = range(1, 131)
    rows = [("g", *edge) for n in spokes for edge in ((0, n), (n, 0))]
    edges_df = spark.createDataFrame(rows, "g string, src int, dst int")
    expected = [
        ("g", 0, 1, 130),
        *(
            ("g", n, *hops_and_count)
            for n in spokes
            for hops_and_count in ((1, 1), (2, 129))
        ),
    ]
    assert to_sorted_tuples(count_reachable_by_hops(edges_df, ["g"])) == expected


def test_shortest_paths_minimize_distance_then_hop_count(spark, no_broadcasts):
    rows = [*((n, n + 1, 1) for n in range(10)), (0, 10, 11), (0, 2, 2), (10, 0, 1)]
    paths_df = shortest_paths(
        spark.createDataFrame(rows, "src int, dst int, length int")
    )
    assert paths_df.count() == 11 * 10
    assert to_sorted_tuples(paths_df.filter("source = 0")) == [
        (0, n, n, max(n - 1, 1)) for n in range(1, 11)
    ]


def test_earliest_arrivals_prefer_later_nonstop_that_makes_same_connection(
    spark, no_broadcasts
):
    legs = [
        ("S", "A", 0, 50),
        ("A", "B", 95, 150),
        ("S", "B", 100, 200),
        ("B", "C", 245, 300),
        ("B", "D", 194, 250),
    ]
    legs_df = spark.createDataFrame(
        legs, "src string, dst string, departs int, arrives int"
    )
    assert to_sorted_tuples(earliest_arrivals(legs_df, "S", 45, [])) == [
        ("A", 50, 1),
        ("B", 150, 2),
        ("C", 300, 2),
    ]


def test_detects_planted_communities(spark):
    groups = [
        tuple(range(start, start + size)) for start, size in ((0, 5), (10, 6), (20, 4))
    ]
    weights = {
        edge: 10 for group in groups for edge in itertools.combinations(group, 2)
    } | {(0, 10): 3, (11, 20): 3}
    communities = group_rows(
        detect_communities(weighted_edges(spark, weights)).collect(), "community"
    )
    assert (
        sorted(
            tuple(sorted(row.node for row in members))
            for members in communities.values()
        )
        == groups
    )


def test_airport_communities_have_high_internal_share_and_modularity(spark, sample):
    route_counts = count_flights_by_route(sample)
    airports = airport_communities(spark, sample).collect()
    membership = {row.airport_code: row.community for row in airports}
    assert sorted(row.airport_code for row in airports) == sorted(
        set(itertools.chain(*route_counts))
    )

    degree, internal_degree = Counter(), Counter()
    for (src, dst), flight_count in route_counts.items():
        for airport in (src, dst):
            degree[membership[airport]] += flight_count
            internal_degree[membership[airport]] += flight_count * (
                membership[src] == membership[dst]
            )
    for row in airports:
        assert (
            0.5
            < row.internal_share
            == pytest.approx(internal_degree[row.community] / degree[row.community])
        )
    modularity = sum(
        internal_degree[c] / degree.total() - (degree[c] / degree.total()) ** 2
        for c in internal_degree
    )
    assert modularity > 0.3
