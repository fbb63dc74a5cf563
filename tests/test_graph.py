"""Test the graph algorithms and cell network plans against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from tests import brute_force
from tests.builders import make_df, collect_trips
from tests.comparing import assert_same_rows, rows_of
from tripgrid.graph import chunks
from tripgrid.graph.chunks import symmetrize_edges
from tripgrid.graph.communities import find_communities
from tripgrid.graph.components import with_component
from tripgrid.graph.matching import greedy_matching
from tripgrid.graph.pagerank import pagerank
from tripgrid.graph.paths import shortest_paths
from tripgrid.plans import geography
from tripgrid.scaling.settings import overriding
from tripgrid.sources.datasets import raw_trips


def make_edges_df(spark, edge_values: dict, column_ddl: str):
    rows = [(*edge, value) for edge, value in edge_values.items()]
    return make_df(spark, rows, f"source long, target long, {column_ddl}")


def random_edges(rng: Random, nodes: range, count: int) -> list[tuple]:
    return [tuple(rng.sample(nodes, 2)) for _ in range(count)]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_connected_components_with_long_chains_hub_and_isolated_nodes(spark, any_scale):
    rng = Random(3)
    edges = [
        *pairwise(range(-2000, 0)),
        *pairwise(rng.sample(range(3000), 3000)),
        *((5000, spoke) for spoke in range(5000, 8000)),
        *random_edges(rng, range(9000, 9900), 500),
    ]
    nodes = range(-2000, 10_000)
    actual_df = with_component(
        spark.range(nodes.start, nodes.stop).toDF("node"),
        make_df(spark, edges, "source long, target long"),
    ).drop("linked")
    assert brute_force.partition(
        rows_of(actual_df)
    ) == brute_force.connected_components(nodes, edges)


def test_shortest_paths_minimise_hops_and_distance_independently(spark, any_scale):
    rng = Random(4)
    lengths = {edge: rng.uniform(50, 900) for edge in random_edges(rng, range(420), 30)}
    lengths |= {edge: rng.choice([0.0, 1.5]) for edge in pairwise(range(400))} | {
        (7, 7): 0.0
    }
    actual_df = shortest_paths(
        make_edges_df(spark, lengths, "length double"),
        make_df(spark, [(5,)], "node long"),
    )
    hops = brute_force.shortest_distances(5, dict.fromkeys(lengths, 1))
    distances = brute_force.shortest_distances(5, lengths)
    assert_same_rows(
        actual_df, [(node, hops[node], float(distances[node])) for node in hops]
    )


def test_pagerank_with_dangling_nodes_self_loops_cycles_and_hub(spark, any_scale):
    rng = Random(5)
    weights = {edge: rng.randint(1, 9) for edge in random_edges(rng, range(40), 70)}
    weights |= {(spoke, 0): 1 for spoke in range(50, 90)}
    weights |= {(1, 1): 50, (95, 95): 1, (96, 97): 1, (97, 96): 1, (98, 96): 3}
    ranks = dict(rows_of(pagerank(make_edges_df(spark, weights, "weight long"))))
    assert ranks == pytest.approx(brute_force.pagerank(weights), rel=0.01)
    assert sum(ranks.values()) == pytest.approx(1)


def test_greedy_matching_equals_sequential_result_with_equal_cost_chain(
    spark, any_scale
):
    rng = Random(6)
    edges = (tuple(sorted(edge)) for edge in random_edges(rng, range(300), 900))
    costs = {edge: rng.randrange(5) for edge in edges}
    costs |= dict.fromkeys(pairwise(range(299, 700)), 9)
    with patch.object(chunks, "EDGES_PER_CHUNK", 300):
        actual_df = greedy_matching(
            symmetrize_edges(make_edges_df(spark, costs, "cost long"))
        )
    expected = brute_force.greedy_matching(
        (cost, *edge) for edge, cost in costs.items()
    )
    assert_same_rows(actual_df, expected)


def test_greedy_matching_splits_chunks_on_node_boundaries(spark):
    rng = Random(7)
    costs = {tuple(sorted(edge)): 0 for edge in random_edges(rng, range(60), 300)}
    small_batches = overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}
    )
    with small_batches, patch.object(chunks, "EDGES_PER_CHUNK", 150):
        actual_df = greedy_matching(
            symmetrize_edges(make_edges_df(spark, costs, "cost long"))
        )
    assert_same_rows(
        actual_df, brute_force.greedy_matching((0, *edge) for edge in costs)
    )


def test_find_communities_recovers_cliques_despite_poor_baseline(spark, any_scale):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    weights = {
        (a, b): 5 for nodes in cliques for a in nodes for b in nodes if a < b
    } | {(5, 10): 1}
    baseline = dict.fromkeys(range(3), 1) | dict.fromkeys([3, 4, 5, 10], 2)
    baseline |= dict.fromkeys(range(11, 16), 3) | dict.fromkeys(
        [*cliques[2], *cliques[3]], 4
    )
    actual_df = find_communities(
        make_edges_df(spark, weights, "weight long"),
        make_df(spark, list(baseline.items()), "node long, community long"),
    )
    assert brute_force.partition(rows_of(actual_df)) == set(map(frozenset, cliques))


def test_find_communities_merges_singletons_over_multiple_passes(spark):
    rng, num_nodes = Random(7), 256
    ring = {
        (node, (node + 1) % num_nodes): rng.randint(1, 5) for node in range(num_nodes)
    }
    singletons_df = spark.range(num_nodes).selectExpr("id AS node", "id AS community")
    actual_df = find_communities(
        make_edges_df(spark, ring, "weight long"), singletons_df, min_gain=1e-6
    )
    assert brute_force.modularity(ring, dict(rows_of(actual_df))) > 0.9


def test_find_communities_keeps_better_baseline_split_into_connected_components(spark):
    rings = {
        (start + n, start + (n + 1) % 200): 1 for start in (0, 200) for n in range(200)
    }
    baseline = {node: node % 200 // 20 for node in range(400)}
    actual_df = find_communities(
        make_edges_df(spark, rings, "weight long"),
        make_df(spark, list(baseline.items()), "node long, community long"),
        min_gain=1,
    )
    expected = brute_force.partition((node, node // 20) for node in baseline)
    assert brute_force.partition(rows_of(actual_df)) == expected


def test_cell_flow_rank(spark, data_dir):
    ranks = {
        row[:2]: row[2] for row in rows_of(geography.cell_flow_rank(spark, data_dir))
    }
    flows = brute_force.count_cell_flows(collect_trips(raw_trips(spark, data_dir)))
    assert ranks == pytest.approx(brute_force.pagerank(flows), rel=0.01)


def test_cell_reachability(spark, data_dir):
    flows = brute_force.count_cell_flows(collect_trips(raw_trips(spark, data_dir)))
    start_cell = brute_force.most_common_value(source for source, _ in flows.elements())
    lengths = {(a, b): brute_force.km(a[::-1], b[::-1]) for a, b in flows}
    hops = brute_force.shortest_distances(start_cell, dict.fromkeys(flows, 1))
    distances = brute_force.shortest_distances(start_cell, lengths)
    expected = [(*cell, hops[cell], float(distances[cell])) for cell in hops]
    assert_same_rows(geography.cell_reachability(spark, data_dir), expected)


def test_travel_zones_are_connected_with_modularity_at_least_region_baseline(
    spark, data_dir
):
    flows = Counter()
    regions_by_cell = defaultdict(list)
    for trip in brute_force.filter_complete_trips(
        collect_trips(raw_trips(spark, data_dir))
    ):
        edge = brute_force.cell(trip.origin), brute_force.cell(trip.destination)
        if edge[0] != edge[1]:
            flows[edge] += 1
            for endpoint in edge:
                regions_by_cell[endpoint].append(trip.region)
    baseline = {
        cell: brute_force.most_common_value(names)
        for cell, names in regions_by_cell.items()
    }

    zone_by_cell = {
        row[:2]: row[2:] for row in rows_of(geography.travel_zones(spark, data_dir))
    }
    zones = brute_force.partition(zone_by_cell.items())
    intra_zone_edges = [(a, b) for a, b in flows if zone_by_cell[a] == zone_by_cell[b]]
    assert zones == brute_force.connected_components(regions_by_cell, intra_zone_edges)
    assert all(zone_by_cell[min(zone)] == min(zone) for zone in zones)
    assert brute_force.modularity(flows, zone_by_cell) >= brute_force.modularity(
        flows, baseline
    )
