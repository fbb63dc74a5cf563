"""Brute-force reference implementations for verifying the library's results."""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from tests.builders import Trip


def km(start, end):
    """Return the haversine distance in km between ``(lon, lat)`` points or arrays of points."""
    sin_squared = np.sin(np.radians(np.subtract(end, start)) / 2) ** 2
    start, end = np.radians(start), np.radians(end)
    haversine = (
        sin_squared[..., 1]
        + np.cos(start[..., 1]) * np.cos(end[..., 1]) * sin_squared[..., 0]
    )
    return 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def rounded(degrees: float) -> float:
    """Round a coordinate's decimal representation to one place, with ties away from zero."""
    return float(Decimal(repr(degrees)).quantize(Decimal("0.1"), ROUND_HALF_UP)) + 0.0


def cell(point: tuple) -> tuple:
    """Return a point's grid cell as ``(latitude, longitude)``."""
    return rounded(point[1]), rounded(point[0])


def is_complete(point: tuple | None) -> bool:
    """Return whether a point and both of its coordinates are non-null."""
    return point is not None and None not in point


def filter_complete_trips(trips: Iterable[Trip]) -> list[Trip]:
    """Return the trips whose origin and destination coordinates are all non-null."""
    return [
        trip
        for trip in trips
        if is_complete(trip.origin) and is_complete(trip.destination)
    ]


def time_of_day(trip: Trip) -> str:
    """Return a trip's time-of-day bucket."""
    hour = trip.time.hour if trip.time else 0
    return (
        "Morning"
        if hour in range(5, 12)
        else "Afternoon" if hour in range(12, 19) else "Night"
    )


def lower_median(values: Iterable[float]) -> float:
    """Return the ceil(n/2)-th smallest of n values."""
    sorted_values = sorted(values)
    return sorted_values[(len(sorted_values) - 1) // 2]


def most_common_value(values: Iterable):
    """Return the mode, breaking ties by smallest value with nulls last."""
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value is None, value))


def count_cell_flows(trips: Iterable[Trip]) -> Counter:
    """Count trips by origin cell and destination cell."""
    return Counter(
        (cell(trip.origin), cell(trip.destination))
        for trip in filter_complete_trips(trips)
    )


def find_nearby_pairs(
    trips: Sequence[Trip], max_metres: float, max_seconds: float
) -> list[tuple[int, int]]:
    """Return index pairs ``(i, j)``, ``i < j``, of trips within the distance and time limits."""
    times = np.array([trip.time for trip in trips], "datetime64[us]").astype(np.int64)
    endpoints = np.array([(trip.origin, trip.destination) for trip in trips])
    left, right = np.nonzero(
        np.triu(np.abs(times[:, None] - times) <= max_seconds * 1e6, 1)
    )
    is_nearby = (km(endpoints[left], endpoints[right]) <= max_metres / 1000).all(axis=1)
    return list(zip(left[is_nearby].tolist(), right[is_nearby].tolist()))


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        smaller, larger = sorted([components[source], components[target]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(component): component for component in components.values()
        }.values()
    }


def partition(node_labels: Iterable[tuple]) -> set[frozenset]:
    """Group ``(node, label)`` rows into one set of nodes per label."""
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def greedy_matching(edges: Iterable[tuple]) -> list[tuple]:
    """Return a greedy matching of ``(cost, min_node, max_node)`` edges in ascending order."""
    matching, matched_nodes = [], set()
    for edge in sorted(edges):
        if matched_nodes.isdisjoint(edge[1:]):
            matching.append(edge)
            matched_nodes.update(edge[1:])
    return matching


def shortest_distances(start: Hashable, edge_lengths: dict[tuple, float]) -> dict:
    """Return shortest-path distances from ``start`` in a directed graph (Dijkstra's algorithm)."""
    adjacency = defaultdict(list)
    for (source, target), length in edge_lengths.items():
        adjacency[source].append((length, target))
    distances, queue = {}, [(0, start)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for length, target in adjacency[node]:
                heapq.heappush(queue, (distance + length, target))
    return distances


def pagerank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[source], index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = damping * transitions / transitions.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(index)
    return dict(zip(index, np.linalg.matrix_power(transitions, 256)[0]))


def modularity(weights: dict[tuple, int], zone_by_node: dict) -> float:
    """Return the modularity of an undirected graph partitioned into zones."""
    total_weight = sum(weights.values())
    internal_weight = 0
    zone_degrees = Counter()
    for (source, target), weight in weights.items():
        internal_weight += weight * (zone_by_node[source] == zone_by_node[target])
        zone_degrees[zone_by_node[source]] += weight
        zone_degrees[zone_by_node[target]] += weight
    return internal_weight / total_weight - math.fsum(
        (degree / (2 * total_weight)) ** 2 for degree in zone_degrees.values()
    )
