"""Parallel greedy matching that gives the same result as the sequential algorithm.

An edge that ranks first for both of its endpoints is always in the matching. Repeatedly selecting
such edges, in any order, produces the same matching as processing all edges in rank order.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.chunks import Arrays, map_node_chunks, index_nodes
from tripgrid.scaling.ragged import concat_ranges, run_offsets
from tripgrid.scaling.workspace import checkpoint, checkpoint_and_count

_PAIR_SCHEMA = "cost long, smaller long, greater long"


def greedy_matching(edges: DataFrame, locality: Sequence[str] = ()) -> DataFrame:
    """Select edges between unmatched nodes by ascending ``cost``, ``smaller`` and ``greater``.

    ``edges`` must list each edge in both directions, with an integer cost. The ``locality`` columns
    describe the ``source`` node; colocating neighbours by them reduces the number of iterations.

    An aggregation finds the mutual best edges, which resolves most nodes. Each task then matches
    the remaining nodes within its chunks. The two steps alternate until no edges remain.
    """
    edges, remaining = checkpoint_and_count(edges)
    matches = []
    while remaining or not matches:
        if len(matches) % 2:
            pairs = map_node_chunks(
                edges, remaining, locality, _match_chunk, _PAIR_SCHEMA
            )
        else:
            pairs = _find_mutual_best_edges(edges)
        matches.append(checkpoint(pairs))
        edges, remaining = checkpoint_and_count(
            drop_matched(
                drop_matched(edges, matches[-1], "source"), matches[-1], "target"
            )
        )
    return reduce(DataFrame.unionByName, matches)


def drop_matched(df: DataFrame, pairs: DataFrame, node_col: str) -> DataFrame:
    """Drop rows whose ``node_col`` value is an endpoint of a matched pair."""
    matched = pairs.select(F.explode(F.array("smaller", "greater")).alias(node_col))
    return df.join(matched, node_col, "anti")


def find_guaranteed_matches(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> np.ndarray:
    """Return a boolean mask of the edges guaranteed to be in the greedy matching.

    Edges must be sorted by source and then by preference, and must include all edges of each source
    node. For each pair, only the edge from the smaller node is marked.
    """
    offsets = np.searchsorted(sources, np.arange(node_count + 1))
    is_unmatched = np.ones(node_count, bool)
    preferred = np.full(node_count, -1)

    def get_candidate_edges(nodes: np.ndarray) -> np.ndarray:
        edges = concat_ranges(offsets[nodes], offsets[nodes + 1] - offsets[nodes])
        return edges[is_unmatched[targets[edges]]]

    active_nodes = np.arange(node_count)
    while len(active_nodes):
        edges = get_candidate_edges(active_nodes)
        best_edges = edges[run_offsets(sources[edges])[:-1]]
        preferred[sources[best_edges]] = targets[best_edges]
        mutual_edges = best_edges[preferred[targets[best_edges]] == sources[best_edges]]
        matched = np.union1d(sources[mutual_edges], targets[mutual_edges])
        is_unmatched[matched] = False
        stale_edges = get_candidate_edges(matched)
        active_nodes = targets[
            stale_edges[preferred[targets[stale_edges]] == sources[stale_edges]]
        ]
    return (
        ~is_unmatched[sources] & (preferred[sources] == targets) & (sources < targets)
    )


def _find_mutual_best_edges(edges: DataFrame) -> DataFrame:
    best_edges = edges.groupBy("source").agg(
        F.min(F.struct("cost", "target")).alias("first")
    )
    endpoints = "source", "first.target"
    pair_counts = best_edges.groupBy(
        "first.cost",
        F.least(*endpoints).alias("smaller"),
        F.greatest(*endpoints).alias("greater"),
    ).count()
    return pair_counts.filter(F.col("count") == 2).drop("count")


def _match_chunk(chunk: Arrays) -> Arrays:
    nodes, sources, targets = index_nodes(chunk)
    order = np.lexsort((targets, chunk["cost"], sources))
    matched_edges = order[
        find_guaranteed_matches(sources[order], targets[order], len(nodes))
    ]
    columns = {"cost": "cost", "smaller": "source", "greater": "target"}
    return {name: chunk[column][matched_edges] for name, column in columns.items()}
