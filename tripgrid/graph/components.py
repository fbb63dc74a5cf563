"""Connected components by iterative graph contraction.

Each iteration contracts every component within a chunk to a single node. Nodes that appear in
multiple chunks connect these local components, forming the edges of the next iteration.
Representatives are chosen by hash, which makes the expected number of iterations logarithmic for
any graph; see Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.chunks import Arrays, symmetrize_edges, map_edge_chunks, index_nodes
from tripgrid.scaling.workspace import checkpoint_and_count, checkpoint_and_measure


def with_component(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Add each node's connected ``component`` id, treating ``edges`` as undirected.

    Also adds ``linked``, which is true if the node has at least one edge.
    """
    labelled = nodes.join(_find_components(edges).toDF(node, "component"), node, "left")
    component_id = F.coalesce("component", node).alias("component")
    return labelled.select(
        *nodes.columns, component_id, F.isnotnull("component").alias("linked")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    edges, remaining = checkpoint_and_count(edges.select("source", "target"))
    if not remaining:
        return edges.toDF("member", "component")
    contractions = []
    while remaining:
        contract = partial(_contract_chunk, seed=len(contractions))
        local_roots = map_edge_chunks(
            symmetrize_edges(edges), contract, "member long, root long"
        )
        # A node has at most one root per chunk.
        roots, metrics = checkpoint_and_measure(
            local_roots.groupBy("member").agg(F.collect_set("root").alias("roots")),
            ties=F.count_if(F.array_size("roots") > 1),
        )
        contractions.append(
            roots.select("member", F.array_min("roots").alias("component"))
        )
        remaining = metrics["ties"]
        edges = (
            roots.select(
                F.array_min("roots").alias("source"), F.explode("roots").alias("target")
            )
            .filter(F.col("source") != F.col("target"))
            .distinct()
        )
    return reduce(lambda coarse, fine: _relabel(fine, coarse), reversed(contractions))


def _relabel(df: DataFrame, contraction: DataFrame) -> DataFrame:
    joined = df.join(contraction.toDF("component", "_merged"), "component", "left")
    return joined.withColumn("component", F.coalesce("_merged", "component")).select(
        *df.columns
    )


def _contract_chunk(chunk: Arrays, seed: int) -> Arrays:
    nodes, sources, targets = index_nodes(chunk)
    hash_multiplier = np.random.default_rng(seed).integers(
        1 << 63, dtype=np.uint64
    ) | np.uint64(1)
    hash_order = np.argsort(nodes.astype(np.uint64) * hash_multiplier)
    hash_rank = np.argsort(hash_order)
    nodes = nodes[hash_order]
    roots = union_roots(np.arange(len(nodes)), hash_rank[sources], hash_rank[targets])
    return {"member": nodes, "root": nodes[roots]}


def union_roots(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest and return the updated roots.

    ``roots`` maps each node to the lowest node index in its tree.
    """
    parent = roots.copy()
    while (roots_differ := parent[sources] != parent[targets]).any():
        sources = parent[sources[roots_differ]]
        targets = parent[targets[roots_differ]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
