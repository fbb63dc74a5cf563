"""PageRank over weighted, directed edges, computed by propagating residuals until convergence."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.chunks import Arrays, map_edge_chunks, index_nodes
from tripgrid.scaling.workspace import checkpoint, checkpoint_and_measure


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within the relative ``tolerance``.

    With probability ``damping``, a random walk follows an edge chosen by ``weight``; otherwise, or
    at a dangling node, it teleports to a random node. Scores are therefore proportional to the
    expected visits of walks that start once from every node and end at their first teleport. Once
    no node's residual (``pending``) exceeds ``tolerance``, the uncounted visits are at most that
    fraction of each node's total.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance must be positive"
        )
    transitions = checkpoint(_transition_probabilities(checkpoint(edges), damping))
    nodes = transitions.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    state = nodes.withColumns({"visits": F.lit(1.0), "pending": F.lit(1.0)})
    propagate = partial(_propagate_chunk, negligible=tolerance / 100)
    max_residual = 1.0
    while max_residual > tolerance:
        joined = transitions.join(
            state.select(F.col("node").alias("source"), "pending"), "source"
        )
        state, metrics = checkpoint_and_measure(
            map_edge_chunks(
                joined, propagate, "node long, visits double, pending double"
            )
            .unionByName(state.withColumn("pending", F.lit(0.0)))
            .groupBy("node")
            .agg(F.sum("visits").alias("visits"), F.sum("pending").alias("pending")),
            most_pending=F.zeroifnull(F.max("pending")),
        )
        max_residual = metrics["most_pending"]
    total_visits = state.agg(F.sum("visits")).scalar()
    return state.select("node", (F.col("visits") / total_visits).alias("score"))


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped probability (``chance``) and source out-degree (``exits``)."""
    totals = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), F.count("*").alias("exits")
    )
    probability = (damping * F.col("weight") / F.col("total")).alias("chance")
    return edges.join(totals, "source").select("source", "target", "exits", probability)


def _propagate_chunk(chunk: Arrays, negligible: float) -> Arrays:
    """Propagate residuals locally, stopping at nodes with outgoing edges in other chunks."""
    nodes, sources, targets = index_nodes(chunk)
    is_local = np.zeros(len(nodes), bool)
    is_local[sources] = np.bincount(sources)[sources] == chunk["exits"]
    visits = np.zeros(len(nodes))
    outflow = chunk["pending"]
    while True:
        inflow = np.bincount(targets, outflow * chunk["chance"], len(nodes))
        visits += inflow
        outflow = (inflow * is_local)[sources]
        if outflow.max() <= negligible:
            return {
                "node": nodes,
                "visits": visits,
                "pending": np.where(is_local, inflow, visits),
            }
