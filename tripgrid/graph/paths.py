"""Multi-source shortest paths, computed by relaxing edges until no distance improves."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.predicates import any_of
from tripgrid.graph.chunks import Arrays, map_ranges, index_nodes, with_source_range
from tripgrid.scaling.workspace import checkpoint, checkpoint_and_measure

_MEASURES = ("hops", "distance")


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``hops`` and ``distance``, minimized independently.

    ``edges`` are directed and must have a non-negative ``length``. ``start_nodes`` has a ``node``
    column. Each iteration processes only the edge ranges in which a source node has just improved.
    """
    edges = with_source_range(edges)
    node_ranges = checkpoint(
        edges.select(F.col("source").alias("node"), "range").distinct()
    )
    best = improved = start_nodes.select(
        "node", *(F.lit(0.0).alias(name) for name in _MEASURES)
    )
    while improved is not None:
        # Safe to broadcast: there is at most one range per shuffle partition.
        active_ranges = F.broadcast(
            node_ranges.join(improved, "node", "semi").select("range").distinct()
        )
        active_edges = edges.join(active_ranges, "range").join(
            best.withColumnRenamed("node", "source"), "source", "left"
        )
        candidates = map_ranges(
            active_edges.fillna(math.inf, list(_MEASURES)),
            _relax_chunk,
            "node long, hops double, distance double",
        )
        best, improved = _update_best_paths(best, candidates)
    return best.withColumn("hops", F.col("hops").cast("int"))


def _update_best_paths(
    best: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the updated minimums and the improved nodes (``None`` if nothing improved)."""
    previous = best.withColumns({f"old_{name}": F.col(name) for name in _MEASURES})
    merged = (
        previous.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(*(F.min(name).alias(name) for name in previous.columns[1:]))
    )
    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in _MEASURES
    )
    merged, metrics = checkpoint_and_measure(merged, changes=F.count_if(has_changed))
    return merged.select(*best.columns), (
        merged.filter(has_changed) if metrics["changes"] else None
    )


def _relax_chunk(chunk: Arrays) -> Arrays:
    nodes, sources, targets = index_nodes(chunk)
    result = {"node": nodes}
    for name, weights in (
        ("hops", np.ones(len(sources))),
        ("distance", chunk["length"]),
    ):
        values = np.full(len(nodes), np.inf)
        values[sources] = chunk[name]
        while (shorter := values[sources] + weights < values[targets]).any():
            np.minimum.at(
                values, targets[shorter], values[sources[shorter]] + weights[shorter]
            )
        result[name] = values
    is_reachable = np.isfinite(result["hops"])
    return {name: values[is_reachable] for name, values in result.items()}
