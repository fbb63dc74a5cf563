"""Utilities for processing a graph in bounded chunks of edges.

An algorithm that traverses one edge per shuffle needs as many shuffles as the longest path has
edges. Traversing paths locally within each chunk first means that only hops between chunks
require a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.scaling.partitioning import get_shuffle_partitions
from tripgrid.scaling.workspace import checkpoint

EDGES_PER_CHUNK = 2_000_000

Arrays = dict[str, np.ndarray]


def map_edge_chunks(
    edges: DataFrame, func: Callable[[Arrays], Arrays], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of edges with similar ``source`` ids.

    ``func`` must be correct for arbitrary chunk boundaries.
    """
    # Sort on both columns so that a task retried after executor loss produces the same chunks.
    sorted_df = edges.repartitionByRange("source", "target").sortWithinPartitions(
        "source", "target"
    )
    return _map_chunks(sorted_df, func, schema, whole_nodes=False)


def with_source_range(edges: DataFrame) -> DataFrame:
    """Range-partition and checkpoint the edges, adding the partition id as ``range``."""
    partitioned = edges.repartitionByRange("source", "target")
    return checkpoint(partitioned.withColumn("range", F.spark_partition_id()))


def map_ranges(
    edges: DataFrame, func: Callable[[Arrays], Arrays], schema: str
) -> DataFrame:
    """Like ``map_edge_chunks``, for a subset of the ranges assigned by ``with_source_range``."""
    sorted_df = edges.repartition("range").sortWithinPartitions("source", "target")
    return _map_chunks(sorted_df, func, schema, whole_nodes=False)


def map_node_chunks(
    edges: DataFrame,
    edge_count: int,
    locality: Sequence[str],
    func: Callable[[Arrays], Arrays],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks that keep all edges of each source node together.

    Sources are clustered by the ``locality`` columns, using few partitions to keep chunks full.
    """
    keys = [*locality, "source"]
    num_tasks = min(get_shuffle_partitions(edges), edge_count // EDGES_PER_CHUNK + 1)
    sorted_df = (
        edges.repartitionByRange(num_tasks, *keys)
        .sortWithinPartitions(*keys)
        .drop(*locality)
    )
    return _map_chunks(sorted_df, func, schema, whole_nodes=True)


def _map_chunks(
    edges: DataFrame, func: Callable[[Arrays], Arrays], schema: str, whole_nodes: bool
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in filter(len, _iter_chunks(batches, whole_nodes)):
            columns = {name: chunk[name].to_numpy() for name in chunk.column_names}
            yield pa.RecordBatch.from_pydict(func(columns))

    return edges.mapInArrow(process_partition, schema)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], whole_nodes: bool
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= EDGES_PER_CHUNK:
            chunk = pa.Table.from_batches(buffer)
            sources = chunk["source"].to_numpy()
            split_index = (
                int((sources == sources[-1]).argmax()) if whole_nodes else row_count
            )
            yield chunk[:split_index]
            buffer = chunk[split_index:].to_batches()
            row_count = row_count - split_index
    if row_count:
        yield pa.Table.from_batches(buffer)


def index_nodes(chunk: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct node ids, and each edge's source and target as indexes into them."""
    nodes, index = np.unique(
        np.concatenate([chunk["source"], chunk["target"]]), return_inverse=True
    )
    sources, targets = np.split(index, 2)
    return nodes, sources, targets


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge once in each direction."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_columns = edges.drop("source", "target").columns
    return edges.select(F.inline(F.array(forward, backward)), *other_columns)
