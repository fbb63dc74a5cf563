"""Grouped map operations that apply a vectorized kernel to many groups of bounded size."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.scaling.partitioning import (
    get_shuffle_partitions,
    repartition_for_compute,
)

_GROUPS_PER_BATCH = 1_000
_ROWS_PER_BATCH = 10_000

Kernel = Callable[[pa.Table], dict[str, np.ndarray]]


def map_groups(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str, min_rows: int = 1
) -> DataFrame:
    """Group by ``keys`` and apply ``kernel`` to each group with at least ``min_rows`` rows.

    The caller must ensure that keys are non-null and group sizes are bounded. Unlike
    ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    return _apply_group_kernel(
        repartition_for_compute(rows, *keys), keys, kernel, schema, min_rows
    )


def map_numbered_groups(
    rows: DataFrame,
    group_id_col: str,
    kernel: Kernel,
    schema: str,
    max_groups: float = math.inf,
) -> DataFrame:
    """Apply ``kernel`` to at most ``max_groups`` equally sized groups, numbered from 0.

    Unlike ``map_groups``, this assigns groups to partitions round-robin, because hash partitioning
    would give some tasks several groups and others none.
    """
    num_partitions = min(get_shuffle_partitions(rows), max_groups)
    partitioned = rows.repartitionById(
        num_partitions, F.pmod(group_id_col, num_partitions).cast("int")
    )
    return _apply_group_kernel(partitioned, [group_id_col], kernel, schema, min_rows=1)


def _apply_group_kernel(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str, min_rows: int
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for group in _groups(batches, keys):
            if group.num_rows >= min_rows:
                buffer.append(pa.RecordBatch.from_pydict(kernel(group)))
                buffered_rows += buffer[-1].num_rows
            if buffered_rows >= _ROWS_PER_BATCH or len(buffer) >= _GROUPS_PER_BATCH:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
        if buffer:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()

    return rows.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def _groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        is_group_start = np.zeros(batch.num_rows, bool)
        for key in keys:
            is_group_start[0] |= bool(buffer) and not buffer[-1][key][-1].equals(
                batch[key][0]
            )
            is_group_start[1:] |= np.asarray(
                pc.not_equal(batch[key][1:], batch[key][:-1]), bool
            )
        offset = 0
        for boundary in np.flatnonzero(is_group_start).tolist():
            yield pa.Table.from_batches(
                [*buffer, batch.slice(offset, boundary - offset)]
            )
            buffer, offset = [], boundary
        buffer.append(batch.slice(offset))
    if buffer:
        yield pa.Table.from_batches(buffer)
