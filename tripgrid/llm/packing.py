"""Bin packing of document pieces into as few training sequences as possible.

Only lengths are shuffled for the search. They are hash-partitioned into groups of bounded size, so
each group reflects the corpus's length distribution and leaves about one sequence partially filled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.batches import limit_arrow_batch_bytes, unused_column_name
from tripgrid.llm.bin_search import pack_lengths
from tripgrid.scaling.groups import map_numbered_groups
from tripgrid.scaling.joins import broadcast_if_small
from tripgrid.scaling.workspace import written_copy

PIECES_PER_GROUP = 25_000


def pack_pieces(
    pieces: DataFrame, max_length: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and a contiguous, zero-based ``offset``.

    Duplicate rows are packed separately. Both columns are null if the length is null, negative or
    above ``max_length``. Sequence assignments depend on how the input is partitioned.
    """
    row_id_col = unused_column_name(pieces)
    indexed_df = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    with limit_arrow_batch_bytes(pieces.sparkSession):
        materialized_df = written_copy(indexed_df)
    lengths = materialized_df.select(
        F.col(row_id_col).alias("row"), F.col("length").cast("long")
    )
    lengths = lengths.filter(F.col("length").between(0, max_length))
    num_groups = max(1, math.ceil(lengths.count() / pieces_per_group))
    assignments = map_numbered_groups(
        lengths.withColumn("group", F.pmod(F.xxhash64("row"), num_groups)),
        "group",
        partial(_pack_group, max_length),
        "row long, sequence_id long, offset long",
        num_groups,
    ).withColumnRenamed("row", row_id_col)
    return materialized_df.join(
        broadcast_if_small(assignments), row_id_col, "left"
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the id and offset of each piece."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", key, "token_ids")))
    sequences = packed_df.filter(F.isnotnull("sequence_id")).groupBy("sequence_id")
    return sequences.agg(pieces.alias("pieces")).select(
        "sequence_id",
        F.col("pieces")[key].alias(f"{key}s"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
    )


def _pack_group(capacity: int, group: pa.Table) -> dict[str, np.ndarray]:
    """Bin-pack one group, using the smallest row id in each sequence as its ``sequence_id``."""
    group = group.sort_by("row")
    row_ids = group["row"].to_numpy()
    bins, offsets = pack_lengths(group["length"].to_numpy(), capacity)
    _, first_indices = np.unique(bins, return_index=True)
    return {
        "row": row_ids,
        "sequence_id": row_ids[first_indices[bins]],
        "offset": offsets,
    }
