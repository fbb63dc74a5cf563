"""Row replication based on a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.scaling.partitioning import repartition_for_compute

COPIES_PER_CHUNK = 50_000


def repeat_rows(
    rows: DataFrame, copies: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, then drop that column.

    Large counts are split into chunks so that multiple tasks can explode them in parallel.
    """
    copy_count = F.col(copies)
    chunks = rows.filter(copy_count > 0).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), copy_count - 1, F.lit(chunk_size)))
    )
    copies_in_chunk = F.least(copy_count - F.col("_done"), F.lit(chunk_size))
    return (
        repartition_for_compute(chunks, *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies_in_chunk)))
        .drop(copies, "_done", "_copy")
    )
