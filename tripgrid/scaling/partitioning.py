"""Partitioning helpers for compute-heavy stages with small inputs."""

from pyspark.sql import DataFrame


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all shuffle partitions.

    An explicit partition count stops adaptive query execution (AQE) from coalescing the partitions
    into a few tasks based on their size in bytes.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
