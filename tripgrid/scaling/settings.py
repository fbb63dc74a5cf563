"""Temporary Spark config overrides for tuning individual steps. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of one per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return overriding(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def force_parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep small partitioned writes parallel, since opening files dominates their runtime."""
    return overriding(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans, even if the cluster is resized."""
    key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
    return overriding(spark, {key: min_partitions})
