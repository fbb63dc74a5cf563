"""Small-file compaction for daily partitions fragmented by repeated appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.errors import VerificationError
from tripgrid.operators.features import with_coordinates
from tripgrid.scaling.joins import null_safe_join
from tripgrid.scaling.ordering import with_row_number
from tripgrid.scaling.partitioning import repartition_for_compute
from tripgrid.scaling.workspace import checkpoint
from tripgrid.sources.table import partition_names
from tripgrid.sources.trip_table import TripTable

ROWS_PER_FILE = 1_000_000


def compact(table: TripTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each daily partition into the fewest files of at most ``rows_per_file`` rows.

    Rows are sorted by the clustering columns. Partitions already at the target file count are
    skipped. New files are published only after verifying that they contain the same rows. Returns
    ``trip_count``, ``files_before`` and ``files_after`` for every day.
    """
    stats_before = checkpoint(_count_rows_and_files_per_day(table.read()))
    is_fragmented = F.col("files") != F.ceil(F.col("trip_count") / rows_per_file)
    stats_after = stats_before.filter(~is_fragmented)
    if partitions := partition_names(
        stats_before.filter(is_fragmented), F.col("trip_date")
    ):
        old_rows = table.read(partitions)
        repartitioned = _repartition_into_files(
            old_rows, table.cluster_by, rows_per_file
        )
        staged_load = table.stage_as_is(repartitioned, rows_per_file)
        new_rows = table.read_staged(staged_load)
        _check_same_rows(old_rows, new_rows)
        table.publish(staged_load, replacing=partitions)
        stats_after = stats_after.unionByName(_count_rows_and_files_per_day(new_rows))
    files_before = stats_before.select(
        "trip_date", F.col("files").alias("files_before")
    )
    return null_safe_join(stats_after, files_before, ["trip_date"]).select(
        "trip_date", "trip_count", "files_before", F.col("files").alias("files_after")
    )


def _repartition_into_files(
    trips: DataFrame, cluster_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Number each day's rows in clustering order and assign each output file to a single task."""
    # Use the input partition id as a tiebreaker so that heavily duplicated rows don't skew the sort.
    salted = trips.withColumn("_input", F.spark_partition_id())
    sort_keys = [*cluster_by, "datetime", "_input"]
    numbered = with_row_number(salted, "_row", sort_keys, within=["trip_date"])
    with_file_id = numbered.withColumn("_file", F.ceil(F.col("_row") / rows_per_file))
    return repartition_for_compute(
        with_file_id, "trip_date", "_file"
    ).sortWithinPartitions("trip_date", "_row")


def _count_rows_and_files_per_day(trips: DataFrame) -> DataFrame:
    """Count rows and files per day without reading any data columns."""
    return (
        trips.withColumn("_file", F.input_file_name())
        .groupBy("trip_date")
        .agg(F.count("*").alias("trip_count"), F.count_distinct("_file").alias("files"))
    )


def _check_same_rows(old_rows: DataFrame, new_rows: DataFrame) -> None:
    """Verify that each day's row count and order-independent checksum are unchanged."""
    signed = old_rows.withColumn("_sign", F.lit(-1)).union(
        new_rows.withColumn("_sign", F.lit(1))
    )
    hash_columns = (
        with_coordinates(old_rows).drop("origin_coord", "destination_coord").columns
    )
    row_hash = F.xxhash64(*hash_columns, *map(F.isnull, hash_columns)).cast(
        "decimal(20, 0)"
    )
    has_mismatch = (F.sum("_sign") != 0) | (F.sum(F.col("_sign") * row_hash) != 0)
    daily_checks = (
        with_coordinates(signed).groupBy("trip_date").agg(has_mismatch.alias("differs"))
    )
    if changed_days := partition_names(
        daily_checks.filter("differs"), F.col("trip_date")
    ):
        raise VerificationError(
            f"Compaction would change the trips of {', '.join(changed_days)}"
        )
