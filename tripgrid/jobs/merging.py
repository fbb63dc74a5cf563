"""Jobs for merging batches that overlap existing data into a trip table.

Each job is idempotent and updates the table atomically.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.clock import utc_midnight
from tripgrid.functions.geo import point
from tripgrid.operators.cleaning import clean_records
from tripgrid.operators.features import flatten
from tripgrid.scaling.copies import repeat_rows
from tripgrid.scaling.joins import Lookup, null_safe_join
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import ENDPOINTS, FILE_SCHEMA, TRIP_VALUES
from tripgrid.sources.archive import parse_archived_lines
from tripgrid.sources.csv_files import accepted_records
from tripgrid.sources.table import Table, partition_names
from tripgrid.sources.trip_table import TripTable


def replace_days(
    table: TripTable, trips: DataFrame, first_day: date, last_day: date
) -> None:
    """Overwrite the partitions in an inclusive date range with the ``trips`` in that range.

    Days in the range with no input trips are emptied. No other partitions are read or written.
    """
    if first_day > last_day:
        raise ValueError(f"The first day, {first_day}, is after the last, {last_day}")
    time = F.col("datetime")
    in_range = (time >= utc_midnight(first_day)) & (
        time < utc_midnight(last_day + timedelta(1))
    )
    table.replace_partitions(
        trips.filter(in_range), table.days_between(first_day, last_day)
    )


def insert_unseen(table: TripTable, trips: DataFrame) -> DataFrame:
    """Insert the ``trips`` that are missing from the table, using multiset semantics.

    Duplicate rows are separate trips, so a row that occurs three times in the batch and once in the
    table is inserted twice. Only the batch's date partitions are read. Returns each distinct input
    trip with ``feed_copies``, ``stored_before``, ``inserted`` and ``stored_after``.
    """
    incoming = Lookup.of(_count_copies(flatten(trips), "feed_copies"))
    partitions = table.days_of(incoming.rows)

    def with_stored_count(df: DataFrame, count_col: str) -> DataFrame:
        stored = flatten(table.read(partitions))
        if incoming.is_small:
            # Prefilter with a semi join to avoid shuffling unrelated trips in these partitions.
            stored = null_safe_join(stored, incoming.join_side, TRIP_VALUES, "semi")
        joined = null_safe_join(
            df, _count_copies(stored, count_col), TRIP_VALUES, "left"
        )
        return joined.fillna(0, [count_col])

    insert_count = F.greatest(F.col("feed_copies") - F.col("stored_before"), F.lit(0))
    counts = with_stored_count(incoming.rows, "stored_before")
    changes = checkpoint(counts.withColumn("inserted", insert_count))
    new_trips = repeat_rows(changes.select(*TRIP_VALUES, "inserted"), "inserted")
    table.append(
        new_trips.withColumns(
            {f"{endpoint}_coord": _build_point(endpoint) for endpoint in ENDPOINTS}
        )
    )
    return with_stored_count(changes, "stored_after")


def _count_copies(flat_trips: DataFrame, count_col: str) -> DataFrame:
    return flat_trips.groupBy(*TRIP_VALUES).agg(F.count("*").alias(count_col))


def _build_point(endpoint: str) -> Column:
    lon = F.col(f"{endpoint}_lon")
    lat = F.col(f"{endpoint}_lat")
    return F.when(lon.isNotNull() | lat.isNotNull(), point(lon, lat))


class FileVersions:
    """A trip table that retains only the trips from the latest version of each source file.

    ``ledger`` records the current version for each file name.
    """

    def __init__(self, spark: SparkSession, target: str, ledger_path: str):
        self.trips = TripTable(
            spark, target, [FILE_SCHEMA["file_name"], FILE_SCHEMA["file_id"]]
        )
        self.ledger = Table(spark, ledger_path, FILE_SCHEMA, cluster_by=["file_name"])

    def apply(self, files: DataFrame, lines: DataFrame) -> None:
        """Load the archived ``lines`` of any ``files`` newer than their current version.

        Files may arrive out of order and more than once.
        """
        current_files = self.ledger.read()
        latest_version = F.max(F.struct("received_at", "file_id")).alias("newest")
        latest_files = checkpoint(
            current_files.unionByName(files)
            .groupBy("file_name")
            .agg(latest_version)
            .select("file_name", "newest.*")
        )
        changed = Lookup.of(
            latest_files.join(current_files, "file_id", "anti").drop("received_at")
        )
        if changed.row_count == 0:
            return
        parsed_rows = parse_archived_lines(changed.join_to(lines, ["file_id"]))
        # Delete by file name to also remove trips from a run that failed before the ledger update.
        superseded = self.trips.read().join(changed.join_side, "file_name", "semi")
        partitions = partition_names(superseded, F.col("trip_date"))
        retained = (
            self.trips.read(partitions)
            .join(changed.join_side, "file_name", "anti")
            .drop("trip_date")
        )
        new_trips = clean_records(accepted_records(parsed_rows))
        self.trips.replace_partitions(
            retained.unionByName(new_trips, allowMissingColumns=True), partitions
        )
        self.ledger.replace(latest_files)
