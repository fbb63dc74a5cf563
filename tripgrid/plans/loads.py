"""Ingestion queries for source CSV files and feed batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.jobs import screening
from tripgrid.jobs.ingest import ingest_csv
from tripgrid.jobs.merging import FileVersions
from tripgrid.operators.features import flatten, with_coordinates
from tripgrid.plans import shared_sql as sql
from tripgrid.scaling.ordering import split_by_quantile
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.schema import TRIP_FIELDS, TRIP_VALUES
from tripgrid.sources import archive
from tripgrid.sources.csv_files import CsvFiles
from tripgrid.sources.datasets import trip_feed, trip_file_lines, trip_files
from tripgrid.sources.trip_table import TripTable


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived source files as CSV and return the output directory."""
    output_dir = new_work_folder(spark, "deliveries")
    archive.restore_files(trip_file_lines(spark, data_dir), output_dir)
    return output_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw string fields of each well-formed line in the source files."""
    records = CsvFiles.open(spark, restore_deliveries(spark, data_dir)).records()
    return records.select(
        archive.restored_file_id("file_path").alias("file_id"), *TRIP_FIELDS
    )


CSV_SCAN_SQL = f"""
WITH {sql.CSV_ROWS} SELECT file_id, {sql.RECORD_FIELDS} FROM csv_rows WHERE status = 'accepted'"""


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into a new trip table in non-strict mode, and read it back."""
    target = new_work_folder(spark, "trips")
    ingest_csv(spark, restore_deliveries(spark, data_dir), target, strict=False)
    return flatten(TripTable(spark, target).scan(), "trip_date")


INGEST_TRIPS_SQL = (
    f"WITH {sql.CSV_ROWS} SELECT {sql.TRIP_COLUMNS}, trip_date FROM loaded"
)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed files and return a row count reconciliation for each."""
    files = trip_files(spark, data_dir)
    lines = trip_file_lines(spark, data_dir)
    target = new_work_folder(spark, "trips")
    audit_log = new_work_folder(spark, "audit")
    return screening.load_with_audit(files, lines, target, audit_log)


INGEST_AUDIT_SQL = f"""
WITH {sql.CSV_ROWS}
SELECT file_id, file_name, count(status) AS source_rows,
    count(*) FILTER (status = 'blank') AS blank_rows,
    count(*) FILTER (status IN ('bad_header', 'malformed')) AS rejected_rows,
    count(*) FILTER (status = 'accepted') AS loaded_rows,
    count(*) FILTER (status = 'accepted' AND origin_lon IS NULL) AS null_origins,
    count(*) FILTER (status = 'accepted' AND destination_lon IS NULL) AS null_destinations,
    count(*) FILTER (status = 'accepted' AND datetime IS NULL) AS null_times,
    (count(status) + 99999) // 100000 AS chunks
FROM trip_files LEFT JOIN cleaned_rows USING (file_id) GROUP BY file_id, file_name"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines and return the quarantined ones with line numbers and rejection reasons."""
    rows = archive.parse_archived_lines(trip_file_lines(spark, data_dir))
    target = new_work_folder(spark, "trips")
    quarantine = new_work_folder(spark, "quarantine")
    return screening.load_with_quarantine(rows, target, quarantine)


QUARANTINE_BAD_LINES_SQL = f"""
WITH {sql.CSV_ROWS}
SELECT file_id, line_no, line_text, if(status <> 'accepted', status, concat_ws(',',
    if(origin_coord IS NOT NULL AND origin_lon IS NULL, 'invalid_origin', NULL),
    if(destination_coord IS NOT NULL AND destination_lon IS NULL, 'invalid_destination', NULL),
    if(time_text IS NOT NULL AND datetime IS NULL, 'invalid_time', NULL))) AS reasons
FROM cleaned_rows WHERE reasons NOT IN ('', 'blank')"""


def strict_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed batches, rejecting any batch with an invalid timestamp, and return their statuses."""
    target = new_work_folder(spark, "trips")
    quarantine = new_work_folder(spark, "quarantine")
    return screening.load_valid_batches(trip_feed(spark, data_dir), target, quarantine)


STRICT_BATCH_LOAD_SQL = f"""
WITH {sql.FEED},
checked AS (
    SELECT batch_id, if(time_text IS NOT NULL AND datetime IS NULL, row_no, NULL) AS invalid_row
    FROM feed)
SELECT batch_id, if(count(invalid_row) > 0, 'refused', 'loaded') AS status, count(*) AS records,
    count(invalid_row) AS invalid_times, min(invalid_row) AS first_invalid_row,
    if(count(invalid_row) > 0, 0, count(*)) AS stored_rows
FROM checked GROUP BY batch_id"""


def load_latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files in two batches by arrival time, keeping the latest version per file name."""
    store = FileVersions(
        spark, new_work_folder(spark, "trips"), new_work_folder(spark, "ledger")
    )
    lines = trip_file_lines(spark, data_dir)
    for files in split_by_quantile(
        trip_files(spark, data_dir), F.unix_seconds("received_at"), 2
    ):
        store.apply(files, lines)
    return with_coordinates(store.trips.read()).select(
        "file_name", "file_id", *TRIP_VALUES
    )


LOAD_LATEST_FILE_VERSIONS_SQL = f"""
WITH {sql.CSV_ROWS},
in_force AS (
    SELECT DISTINCT ON (file_name) file_name, file_id
    FROM trip_files ORDER BY received_at DESC, file_id DESC)
SELECT file_name, file_id, {sql.TRIP_COLUMNS} FROM in_force JOIN loaded USING (file_id)"""
