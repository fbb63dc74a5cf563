"""Load jobs that account for every input row: auditing, quarantine and all-or-nothing batches.

Each job appends to two tables. Passing a ``delivery_id`` makes both appends idempotent, so an
interrupted job can be retried without duplicating rows.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.errors import VerificationError
from tripgrid.operators.cleaning import (
    INVALID_FLAG_COLUMNS,
    clean_and_flag,
    clean_records,
    with_time_status,
)
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import FEED_SCHEMA, FILE_SCHEMA, TRIP_FIELDS
from tripgrid.sources.archive import parse_archived_lines
from tripgrid.sources.csv_files import (
    ACCEPTED,
    BAD_HEADER,
    BLANK,
    MALFORMED,
    accepted_records,
)
from tripgrid.sources.table import Batch, Table
from tripgrid.sources.trip_table import TripTable

ROWS_PER_CHUNK = 100_000


def load_with_audit(
    files: DataFrame,
    lines: DataFrame,
    target_path: str,
    audit_path: str,
    delivery_id: Batch | None = None,
) -> DataFrame:
    """Append the archived ``lines`` of the given ``files`` and return a per-file load summary.

    Trips are published only if each file's staged row count matches its accepted line count.
    The summary is also appended to the table at ``audit_path``, along with the load duration.
    """
    start_time = time.monotonic()
    spark = files.sparkSession
    parsed_df = parse_archived_lines(
        Lookup.of(files.select("file_id")).join_to(lines, ["file_id"], "semi")
    )
    table = TripTable(spark, target_path, lineage=[FILE_SCHEMA["file_id"]])
    load = table.stage(clean_records(accepted_records(parsed_df)))
    file_counts = checkpoint(_count_per_file(files, parsed_df, table.read_staged(load)))
    if mismatch := file_counts.filter(
        F.col("stored_rows") != F.col("loaded_rows")
    ).first():
        raise VerificationError(
            f"Other rows were written than were accepted: {mismatch}"
        )
    table.publish(load, replacing=(), batch=delivery_id)

    summary = file_counts.drop("stored_rows")
    audit_df = summary.withColumns(
        {
            "load_name": F.lit(load.name),
            "load_seconds": F.lit(time.monotonic() - start_time),
        }
    )
    Table(spark, audit_path, audit_df.schema).append(audit_df, delivery_id)
    return summary


def _count_per_file(
    files: DataFrame, parsed_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    status = F.col("status")
    source_counts = parsed_df.groupBy("file_id").agg(
        F.count("*").alias("source_rows"),
        F.count_if(status == BLANK).alias("blank_rows"),
        F.count_if(status.isin(BAD_HEADER, MALFORMED)).alias("rejected_rows"),
        F.count_if(status == ACCEPTED).alias("loaded_rows"),
    )
    staged_counts = staged_df.groupBy("file_id").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.isnull("origin_coord")).alias("null_origins"),
        F.count_if(F.isnull("destination_coord")).alias("null_destinations"),
        F.count_if(F.isnull("datetime")).alias("null_times"),
    )
    return (
        files.select("file_id", "file_name")
        .join(source_counts, "file_id", "left")
        .join(staged_counts, "file_id", "left")
        .fillna(0)
        .withColumn("chunks", F.ceil(F.col("source_rows") / ROWS_PER_CHUNK))
    )


def load_with_quarantine(
    df: DataFrame,
    target_path: str,
    quarantine_path: str,
    delivery_id: Batch | None = None,
) -> DataFrame:
    """Append valid CSV rows to the trip table and invalid rows to the quarantine table.

    ``df`` comes from ``CsvFiles.rows`` or ``parse_archived_lines``. Returns the lines quarantined
    by this load, each with its file, ``line_no``, ``line_text`` and ``reasons``.
    """
    spark = df.sparkSession
    failed_checks = F.concat_ws(
        ",", *(F.when(F.col(flag), flag) for flag in INVALID_FLAG_COLUMNS.values())
    )
    reasons = F.when(F.col("status") == ACCEPTED, failed_checks).otherwise(
        F.col("status")
    )
    is_valid = F.col("reasons") == ""
    flagged_df = checkpoint(
        clean_and_flag(df.filter(F.col("status") != BLANK))
        .withColumn("reasons", reasons)
        .withColumn("line_text", F.when(~is_valid, F.col("line_text")))
        .drop("status", *INVALID_FLAG_COLUMNS.values())
    )
    invalid_df = flagged_df.filter(~is_valid).drop(*TRIP_FIELDS)

    trip_table = TripTable(spark, target_path)
    quarantine_table = Table(spark, quarantine_path, invalid_df.schema)
    trip_load = trip_table.stage(flagged_df.filter(is_valid))
    quarantine_load = quarantine_table.stage(invalid_df)
    quarantine_table.publish(quarantine_load, replacing=(), batch=delivery_id)
    trip_table.publish(trip_load, replacing=(), batch=delivery_id)
    return quarantine_table.read_staged(quarantine_load)


def load_valid_batches(
    feed: DataFrame,
    target_path: str,
    quarantine_path: str,
    delivery_id: Batch | None = None,
) -> DataFrame:
    """Append batches with no invalid timestamps and quarantine the other batches unchanged.

    Returns each batch's validation result with ``stored_rows``, the number of trips this load wrote.
    """
    spark = feed.sparkSession
    is_invalid = F.col("status") == "invalid"
    batch_results = checkpoint(
        with_time_status(feed)
        .groupBy("batch_id")
        .agg(
            F.when(F.bool_or(is_invalid), "refused")
            .otherwise("loaded")
            .alias("status"),
            F.count("*").alias("records"),
            F.count_if(is_invalid).alias("invalid_times"),
            F.min(F.when(is_invalid, F.col("row_no"))).alias("first_invalid_row"),
        )
    )
    rejected_batches = Lookup.of(
        batch_results.filter(F.col("status") == "refused").select("batch_id")
    )

    trip_table = TripTable(spark, target_path, lineage=[FEED_SCHEMA["batch_id"]])
    quarantine_table = Table(
        spark, quarantine_path, FEED_SCHEMA, cluster_by=("batch_id", "row_no")
    )
    trip_load = trip_table.stage(
        clean_records(rejected_batches.join_to(feed, ["batch_id"], "anti"))
    )
    quarantine_table.append(
        rejected_batches.join_to(feed, ["batch_id"], "semi"), delivery_id
    )
    trip_table.publish(trip_load, replacing=(), batch=delivery_id)

    staged_counts = (
        trip_table.read_staged(trip_load)
        .groupBy("batch_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    return batch_results.join(staged_counts, "batch_id", "left").fillna(
        0, ["stored_rows"]
    )
