"""CSV ingestion into the trip table."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripgrid.operators.cleaning import clean_records
from tripgrid.sources.csv_files import CsvFiles
from tripgrid.sources.table import Batch, StagedLoad
from tripgrid.sources.trip_table import TripTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load. Each row read is counted as blank, rejected or loaded."""

    files: int = 0
    bad_headers: int = 0
    rows_read: int = 0
    rows_blank: int = 0
    rows_rejected: int = 0
    rows_loaded: int = 0
    seconds: float = 0.0


def ingest_csv(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    strict: bool = True,
    append: bool = False,
    delivery: Batch | None = None,
) -> LoadReport:
    """Create or replace the trip table at ``target`` from the CSV files at ``source``.

    Malformed lines and files with a bad header are rejected, and invalid points become null. An
    invalid timestamp fails the load unless ``strict`` is false. With ``append``, existing trips are
    retained. Any failure is raised and leaves the table unchanged. The load is skipped if the
    ``delivery`` batch id has already been committed.
    """
    start_time = time.monotonic()
    table = TripTable(spark, target)
    if table.has_batch(delivery):
        logger.info("%s already holds the delivery %s", target, delivery.writer)
        return LoadReport()
    staged_load, report = stage_files(
        CsvFiles.open(spark, source), table, strict, start_time
    )
    table.publish(staged_load, replacing=() if append else None, batch=delivery)
    logger.info("Loaded %s into %s: %s", source, target, report)
    return report


def stage_files(
    files: CsvFiles, table: TripTable, strict: bool, start_time: float
) -> tuple[StagedLoad, LoadReport]:
    """Clean and stage the trips in ``files`` without publishing them.

    ``start_time`` is the value of ``time.monotonic()`` when the load began.
    """
    staged_load = table.stage(clean_records(files.records(), strict))
    # Parquet footers give the exact count even if tasks were retried after executor loss.
    rows_loaded = table.read_staged(staged_load).count()
    input_counts = files.line_counts()
    report = LoadReport(
        files=input_counts.files,
        bad_headers=input_counts.bad_headers,
        rows_read=input_counts.rows,
        rows_blank=input_counts.blank_rows,
        rows_rejected=input_counts.rows - input_counts.blank_rows - rows_loaded,
        rows_loaded=rows_loaded,
        seconds=round(time.monotonic() - start_time, 3),
    )
    return staged_load, report
