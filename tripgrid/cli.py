"""Load, maintain and report on geolocated trips."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripgrid.errors import VerificationError
from tripgrid.functions.grid import BoundingBox
from tripgrid.jobs import (
    compaction,
    merging,
    reports,
    screening,
    standardising,
    withdrawal,
)
from tripgrid.jobs.ingest import ingest_csv
from tripgrid.jobs.sql_reports import list_bundled_reports, run_sql_report
from tripgrid.operators import frequency, weekly
from tripgrid.operators.cleaning import clean_records
from tripgrid.operators.filters import LOCATION_FILTERS
from tripgrid.plans.catalog import all_queries
from tripgrid.scaling.settings import pin_file_splits
from tripgrid.session import build_session
from tripgrid.sources.csv_files import CsvFiles
from tripgrid.sources.datasets import report_requests
from tripgrid.sources.grouped_table import GroupedTable
from tripgrid.sources.table import Batch, Table
from tripgrid.sources.trip_table import TripTable
from tripgrid.streaming import totals
from tripgrid.streaming.first_records import FirstRecords
from tripgrid.streaming.ingest import CsvIngest
from tripgrid.streaming.sessions import LiveSessions

logger = logging.getLogger("tripgrid")

Results = dict[str, DataFrame]

STREAM_JOBS = {
    "groups": totals.LiveGroups,
    "weekly-averages": totals.LiveWeeklyAverages,
    "region-board": totals.LiveRegionBoard,
    "hourly-counts": totals.LiveHourlyCounts,
    "first-records": FirstRecords,
    "sessions": LiveSessions,
}

_PATH_ARG_HELP = {
    "source": "a CSV file, or a folder of them",
    "landing": "the folder in which new files arrive",
    "table": "the folder of the table",
    "grouped_table": "the folder of the table of similar-trip groups",
    "trusted_table": "the folder of the table of repaired trips",
    "data_dir": "the folder of the input datasets",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 0 only if all of it succeeded."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        for name, rows in options.run(spark or build_session(), options).items():
            _output_result(name, rows, options)
    except (PySparkException, VerificationError, OSError, ValueError) as error:
        logger.error("%s failed: %s", options.command, error)
        return 1
    return 0


def ingest(spark: SparkSession, options: Namespace) -> Results:
    """Create or replace the trip table from CSV files, or append to it."""
    mode = {
        "strict": options.strict,
        "append": options.append,
        "delivery": options.delivery,
    }
    ingest_csv(spark, options.source, options.table, **mode)
    return {}


def screen(spark: SparkSession, options: Namespace) -> Results:
    """Append the faultless lines of CSV files, and quarantine the others with their reasons."""
    targets = options.table, options.quarantine
    with pin_file_splits(spark):
        rows = CsvFiles.open(spark, options.source).rows()
        return {
            "quarantined": screening.load_with_quarantine(
                rows, *targets, options.delivery
            )
        }


def insert_unseen(spark: SparkSession, options: Namespace) -> Results:
    """Add the trips of CSV files that the trip table doesn't hold yet."""
    trips = _read_source_trips(spark, options)
    return {"changes": merging.insert_unseen(TripTable(spark, options.table), trips)}


def replace_days(spark: SparkSession, options: Namespace) -> Results:
    """Reload a range of days of the trip table from CSV files."""
    table = TripTable(spark, options.table)
    trips = _read_source_trips(spark, options)
    merging.replace_days(table, trips, options.first_day, options.last_day)
    return {}


def withdraw(spark: SparkSession, options: Namespace) -> Results:
    """Delete a datasource's trips from the trip table, and correct the grouped table."""
    tables = TripTable(spark, options.table), GroupedTable(spark, options.grouped_table)
    changes = withdrawal.withdraw(*tables, options.datasource)
    return {"changed_groups": changes.filter(changes.removed_trips > 0)}


def standardise(spark: SparkSession, options: Namespace) -> Results:
    """Build a trusted trip table with standard spellings and repaired points."""
    trips = TripTable(spark, options.table).scan()
    trusted = standardising.standardise(trips, options.trusted_table)
    return {"repairs": trusted.groupBy("repairs").count()}


def compact(spark: SparkSession, options: Namespace) -> Results:
    """Rewrite the fragmented days of the trip table into few files."""
    table = TripTable(spark, options.table).require()
    return {"days": compaction.compact(table, options.rows_per_file)}


def superseded(spark: SparkSession, options: Namespace) -> Results:
    """Print the folders that a table of any kind no longer needs. Nothing is deleted."""
    for folder in Table.open(spark, options.table).superseded_folders():
        print(folder)
    return {}


def watch(spark: SparkSession, options: Namespace) -> Results:
    """Append arriving CSV files to the trip table, each exactly once."""
    job = CsvIngest(spark, options.table, options.strict)
    job.start(options.landing, options.every).awaitTermination()
    return {"batches": job.batch_log.read().orderBy("batch", ascending=False)}


def stream(spark: SparkSession, options: Namespace) -> Results:
    """Keep a table of counts, sessions or first records current from arriving Parquet files."""
    job = STREAM_JOBS[options.job](spark, options.table)
    job.start(options.landing, options.every).awaitTermination()
    return {options.job: job.result()}


def stream_boxes(spark: SparkSession, options: Namespace) -> Results:
    """Keep the rolling demand in every saved box current from arriving Parquet files of records."""
    job = totals.LiveBoxDemand(
        spark, options.table, report_requests(spark, options.data_dir)
    )
    job.start(options.landing, options.every).awaitTermination()
    return {"demand": job.result()}


def scan(spark: SparkSession, options: Namespace) -> Results:
    """Read the trips of given days, region and datasource."""
    filters = options.first_day, options.last_day, options.region, options.datasource
    return {"trips": TripTable(spark, options.table).scan(*filters)}


def groups(spark: SparkSession, options: Namespace) -> Results:
    """Read the stored groups of a given region, time of day and datasource."""
    filters = options.region, options.time_of_day, options.datasource
    return {"groups": GroupedTable(spark, options.grouped_table).scan(*filters)}


def report(spark: SparkSession, options: Namespace) -> Results:
    """Rebuild the grouped table and deliver the five standard reports."""
    trips = TripTable(spark, options.table).scan()
    return reports.run_standard_reports(
        trips, options.grouped_table, _build_report_settings(options)
    )._asdict()


def frequencies(spark: SparkSession, options: Namespace) -> Results:
    """Count trips by region, datasource, hour, weekday and month."""
    return _frequency_tables(
        frequency.ranked_frequencies(TripTable(spark, options.table).scan())
    )


def refresh(spark: SparkSession, options: Namespace) -> Results:
    """Run ingest, report and frequencies in that order, stopping at the first failure."""
    paths = options.source, options.table, options.grouped_table
    outcome = reports.refresh(
        spark, *paths, _build_report_settings(options), strict=options.strict
    )
    return outcome.reports._asdict() | _frequency_tables(outcome.frequencies)


def analyst_report(spark: SparkSession, options: Namespace) -> Results:
    """List the groups of more than one trip, and the weekly averages of a box and of regions."""
    trips = TripTable(spark, options.table).scan()
    return reports.analyst_report(
        trips, BoundingBox(*options.box), options.regions
    )._asdict()


def weekly_average(spark: SparkSession, options: Namespace) -> Results:
    """Average the trips per week in an optional box and an optional region."""
    trips = TripTable(spark, options.table).scan()
    box = BoundingBox(*options.box) if options.box else None
    return {
        "average": weekly.weekly_average(
            trips, box, options.region, options.location_filter
        )
    }


def sql(spark: SparkSession, options: Namespace) -> Results:
    """Run a SQL file with named parameters over the stored tables."""
    trips = TripTable(spark, options.table).scan()
    parameters = dict(options.text) | {
        name: float(value) for name, value in options.number
    }
    grouped = (
        GroupedTable(spark, options.grouped_table).scan()
        if options.grouped_table
        else None
    )
    return {"report": run_sql_report(trips, options.report, parameters, grouped)}


def query(spark: SparkSession, options: Namespace) -> Results:
    """Run a ready-made query over a folder of input datasets."""
    return {options.name: all_queries()[options.name](spark, options.data_dir)}


def _read_source_trips(spark: SparkSession, options: Namespace) -> DataFrame:
    return clean_records(CsvFiles.open(spark, options.source).records(), options.strict)


def _build_report_settings(options: Namespace) -> reports.ReportSettings:
    box = BoundingBox(*options.box)
    return reports.ReportSettings(
        options.region, box, options.datasource, options.top_regions
    )


def _frequency_tables(ranked: DataFrame) -> Results:
    in_order = ranked.orderBy("row_rank")
    return {
        f"trips_per_{name}": in_order.filter(ranked.dimension == name).select(
            "label", "trip_count"
        )
        for name in frequency.DIMENSIONS
    }


def _output_result(name: str, rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(f"{options.output}/{name}")
        logger.info("Wrote %s/%s", options.output, name)
    else:
        print(name)
        rows.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripgrid", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable, *paths: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path, help=_PATH_ARG_HELP[path])
        command.add_argument(
            "--output", help="write whole results as Parquet into this folder"
        )
        command.add_argument(
            "--rows", type=int, default=30, help="rows to print of each result"
        )
        return command

    _add_loading_commands(add)
    _add_reporting_commands(add)
    return parser


def _add_loading_commands(add: Callable[..., ArgumentParser]) -> None:
    command = _add_delivery_option(_add_lenient_option(add(ingest, "source", "table")))
    command.add_argument("--append", action="store_true", help="keep the stored trips")

    command = _add_delivery_option(add(screen, "source", "table"))
    command.add_argument("quarantine", help="the folder of the table of faulty lines")

    _add_lenient_option(add(insert_unseen, "source", "table"))
    _add_date_range_options(
        _add_lenient_option(add(replace_days, "source", "table")), required=True
    )

    add(withdraw, "table", "grouped_table").add_argument("datasource")
    add(standardise, "table", "trusted_table")

    command = add(compact, "table")
    command.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    add(superseded, "table")

    _add_interval_option(_add_lenient_option(add(watch, "landing", "table")))
    command = _add_interval_option(add(stream, "landing", "table"))
    command.add_argument("--job", choices=STREAM_JOBS, required=True)
    _add_interval_option(add(stream_boxes, "landing", "table", "data_dir"))


def _add_reporting_commands(add: Callable[..., ArgumentParser]) -> None:
    command = _add_date_range_options(add(scan, "table"), required=False)
    command.add_argument("--region")
    command.add_argument("--datasource")

    command = add(groups, "grouped_table")
    for name in ("--region", "--time-of-day", "--datasource"):
        command.add_argument(name)

    _add_report_options(add(report, "table", "grouped_table"))
    add(frequencies, "table")
    _add_report_options(
        _add_lenient_option(add(refresh, "source", "table", "grouped_table"))
    )

    command = _add_box_option(add(analyst_report, "table"), reports.ANALYST_BOX)
    command.add_argument("--regions", nargs="+", default=reports.ANALYST_REGIONS)

    command = _add_box_option(add(weekly_average, "table"), None)
    command.add_argument("--region")
    command.add_argument(
        "--location-filter", choices=LOCATION_FILTERS, default="origin"
    )

    command = add(sql, "table")
    command.add_argument(
        "report", help=f"a SQL file, or one of {', '.join(list_bundled_reports())}"
    )
    command.add_argument("--grouped-table", help=_PATH_ARG_HELP["grouped_table"])
    for kind in ("--text", "--number"):
        command.add_argument(
            kind, type=_named, action="append", default=[], metavar="NAME=VALUE"
        )

    command = add(query, "data_dir")
    names = sorted(all_queries())
    command.add_argument("name", choices=names, metavar="name", help=", ".join(names))


def _add_lenient_option(command: ArgumentParser) -> ArgumentParser:
    meaning = "store an invalid time as null instead of failing"
    command.add_argument("--lenient", dest="strict", action="store_false", help=meaning)
    return command


def _add_delivery_option(command: ArgumentParser) -> ArgumentParser:
    meaning = "a name for this delivery, so that running it again doesn't add it twice"
    command.add_argument("--delivery", type=Batch, help=meaning)
    return command


def _add_interval_option(command: ArgumentParser) -> ArgumentParser:
    meaning = (
        "keep running at an interval like '5 minutes'; without it, stop once up to date"
    )
    command.add_argument("--every", help=meaning)
    return command


def _add_date_range_options(command: ArgumentParser, required: bool) -> ArgumentParser:
    for name in ("--first-day", "--last-day"):
        command.add_argument(
            name, type=date.fromisoformat, required=required, metavar="YYYY-MM-DD"
        )
    return command


def _add_box_option(
    command: ArgumentParser, default: BoundingBox | None
) -> ArgumentParser:
    bounds = tuple(name.upper() for name in BoundingBox._fields)
    command.add_argument("--box", type=float, nargs=4, default=default, metavar=bounds)
    return command


def _add_report_options(command: ArgumentParser) -> ArgumentParser:
    defaults = reports.DEFAULT_SETTINGS
    command.add_argument("--region", default=defaults.region)
    command.add_argument("--datasource", default=defaults.datasource)
    command.add_argument("--top-regions", type=int, default=defaults.top_regions)
    return _add_box_option(command, defaults.box)


def _named(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
