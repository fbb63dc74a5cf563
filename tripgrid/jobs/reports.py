"""Standard reports and the full refresh pipeline that rebuilds them from source files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import BoundingBox
from tripgrid.jobs.ingest import LoadReport, ingest_csv
from tripgrid.operators import datasources, frequency, grouping, regions, weekly
from tripgrid.scaling.ordering import with_row_number
from tripgrid.scaling.workspace import checkpoint_together
from tripgrid.schema import GROUPED_SCHEMA
from tripgrid.sources.grouped_table import GroupedTable
from tripgrid.sources.trip_table import TripTable

# Default bounding box and regions for the analyst report.
ANALYST_BOX = BoundingBox(min_lat=44.0, max_lat=48.0, min_lon=7.49, max_lon=13.0)
ANALYST_REGIONS = ("Prague", "Turin", "Hamburg")


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the standard reports."""

    region: str = "Prague"
    box: BoundingBox = BoundingBox(
        min_lat=40.0, max_lat=50.0, min_lon=7.0, max_lon=11.0
    )
    datasource: str = "cheap_mobile"
    top_regions: int = 2
    top_groups: int = 5


DEFAULT_SETTINGS = ReportSettings()


class StandardReports(NamedTuple):
    """Materialized results of the five standard reports."""

    group_similar_trips: DataFrame
    weekly_avg_bbox_cells: DataFrame
    weekly_avg_region: DataFrame
    latest_datasource_top_regions: DataFrame
    regions_of_datasource: DataFrame

    def stacked(self) -> DataFrame:
        """Union all reports, adding each row's ``report`` name and its ``row_rank`` within it."""
        ranked = StandardReports(
            _rank_top_rows(self.group_similar_trips, grouping.size_descending_order()),
            self.weekly_avg_bbox_cells.withColumn("row_rank", F.lit(1)),
            self.weekly_avg_region.withColumn("row_rank", F.lit(1)),
            _rank_top_rows(
                self.latest_datasource_top_regions, regions.latest_trip_order()
            ),
            with_row_number(
                self.regions_of_datasource, "row_rank", [F.asc_nulls_last("region")]
            ),
        )
        return _union_reports(ranked._asdict()).select(
            "report",
            F.col("row_rank").cast("int"),
            *GROUPED_SCHEMA.names,
            "datasource",
            "datetime",
            "weekly_avg_trips",
        )


class AnalystReport(NamedTuple):
    """The result of ``analyst_report``."""

    repeated_groups: DataFrame
    weekly_averages: DataFrame

    def stacked(self) -> DataFrame:
        """Union both results, with ``report`` set to ``repeated_group``, ``box`` or ``region``."""
        groups = self.repeated_groups.select(
            F.lit("repeated_group").alias("report"), "*"
        )
        averages = self.weekly_averages.withColumnRenamed("scenario", "report")
        return groups.unionByName(averages, allowMissingColumns=True)


class RefreshResult(NamedTuple):
    """The result of ``refresh``."""

    load: LoadReport
    groups: DataFrame
    reports: StandardReports
    frequencies: DataFrame

    def summary(self) -> DataFrame:
        """Summarize all results as rows of ``report``, ``label``, ``detail`` and ``amount``."""
        reports = self.reports
        one_row = self.groups.sparkSession.range(1, numPartitions=1)
        latest = reports.latest_datasource_top_regions.select("region", "datasource")
        counts = self.frequencies.select("label", "dimension", "trip_count")
        summaries = {
            "ingest_trips": one_row.select(
                F.lit(self.load.rows_loaded).alias("amount")
            ),
            "group_similar_trips": self.groups.agg(F.count("*").alias("amount")),
            "weekly_avg_bbox_cells": reports.weekly_avg_bbox_cells.toDF("amount"),
            "weekly_avg_region": reports.weekly_avg_region.toDF("amount"),
            "latest_datasource_top_regions": latest.toDF("label", "detail"),
            "regions_of_datasource": reports.regions_of_datasource.toDF("label"),
            "frequency_report": counts.toDF("label", "detail", "amount"),
        }
        return _union_reports(summaries).select(
            "report", "label", "detail", F.col("amount").cast("double")
        )


def rebuild_groups(trips: DataFrame, target: str) -> DataFrame:
    """Create or replace the grouped table at ``target``, and return the rows read back from it."""
    table = GroupedTable(trips.sparkSession, target)
    table.replace(grouping.similar_trip_groups(trips))
    return table.read()


def run_standard_reports(
    trips: DataFrame, grouped_target: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> StandardReports:
    """Rebuild the grouped table and compute all five reports. If one fails, the run fails."""
    reports = (
        grouping.largest_groups(
            rebuild_groups(trips, grouped_target), settings.top_groups
        ),
        weekly.cell_weekly_average(trips, settings.box),
        weekly.region_weekly_average(trips, settings.region),
        regions.latest_in_top_regions(trips, settings.top_regions),
        datasources.regions_for_datasource(trips, settings.datasource),
    )
    return StandardReports(*checkpoint_together(*reports))


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    grouped_target: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    *,
    strict: bool = True,
) -> RefreshResult:
    """Reload the trip table from CSV files, then run the standard and frequency reports on it.

    Raises on the first stage that fails. Both tables are fully overwritten, so an interrupted run
    is safe to retry.
    """
    load_report = ingest_csv(spark, source, target, strict=strict)
    trips = TripTable(spark, target).scan()
    reports = run_standard_reports(trips, grouped_target, settings)
    groups = GroupedTable(spark, grouped_target).read()
    return RefreshResult(
        load_report, groups, reports, frequency.ranked_frequencies(trips)
    )


def analyst_scenarios(
    box: BoundingBox = ANALYST_BOX, region_names: Sequence[str] = ANALYST_REGIONS
) -> list[weekly.Scenario]:
    """Build one scenario for trips that start in the bounding box, and one for each region."""
    region_scenarios = [weekly.Scenario("region", region=name) for name in region_names]
    return [weekly.Scenario("box", box=box), *region_scenarios]


def analyst_report(
    trips: DataFrame,
    box: BoundingBox = ANALYST_BOX,
    region_names: Sequence[str] = ANALYST_REGIONS,
) -> AnalystReport:
    """Return complete groups with multiple trips, and weekly averages for the box and regions."""
    return AnalystReport(
        grouping.repeated_groups(grouping.complete_trip_groups(trips)),
        weekly.scenario_averages(trips, analyst_scenarios(box, region_names)),
    )


def _rank_top_rows(top_rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``row_rank`` to a top-k report, which is small enough for an unpartitioned window."""
    return top_rows.withColumn(
        "row_rank", F.row_number().over(Window.orderBy(*order_by))
    )


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labelled = (df.withColumn("report", F.lit(name)) for name, df in reports.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
