"""End-to-end report runs, each with its results unioned into one DataFrame."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.jobs import reports
from tripgrid.jobs.sql_reports import run_sql_report
from tripgrid.plans import coverage, groups, volumes, weeks
from tripgrid.plans import shared_sql as sql
from tripgrid.plans.loads import restore_deliveries
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.sources.datasets import raw_trips

_DEFAULT_REGION_AVERAGE = weeks.region_average_sql("'Prague'")
_DEFAULT_CELL_AVERAGE = weeks.cell_average_sql(reports.DEFAULT_SETTINGS.box)


def sql_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the grouped table and run the five standard reports."""
    trips = raw_trips(spark, data_dir)
    grouped_path = new_work_folder(spark, "groups")
    return reports.run_standard_reports(trips, grouped_path).stacked()


SQL_REPORT_RUN_SQL = f"""
WITH {sql.TRIPS}
SELECT report, row_rank::INT AS row_rank, {sql.GROUP_KEYS}, trip_count, datasources,
    datasource, datetime, weekly_avg_trips
FROM (
    SELECT 'group_similar_trips' AS report, *,
        row_number() OVER (ORDER BY trip_count DESC, {sql.GROUP_KEYS}) AS row_rank
    FROM ({groups.TRIP_GROUPS_SELECT}) QUALIFY row_rank <= 5
    UNION ALL BY NAME
    SELECT 'weekly_avg_bbox_cells' AS report, *, 1 AS row_rank FROM ({_DEFAULT_CELL_AVERAGE})
    UNION ALL BY NAME
    SELECT 'weekly_avg_region' AS report, *, 1 AS row_rank FROM ({_DEFAULT_REGION_AVERAGE})
    UNION ALL BY NAME
    SELECT 'latest_datasource_top_regions' AS report, *,
        row_number() OVER (ORDER BY datetime DESC NULLS LAST, region) AS row_rank
    FROM ({coverage.LATEST_DATASOURCES_SELECT})
    UNION ALL BY NAME
    SELECT 'regions_of_datasource' AS report, *, row_number() OVER (ORDER BY region) AS row_rank
    FROM ({coverage.DATASOURCE_REGIONS_SELECT}))"""


def similar_trips_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated trip groups, and weekly averages for the analyst box and three regions."""
    return reports.analyst_report(raw_trips(spark, data_dir)).stacked()


SIMILAR_TRIPS_WEEKLY_REPORT_SQL = f"""
SELECT 'repeated_group' AS report, * FROM ({groups.REPEATED_TRIP_GROUPS_SQL})
UNION ALL BY NAME
SELECT scenario AS report, region, weekly_avg_trips FROM ({weeks.WEEKLY_AVG_SCENARIOS_SQL})"""


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest source files in non-strict mode, rebuild the grouped table and run all reports."""
    source = restore_deliveries(spark, data_dir)
    target_paths = new_work_folder(spark, "trips"), new_work_folder(spark, "groups")
    return reports.refresh(spark, source, *target_paths, strict=False).summary()


REFRESH_AND_REPORT_SQL = f"""
WITH {sql.CSV_ROWS}, trips AS MATERIALIZED (FROM loaded)
SELECT 'ingest_trips' AS report, NULL AS label, NULL AS detail, count(*)::DOUBLE AS amount
FROM trips
UNION ALL SELECT 'group_similar_trips', NULL, NULL, count(*) FROM ({groups.TRIP_GROUPS_SELECT})
UNION ALL SELECT 'weekly_avg_bbox_cells', NULL, NULL, * FROM ({_DEFAULT_CELL_AVERAGE})
UNION ALL SELECT 'weekly_avg_region', NULL, NULL, * FROM ({_DEFAULT_REGION_AVERAGE})
UNION ALL SELECT 'latest_datasource_top_regions', region, datasource, NULL
          FROM ({coverage.LATEST_DATASOURCES_SELECT})
UNION ALL SELECT 'regions_of_datasource', region, NULL, NULL
          FROM ({coverage.DATASOURCE_REGIONS_SELECT})
UNION ALL SELECT 'frequency_report', label, dimension, trip_count
          FROM ({volumes.TRIP_FREQUENCIES_SELECT})"""


def parameterized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL weekly average reports for a box and two regions, one containing a quote."""
    trips = raw_trips(spark, data_dir)
    bbox_params = reports.ANALYST_BOX._asdict()
    report_specs = [
        ("bbox", "box_cell_average", bbox_params),
        ("region", "region_average", bbox_params | {"region": "Prague"}),
        ("region", "region_average", bbox_params | {"region": "L'Ezmarre"}),
    ]
    results = (
        run_sql_report(trips, report_name, params).select(
            F.lit(label).alias("report"),
            F.lit(params.get("region")).cast("string").alias("region"),
            "weekly_avg_trips",
        )
        for label, report_name, params in report_specs
    )
    return reduce(DataFrame.union, results)


_QUOTED_REGION = "'L''Ezmarre'"

PARAMETERIZED_REPORT_SQL = f"""
WITH {sql.TRIPS}
SELECT 'bbox' AS report, NULL AS region, * FROM ({weeks.cell_average_sql(reports.ANALYST_BOX)})
UNION ALL SELECT 'region', 'Prague', * FROM ({_DEFAULT_REGION_AVERAGE})
UNION ALL SELECT 'region', {_QUOTED_REGION}, * FROM ({weeks.region_average_sql(_QUOTED_REGION)})"""


def stored_tables_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip and grouped tables, then count similar trips per datasource via a SQL file."""
    trip_table, grouped_table = groups.store_history(spark, data_dir)
    params = {"min_trips": 2}
    return run_sql_report(
        trip_table.scan(), "similar_trips_by_datasource", params, grouped_table.scan()
    )


STORED_TABLES_SQL_REPORT_SQL = f"""
WITH {sql.TRIPS},
sized AS (SELECT *, count(*) OVER (PARTITION BY {sql.GROUP_KEYS}) AS group_size FROM trips)
SELECT region, datasource, count(*) AS trip_count,
    count(*) FILTER (group_size >= 2) AS similar_trips, max(group_size) AS largest_group
FROM sized GROUP BY ALL"""
