"""Run reports defined as Spark SQL files with named parameters (``:name``).

Reports can query three views: ``raw_trips`` (the stored trips), ``grouped_trips`` (the stored
groups) and ``trips`` (the stored trips plus cells, ``time_of_day``, calendar names and ``week``).
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators.features import with_features

_BUNDLED_SQL_DIR = resources.files(__package__) / "sql"


def list_bundled_reports() -> list[str]:
    """Return the names of the reports bundled with the library."""
    return sorted(file.name.removesuffix(".sql") for file in _BUNDLED_SQL_DIR.iterdir())


def run_sql_report(
    trips: DataFrame,
    report: str | Path,
    parameters: Mapping[str, str | float] | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Run a report's SQL unmodified, given a bundled report name or a file path.

    String parameters are bound as strings and all others as doubles. They are never interpolated
    into the SQL, so quotes need no escaping. Unused parameters are ignored.
    """
    sql_file = (
        _BUNDLED_SQL_DIR / f"{report}.sql"
        if report in list_bundled_reports()
        else Path(report)
    )
    sql_args = {
        name: value if isinstance(value, str) else float(value)
        for name, value in (parameters or {}).items()
    }
    views = {"raw_trips": trips, "trips": with_features(trips)}
    if groups is not None:
        views["grouped_trips"] = groups
    with _temp_views(trips.sparkSession, views):
        return trips.sparkSession.sql(
            sql_file.read_text(encoding="utf-8"), args=sql_args
        )


@contextmanager
def _temp_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register temp views for query analysis, then drop them and restore any they shadowed."""
    catalog = spark.catalog
    existing_names = [name for name in views if catalog.tableExists(name)]
    shadowed_views = {
        name: spark.table(name)
        for name in existing_names
        if catalog.getTable(name).isTemporary
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in views:
            catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)
