"""Tests for every catalog query, against its reference SQL and on empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.builders import LARGE_SCALE_CONF
from tests.comparing import DATASETS, assert_matches_sql
from tripgrid.plans.catalog import all_queries, sql_of
from tripgrid.scaling.settings import overriding

QUERIES = all_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if sql_of(query))
WITHOUT_SQL = sorted(set(QUERIES) - set(WITH_SQL))

STANDARD_RUNS = [
    "refresh_and_report",
    "sql_report_run",
    "frequency_report",
    "similar_trips_weekly_report",
    "parameterized_report",
    "weekly_avg_trips",
]
# These queries choose an execution strategy based on input size, or carry state across tasks.
SIZE_DEPENDENT = [
    "box_flow_balance",
    "cross_source_duplicates",
    "csv_scan",
    "dense_pickup_areas",
    "feed_quality_by_datasource",
    "frequency_report",
    "latest_trip_per_region",
    "misplaced_trips",
    "peak_hour_per_region",
    "similar_trip_clusters",
    "similar_trip_neighbours",
    "trip_distance_stats",
    "weekly_avg_trips",
]


class QueryRun(NamedTuple):
    """A test case that runs one query on one dataset."""

    query: str
    dataset: str
    at_scale: bool = False

    def __str__(self) -> str:
        return f"{self.query}-{self.dataset}" + ("-at_scale" if self.at_scale else "")


@pytest.fixture(scope="module")
def folders(odd_dir, small_dir, empty_dir) -> dict[str, str]:
    return {"odd": odd_dir, "sample": small_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[QueryRun, Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def execute_query(run: QueryRun):
        session = spark.newSession()
        with overriding(session, LARGE_SCALE_CONF if run.at_scale else {}):
            return QUERIES[run.query](session, folders[run.dataset]).toArrow()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            run: pool.submit(execute_query, run)
            for run in (x.callspec.params["run"] for x in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "run",
    [
        *(QueryRun(name, dataset) for dataset in ("odd", "empty") for name in WITH_SQL),
        *(QueryRun(name, "sample") for name in STANDARD_RUNS),
        *(QueryRun(name, "odd", at_scale=True) for name in SIZE_DEPENDENT),
    ],
    ids=str,
)
def test_query_matches_reference_sql(results, folders, run):
    assert_matches_sql(
        results[run].result(), folders[run.dataset], sql_of(QUERIES[run.query])
    )


@pytest.mark.parametrize(
    "run", [QueryRun(name, "empty") for name in WITHOUT_SQL], ids=str
)
def test_query_returns_no_rows_for_empty_input(results, run):
    assert results[run].result().num_rows == 0


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def test_catalog_excludes_dataset_readers():
    assert set(QUERIES).isdisjoint(DATASETS)
