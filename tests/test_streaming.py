"""Tests for streaming jobs with out-of-order data, failed batches and restarts."""

import os
from datetime import datetime, timedelta
from functools import partial
from random import Random
from time import time as now

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    Stopped,
    Trip,
    make_arrow_table,
    to_raw_record,
    make_df,
    sort_trips,
    default_time_plus,
    stop_at_publish,
    make_trips_df,
    collect_trips,
    write_csv,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.odd_data import generate_edge_case_datasets
from tripgrid.plans import streams
from tripgrid.schema import FEED_SCHEMA
from tripgrid.sources.datasets import report_requests
from tripgrid.sources.table import Batch
from tripgrid.streaming import totals
from tripgrid.streaming.first_records import FirstRecords
from tripgrid.streaming.ingest import CsvIngest
from tripgrid.streaming.sessions import PERIOD_SECONDS, LiveSessions

JOBS = {
    totals.LiveGroups: streams.STREAM_GROUPED_TRIPS_SQL,
    totals.LiveWeeklyAverages: streams.STREAM_WEEKLY_AVG_REGIONS_SQL,
    totals.LiveRegionBoard: streams.STREAM_LATEST_DATASOURCE_SQL,
    totals.LiveHourlyCounts: streams.STREAM_HOURLY_COUNTS_SQL,
    totals.LiveBoxDemand: streams.STREAM_BOX_DEMAND_SQL,
    FirstRecords: streams.STREAM_DROP_RESENT_RECORDS_SQL,
    LiveSessions: streams.STREAM_ACTIVITY_SESSIONS_SQL,
}


def stop_after_one_batch(job):
    """Patch a job to fail after publishing a batch, before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stopped("stopped after publishing")

    job.apply = apply_and_fail
    return job


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_class: job_class.__name__)
def test_out_of_order_data_and_batch_replay_do_not_change_result(
    spark, odd_dir, tmp_path, kind
):
    rows = generate_edge_case_datasets()[
        "trip_feed" if kind.input_schema == FEED_SCHEMA else "raw_trips"
    ]
    Random(13).shuffle(rows)
    if kind is FirstRecords:
        rows.sort(key=lambda row: (row[2], row[0], row[1]))
    job_args = [report_requests(spark, odd_dir)] if kind is totals.LiveBoxDemand else []
    make_job = partial(kind, spark, tmp_path / "table", *job_args)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    pq.write_table(
        make_arrow_table(rows[:130], kind.input_schema), landing_dir / "first.parquet"
    )
    with pytest.raises(StreamingQueryException, match="stopped after publishing"):
        stop_after_one_batch(make_job()).catch_up(landing_dir)
    pq.write_table(
        make_arrow_table(rows[130:], kind.input_schema), landing_dir / "second.parquet"
    )
    make_job().catch_up(landing_dir)
    assert_matches_sql(make_job().result(), odd_dir, JOBS[kind])


def test_ingests_each_file_exactly_once_and_logs_each_batch(spark, tmp_path):
    make_job = partial(CsvIngest, spark, tmp_path / "trips")
    for name in "ab":
        landing_dir = write_csv(
            tmp_path / "landing" / f"{name}.csv", Trip(name), Trip(name), "short"
        )
    with stop_at_publish(4), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        make_job().catch_up(landing_dir, max_batch_bytes=1)
    assert make_job().result().count() == 2

    write_csv(tmp_path / "landing" / "c.csv", Trip("c"), "")
    for _ in range(2):
        make_job().catch_up(landing_dir, max_batch_bytes=1)
    assert collect_trips(make_job().result()) == sort_trips(map(Trip, "aabbc"))
    batch_log_df = make_job().batch_log.read().filter("seconds > 0").drop("seconds")
    assert_same_rows(
        batch_log_df,
        [(0, 1, 0, 3, 0, 1, 2), (1, 1, 0, 3, 0, 1, 2), (2, 1, 0, 2, 1, 0, 1)],
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    landing_dir = write_csv(tmp_path / "landing" / "a.csv", Trip("a"))
    job = CsvIngest(spark, tmp_path / "trips")
    query = job.start(landing_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_csv(tmp_path / "b.csv", Trip("b"))
        (tmp_path / "b.csv").rename(f"{landing_dir}/b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_trips(job.result()) == sort_trips(map(Trip, "ab"))


@pytest.mark.parametrize("every", [None, "100 milliseconds"])
@pytest.mark.parametrize(
    "kind", [CsvIngest, totals.LiveWeeklyAverages], ids=["csv", "parquet"]
)
def test_late_file_with_old_mtime_is_processed_exactly_once(
    spark, tmp_path, kind, every
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, age_days in [("new", 0), ("old", 365), (None, None)]:
        if name:
            if kind is CsvIngest:
                write_csv(landing_dir / name, Trip(name))
            else:
                pq.write_table(
                    make_arrow_table([Trip(name)], kind.input_schema),
                    landing_dir / name,
                )
            os.utime(landing_dir / name, (now() - age_days * 86_400,) * 2)
        job = kind(spark, tmp_path / "table")
        query = job.start(landing_dir, every)
        query.processAllAvailable()
        query.stop()
    output_table = job.trips if kind is CsvIngest else job.table
    assert_same_rows(output_table.read().select("region"), [("new",), ("old",)])


def test_failed_batch_fails_job_and_is_retried_on_restart(spark, tmp_path):
    # Synthetic record with an invalid timestamp.
    landing_dir = write_csv(tmp_path / "landing" / "a.csv", "Prague,,,yesterday,cab")
    with pytest.raises(StreamingQueryException, match="Invalid trip time"):
        CsvIngest(spark, tmp_path / "trips").catch_up(landing_dir)
    lenient_job = CsvIngest(spark, tmp_path / "trips", strict=False)
    lenient_job.catch_up(landing_dir)
    assert collect_trips(lenient_job.result()) == [Trip("Prague", None, None, None)]


def test_late_trips_merge_sessions_across_period_boundaries(spark, tmp_path):
    period_boundary = datetime(1970, 1, 1) + timedelta(seconds=1400 * PERIOD_SECONDS)
    times = [
        period_boundary + timedelta(minutes=30 * step, seconds=-1)
        for step in range(-1, 2000)
    ]
    isolated_time = times[-1] + timedelta(days=60)
    job = LiveSessions(spark, tmp_path)
    for batch_number, batch_times in enumerate(
        [[times[0], *times[2:], isolated_time], [times[1], times[900]]]
    ):
        job.apply(
            make_trips_df(spark, [Trip(time=time) for time in batch_times]),
            Batch("test", batch_number),
        )
    expected = [
        ("Prague", "cab", times[0], times[-1], 2002),
        ("Prague", "cab", isolated_time, isolated_time, 1),
    ]
    assert_same_rows(job.result(), expected)


def test_batch_appends_only_changed_totals(spark, tmp_path):
    job = totals.LiveWeeklyAverages(spark, tmp_path)
    job.apply(
        make_trips_df(spark, [Trip(), Trip(time=default_time_plus(weeks=30))]),
        Batch("test", 0),
    )
    files_before = set(job.table.read().inputFiles())
    job.apply(make_trips_df(spark, [Trip()]), Batch("test", 1))
    assert files_before < set(job.table.read().inputFiles())
    assert job.table.read().count() == 3
    assert rows_of(job.result()) == [("Prague", 3, 2, 1.5)]


def test_late_and_undated_records_are_quarantined(spark, tmp_path):
    records = [
        (1, 1, default_time_plus(hours=3), *to_raw_record(Trip())),
        (2, 1, default_time_plus(hours=3, microseconds=1), *to_raw_record(Trip())),
        (3, 1, default_time_plus(), *to_raw_record(Trip(time=None))),
    ]
    feed_df = make_df(spark, records, FEED_SCHEMA)
    make_job = partial(totals.LiveHourlyCounts, spark, tmp_path, grace_hours=2)
    with stop_at_publish(2), pytest.raises(Stopped):
        make_job().apply(feed_df, Batch("test"))
    make_job().apply(feed_df, Batch("test"))
    assert rows_of(make_job().result()) == [("Prague", default_time_plus(), 1, 1)]
    assert_same_rows(
        make_job().set_aside.read(), [(*records[1], "late"), (*records[2], "undated")]
    )
