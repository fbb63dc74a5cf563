"""Test the tables written by the batch jobs, including failure recovery and idempotent reruns."""

from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    HEADER,
    Stopped,
    Trip,
    to_raw_record,
    to_csv_line,
    make_df,
    sort_trips,
    default_time_plus,
    stop_at_publish,
    make_trips_df,
    collect_trips,
    write_csv,
)
from tests.comparing import assert_same_rows, rows_of
from tripgrid import BoundingBox
from tripgrid.errors import VerificationError
from tripgrid.jobs import merging, reports, screening
from tripgrid.jobs.compaction import compact
from tripgrid.jobs.group_merging import GroupTotals
from tripgrid.jobs.ingest import LoadReport, ingest_csv
from tripgrid.jobs.standardising import standardise
from tripgrid.jobs.withdrawal import withdraw
from tripgrid.schema import FEED_SCHEMA, FILE_LINE_SCHEMA, FILE_SCHEMA, GROUP_KEYS
from tripgrid.sources.csv_files import CsvFiles
from tripgrid.sources.datasets import trip_file_lines, trip_files
from tripgrid.sources.grouped_table import GroupedTable
from tripgrid.sources.table import MAX_LOADS, Batch, Table
from tripgrid.sources.trip_table import TripTable

# Synthetic CSV line with an invalid destination and timestamp.
BAD_TIME_LINE = "Prague,,nowhere,yesterday,cab"


def stored(spark, path) -> list[Trip]:
    return collect_trips(TripTable(spark, path).read())


def make_trip_table(spark, path, *loads: list[Trip]) -> TripTable:
    table = TripTable(spark, path)
    for trips in loads:
        table.append(make_trips_df(spark, trips))
    return table


def inject_write_fault(transform):
    """Patch ``Table`` to apply ``transform`` to every DataFrame before writing it."""
    original_stage = Table.stage_as_is
    return patch.object(
        Table,
        "stage_as_is",
        lambda table, df, *args: original_stage(table, transform(df), *args),
    )


def test_ingest_reports_row_counts_and_overwrites_unless_appending(spark, tmp_path):
    source = write_csv(
        tmp_path / "in" / "a.csv", Trip(), Trip(), "", "short", Trip(time=None)
    )
    write_csv(tmp_path / "in" / "b.csv", Trip(), header=HEADER.upper())
    for append in (False, False, True):
        report = ingest_csv(spark, source, tmp_path / "trips", append=append)
    assert replace(report, seconds=0) == LoadReport(
        files=2,
        bad_headers=1,
        rows_read=6,
        rows_blank=1,
        rows_rejected=2,
        rows_loaded=3,
    )
    assert report.seconds > 0
    assert stored(spark, tmp_path / "trips") == sort_trips(
        [Trip(), Trip(), Trip(time=None)] * 2
    )


def test_ingest_fails_on_invalid_timestamp_only_in_strict_mode(spark, tmp_path):
    target = make_trip_table(spark, tmp_path / "trips", [Trip("old")]).path
    source = write_csv(tmp_path / "in" / "a.csv", BAD_TIME_LINE)
    with pytest.raises(PySparkException, match="Invalid trip time 'yesterday'"):
        ingest_csv(spark, source, target)
    assert stored(spark, target) == [Trip("old")]
    ingest_csv(spark, source, target, strict=False)
    assert stored(spark, target) == [Trip("Prague", None, None, None)]


def test_audited_load_verifies_row_count_and_logs_duration(spark, odd_dir, tmp_path):
    input_dfs = trip_files(spark, odd_dir), trip_file_lines(spark, odd_dir)
    paths = tmp_path / "trips", tmp_path / "audit"
    with inject_write_fault(lambda df: df.limit(3)), pytest.raises(VerificationError):
        screening.load_with_audit(*input_dfs, *paths)
    summary_df = screening.load_with_audit(*input_dfs, *paths)
    assert (
        len(stored(spark, paths[0]))
        == summary_df.agg(F.sum("loaded_rows")).first()[0]
        > 3
    )
    audit_df = Table(
        spark, paths[1], summary_df.withColumn("load_seconds", F.lit(0.0)).schema
    ).read()
    assert audit_df.filter("load_seconds > 0").count() == summary_df.count()


def test_valid_lines_are_loaded_and_invalid_lines_are_quarantined(spark, tmp_path):
    source = write_csv(
        tmp_path / "in" / "a.csv", Trip(), "", BAD_TIME_LINE, "short", ",,,,"
    )
    raw_df = CsvFiles.open(spark, source).rows()
    load_args = raw_df, tmp_path / "trips", tmp_path / "held", Batch("monday")
    with stop_at_publish(2), pytest.raises(Stopped):
        screening.load_with_quarantine(*load_args)
    quarantined_df = screening.load_with_quarantine(*load_args)
    assert_same_rows(
        Table(spark, tmp_path / "held", quarantined_df.schema).read(),
        rows_of(quarantined_df),
    )
    expected = [
        (4, BAD_TIME_LINE, "invalid_destination,invalid_time"),
        (5, "short", "malformed"),
    ]
    assert_same_rows(quarantined_df.drop("file_path"), expected)
    assert stored(spark, tmp_path / "trips") == sort_trips([Trip(), Trip(*[None] * 5)])


def test_batch_is_loaded_in_full_or_quarantined_unchanged(spark, tmp_path):
    bad_point_record = ("Prague", "nowhere", None, None, "cab")
    valid_batch = [
        (1, 1, default_time_plus(), *to_raw_record(Trip())),
        (1, 2, default_time_plus(), *bad_point_record),
    ]
    invalid_batch = [
        (2, 7, default_time_plus(), *to_raw_record(Trip())),
        (2, 8, default_time_plus(), *BAD_TIME_LINE.split(",")),
    ]
    feed_df = make_df(spark, valid_batch + invalid_batch, FEED_SCHEMA)
    batch_status_df = screening.load_valid_batches(
        feed_df, tmp_path / "trips", tmp_path / "held"
    )
    assert_same_rows(
        batch_status_df, [(1, "loaded", 2, 0, None, 2), (2, "refused", 2, 1, 8, 0)]
    )
    assert stored(spark, tmp_path / "trips") == sort_trips(
        [Trip(), Trip("Prague", None, None, None)]
    )
    assert_same_rows(Table(spark, tmp_path / "held", FEED_SCHEMA).read(), invalid_batch)


def test_replace_days_overwrites_full_range_and_preserves_other_partitions(
    spark, tmp_path
):
    out_of_range = [
        Trip(time=time)
        for time in (None, datetime(2024, 5, 5, 23, 59, 59), default_time_plus(days=2))
    ]
    table = make_trip_table(
        spark,
        tmp_path,
        [*out_of_range, Trip("old"), Trip("old", time=default_time_plus(days=1))],
    )
    original_files = set(table.scan().inputFiles())
    new_trip = Trip("new", time=datetime(2024, 5, 6))
    incoming_df = make_trips_df(
        spark, [new_trip, new_trip, *out_of_range, Trip(time=datetime(2024, 5, 8))]
    )
    for _ in range(2):
        merging.replace_days(table, incoming_df, date(2024, 5, 6), date(2024, 5, 7))
    assert stored(spark, tmp_path) == sort_trips([*out_of_range, new_trip, new_trip])
    assert len(original_files & set(table.scan().inputFiles())) == len(out_of_range)
    with pytest.raises(ValueError, match="after the last"):
        merging.replace_days(table, incoming_df, date(2024, 5, 7), date(2024, 5, 6))


def test_insert_unseen_adds_only_missing_occurrences_and_is_idempotent(spark, tmp_path):
    null_trip = Trip(*[None] * 5)
    partial_trip = Trip(origin=(None, 3.0))
    table = make_trip_table(
        spark, tmp_path, [Trip(), null_trip, null_trip, Trip("other")]
    )
    incoming_df = make_trips_df(
        spark, [Trip(), Trip(), Trip(), null_trip, partial_trip]
    )
    with stop_at_publish(), pytest.raises(Stopped):
        merging.insert_unseen(table, incoming_df)
    summary_dfs = [
        merging.insert_unseen(TripTable(spark, tmp_path), incoming_df) for _ in range(2)
    ]
    assert [df.agg(F.sum("inserted")).first()[0] for df in summary_dfs] == [3, 0]
    assert stored(spark, tmp_path) == sort_trips(
        [*[Trip()] * 3, null_trip, null_trip, partial_trip, Trip("other")]
    )


@pytest.mark.parametrize("loads", [[[1, 4], [2, 5], [3]], [[3, 5], [1, 2, 3, 4]]])
def test_latest_file_version_is_kept_regardless_of_load_order(spark, tmp_path, loads):
    file_versions = {1: ("a", 1), 2: ("a", 2), 3: ("a", 2), 4: ("b", 1), 5: ("b", 2)}
    file_contents = {
        n: [HEADER, to_csv_line(Trip(str(n), time=default_time_plus(days=n % 2)))]
        for n in range(1, 5)
    }
    rows = [
        (n, *line) for n, lines in file_contents.items() for line in enumerate(lines)
    ]
    lines_df = make_df(spark, rows, FILE_LINE_SCHEMA)

    def load_files(file_ids):
        files = [
            (n, file_versions[n][0], default_time_plus(days=file_versions[n][1]))
            for n in file_ids
        ]
        store = merging.FileVersions(spark, tmp_path / "trips", tmp_path / "ledger")
        store.apply(make_df(spark, files, FILE_SCHEMA), lines_df)
        return store

    with stop_at_publish(2), pytest.raises(Stopped):
        load_files(loads[0])
    *_, store = map(load_files, loads)
    assert collect_trips(store.trips.read()) == [
        Trip("3", time=default_time_plus(days=1))
    ]
    assert_same_rows(
        store.ledger.read().select("file_name", "file_id"), [("a", 3), ("b", 5)]
    )


def test_group_merge_applies_batch_exactly_once(spark, tmp_path):
    existing_trips = [Trip(datasource="b, c"), Trip("Turin")]
    GroupTotals(spark, tmp_path).rebuild(make_trips_df(spark, existing_trips))
    incoming_df = make_trips_df(
        spark, [Trip(datasource="b, c"), Trip(datasource="b"), Trip(None)]
    )
    with stop_at_publish(), pytest.raises(Stopped):
        GroupTotals(spark, tmp_path).merge(incoming_df, Batch("monday"))
    for _ in range(2):
        GroupTotals(spark, tmp_path).merge(incoming_df, Batch("monday"))
    groups_df = GroupTotals(spark, tmp_path).groups()
    expected = [
        ("Prague", 3, "b, b, c", "updated"),
        ("Turin", 1, "cab", "unchanged"),
        (None, 1, "cab", "inserted"),
    ]
    assert_same_rows(
        groups_df.select("region", "trip_count", "datasources", "outcome"), expected
    )


def test_compaction_minimises_file_count_and_is_idempotent(spark, any_scale, tmp_path):
    batch = [*(Trip(name) for name in "fbdac"), *[Trip("e")] * 6, Trip(time=None)]
    loads = [*[batch] * 3, [*batch, Trip(time=default_time_plus(days=1))]]
    table = make_trip_table(spark, tmp_path, *loads)
    expected = [
        (date(2024, 5, 6), 44, 4, 3),
        (date(2024, 5, 7), 1, 1, 1),
        (None, 4, 4, 1),
    ]
    assert_same_rows(compact(table, rows_per_file=20), expected)
    assert stored(spark, tmp_path) == sort_trips(
        trip for trips in loads for trip in trips
    )
    grouped_by_file = (
        table.read(["2024-05-06"])
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    region_ranges = sorted(
        rows_of(grouped_by_file.agg(F.min("region"), F.max("region")).drop("file"))
    )
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(region_ranges)
    )

    version = table.version
    assert_same_rows(
        compact(table, rows_per_file=20),
        [(*row[:2], row[3], row[3]) for row in expected],
    )
    assert TripTable(spark, tmp_path).version == version


def test_corrupted_or_interrupted_compaction_is_not_committed(spark, tmp_path):
    table = make_trip_table(spark, tmp_path, [Trip()], [Trip()])
    version = table.version
    shifted_time = F.col("datetime") + F.expr("INTERVAL 1 MICROSECOND")
    write_fault = inject_write_fault(lambda df: df.withColumn("datetime", shifted_time))
    with write_fault, pytest.raises(VerificationError, match="2024-05-06"):
        compact(table)
    with stop_at_publish(), pytest.raises(Stopped):
        compact(table)
    assert TripTable(spark, tmp_path).version == version
    assert stored(spark, tmp_path) == [Trip(), Trip()]


def test_compaction_preserves_lineage_columns(spark, tmp_path):
    make_trip_table(spark, tmp_path, [Trip()])
    for field in (FILE_SCHEMA["file_id"], FEED_SCHEMA["batch_id"]):
        with_lineage_df = make_trips_df(spark, [Trip()]).withColumn(
            field.name, F.lit(7)
        )
        TripTable(spark, tmp_path, lineage=[field]).append(with_lineage_df)
    assert rows_of(compact(make_trip_table(spark, tmp_path, [Trip()]))) == [
        (date(2024, 5, 6), 4, 4, 1)
    ]
    lineage_df = TripTable(spark, tmp_path).read().select("file_id", "batch_id")
    assert_same_rows(lineage_df, [(7, None), (None, 7), (None, None), (None, None)])


def test_group_merge_writes_only_changed_groups(spark, tmp_path):
    table = GroupTotals(spark, tmp_path)
    table.rebuild(make_trips_df(spark, [Trip(f"{n**7:x}") for n in range(5000)]))
    original_files = set(table.read().inputFiles())
    for batch_number in range(MAX_LOADS + 1):
        table.merge(
            make_trips_df(spark, [Trip("1"), Trip("new")]),
            Batch("stream", batch_number),
        )
        latest_load_df = spark.read.parquet(
            f"{tmp_path}/data/load=v{table.version.number}-*"
        )
        assert latest_load_df.count() == 2
    groups_df = table.groups().select("region", "trip_count", "outcome")
    changed_df = groups_df.filter("outcome != 'unchanged'")
    assert_same_rows(
        changed_df, [("1", MAX_LOADS + 2, "updated"), ("new", MAX_LOADS + 1, "updated")]
    )
    assert original_files < set(table.read().inputFiles())
    superseded_folders = Table.open(spark, tmp_path).superseded_folders()
    assert len(superseded_folders) == MAX_LOADS - 1
    assert all(Path(folder).is_dir() for folder in superseded_folders)


def test_withdrawal_rerun_recovers_from_failure_between_table_commits(spark, tmp_path):
    retained_trips = [
        Trip(datasource="a, b"),
        Trip(datasource=None),
        Trip("Turin", time=default_time_plus(days=1)),
    ]
    withdrawn_trips = [
        Trip(datasource="b"),
        Trip(datasource="b"),
        Trip("Lima", time=None, datasource="b"),
    ]
    table = make_trip_table(spark, tmp_path / "trips", retained_trips + withdrawn_trips)
    reports.rebuild_groups(table.read(), tmp_path / "groups")

    def run_withdrawal() -> tuple:
        tables = TripTable(spark, table.path), GroupedTable(spark, tmp_path / "groups")
        withdraw(*tables, "b")
        return tables

    with stop_at_publish(2), pytest.raises(Stopped):
        run_withdrawal()
    trip_table, grouped_table = run_withdrawal()
    assert collect_trips(trip_table.read()) == sort_trips(retained_trips)
    assert trip_table.version.loads["2024-05-07"] == table.version.loads["2024-05-07"]
    actual_df = grouped_table.read().select("region", "trip_count", "datasources")
    assert_same_rows(actual_df, [("Prague", 2, "a, b"), ("Turin", 1, "cab")])
    assert [rerun_table.version for rerun_table in run_withdrawal()] == [
        trip_table.version,
        grouped_table.version,
    ]


def test_withdrawal_report_rescans_only_updated_grouped_table(spark, tmp_path):
    null_trip = Trip(None, None, None, None, None)
    retained_trips = [
        Trip(),
        Trip(datasource="B"),
        null_trip,
        null_trip,
        Trip("", datasource=""),
    ]
    withdrawn_trips = [
        trip._replace(datasource="b")
        for trip in (Trip(), Trip(), null_trip, Trip("Lima"))
    ]
    trip_table = make_trip_table(
        spark, tmp_path / "trips", retained_trips + withdrawn_trips
    )
    reports.rebuild_groups(trip_table.read(), tmp_path / "groups")
    grouped_table = GroupedTable(spark, tmp_path / "groups")
    report_df = withdraw(trip_table, grouped_table, "b")
    expected = [
        ("Prague", 2, 2, 2, "B, cab"),
        (None, 1, 2, 2, None),
        ("", 0, 1, 1, ""),
        ("Lima", 1, 0, None, None),
    ]
    assert_same_rows(report_df.drop(*GROUP_KEYS[1:]), expected)
    assert set(report_df.inputFiles()) == set(grouped_table.read().inputFiles())


def test_withdrawal_updates_only_affected_groups_when_tables_are_out_of_sync(
    spark, tmp_path
):
    trip_table = make_trip_table(
        spark, tmp_path / "trips", [Trip(), Trip(datasource="b"), Trip("Turin")]
    )
    groups_df = reports.rebuild_groups(trip_table.read(), tmp_path / "groups")
    grouped_table = GroupedTable(spark, tmp_path / "groups")
    grouped_table.append(groups_df.filter("region = 'Prague'"))
    ungrouped_trips = [
        Trip(),
        Trip("Turin"),
        Trip("Turin", datasource="b"),
        Trip("Lima"),
    ]
    trip_table.append(make_trips_df(spark, ungrouped_trips))
    report_df = withdraw(trip_table, grouped_table, "b").drop(*GROUP_KEYS[1:])
    assert_same_rows(
        report_df, [*[("Prague", 1, 2, 2, "cab")] * 2, ("Turin", 1, 2, 1, "cab")]
    )
    assert_same_rows(
        grouped_table.read().select("region", "trip_count"),
        [("Prague", 2), ("Turin", 1)],
    )


def test_standardise_applies_and_records_each_repair(spark, tmp_path):
    distant_trip = Trip(origin=(120.0, 14.4))
    cases = [
        *[(Trip(), Trip(), None)] * 3,
        (Trip(" PRAGUE", datasource="Cab"), Trip(), "region,datasource"),
        (Trip("prague", origin=(50.1, 14.4)), Trip(), "region,origin"),
        (
            Trip(None, (0.0, -0.0), (None, 3.0)),
            Trip(None, None, None),
            "origin,destination",
        ),
        (Trip(origin=None, destination=(50.0, 14.5)), Trip(origin=None), "destination"),
        (distant_trip, distant_trip, None),
    ]
    standardised_df = standardise(
        make_trips_df(spark, [raw for raw, _, _ in cases]), tmp_path
    )
    assert collect_trips(standardised_df) == sort_trips(trip for _, trip, _ in cases)
    assert_same_rows(standardised_df.select("repairs"), [case[2:] for case in cases])


def test_standard_reports_respect_settings_and_write_all_groups(spark, tmp_path):
    trips = [
        *[Trip("A", origin=(1.0, 2.0), datasource="x")] * 3,
        Trip("A", time=default_time_plus(weeks=2)),
    ]
    bbox = BoundingBox(2, 2, 1, 1)
    settings = reports.ReportSettings("A", bbox, "x", top_regions=1, top_groups=1)
    report_dfs = reports.run_standard_reports(
        make_trips_df(spark, [*trips, Trip("B")]), tmp_path, settings
    )
    assert list(map(rows_of, report_dfs)) == [
        [("A", "Afternoon", 2.0, 1.0, 50.0, 14.5, 3, "x")],
        [(3.0,)],
        [(2.0,)],
        [("A", "cab", default_time_plus(weeks=2))],
        [("A",)],
    ]
    assert GroupedTable(spark, tmp_path).read().count() == 3


def test_refresh_fails_fast_and_can_be_retried(spark, tmp_path):
    source = write_csv(tmp_path / "in" / "a.csv", Trip(), BAD_TIME_LINE)
    paths = source, tmp_path / "trips", tmp_path / "groups"
    with pytest.raises(PySparkException, match="Invalid trip time"):
        reports.refresh(spark, *paths)
    assert not paths[2].exists()
    with stop_at_publish(2), pytest.raises(Stopped):
        reports.refresh(spark, *paths, strict=False)
    result = reports.refresh(spark, *paths, strict=False)
    assert (
        len(stored(spark, paths[1]))
        == result.groups.agg(F.sum("trip_count")).first()[0]
        == 2
    )
