"""End-to-end CLI tests, from CSV ingestion to reports."""

from pathlib import Path

import pytest

from tests.builders import (
    Trip,
    sort_trips,
    default_time_plus,
    make_trips_df,
    collect_trips,
    write_csv,
)
from tests.comparing import rows_of
from tripgrid.cli import main
from tripgrid.jobs.reports import rebuild_groups
from tripgrid.sources.trip_table import TripTable


@pytest.fixture
def run(spark, capsys):
    """Run a command, assert that it succeeds, and return its stdout with spaces removed."""

    def run_command(*arguments) -> str:
        assert main([str(argument) for argument in arguments], spark) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_refresh_writes_every_report(spark, run, tmp_path):
    trips = [Trip("Lima", (-77.0, -12.0)), Trip("Lima"), Trip()]
    source = write_csv(tmp_path / "in" / "a.csv", *trips)
    tables = (tmp_path / "trips", tmp_path / "groups")
    output = tmp_path / "out"
    options = ("--region", "Lima", "--box", -13, -11, -78, -76, "--datasource", "cab")
    run("refresh", source, *tables, *options, "--top-regions", 1, "--output", output)
    reports = {
        path.name: rows_of(spark.read.parquet(str(path))) for path in output.iterdir()
    }
    assert len(reports) == 10
    assert reports["weekly_avg_region"] == [(2.0,)]
    assert reports["weekly_avg_bbox_cells"] == [(1.0,)]
    assert reports["latest_datasource_top_regions"] == [
        ("Lima", "cab", default_time_plus())
    ]
    assert reports["trips_per_region"] == [("Lima", 2), ("Prague", 1)]


def test_reports_are_printed(spark, run, tmp_path):
    table = tmp_path / "trips"
    TripTable(spark, table).replace(make_trips_df(spark, [Trip(), Trip(), Trip("7")]))
    assert "|Prague|cab|" in run("report", table, tmp_path / "groups")
    groups_output = run(
        "groups", tmp_path / "groups", "--region", "7", "--datasource", "cab"
    )
    assert "|7|Afternoon|" in groups_output and "Prague" not in groups_output
    sql_options = ("--grouped-table", tmp_path / "groups", "--number", "min_trips=2")
    assert "|Prague|cab|2|2|2|" in run(
        "sql", table, "similar_trips_by_datasource", *sql_options
    )
    assert "|Monday|3|" in run("frequencies", table)
    assert "|region|7|1.0|" in run("analyst-report", table, "--regions", "7")
    assert "Prague" not in run(
        "scan", table, "--first-day", "2024-05-06", "--region", "7"
    )
    box = ("--box", 50, 50, 14, 15)
    assert "|3.0|" in run(
        "weekly-average", table, *box, "--location-filter", "destination"
    )
    assert "|1.0|" in run(
        "sql", table, "region_average", "--text", "region=7", "--number", "x=1"
    )


def test_ingestion_and_table_maintenance_commands(spark, run, tmp_path):
    table = tmp_path / "trips"
    source = write_csv(tmp_path / "in" / "a.csv", Trip(), "short")
    run("watch", source, table)
    for _ in range(2):
        run("ingest", source, table, "--append", "--delivery", "monday")
    assert "|3|short|malformed|" in run("screen", source, table, tmp_path / "held")
    assert "|1|3|0|3|" in run("insert-unseen", source, table)
    assert "|2024-05-06|3|3|1|" in run("compact", table)
    assert run("superseded", table).count("trip_date=2024-05-06") == 3
    run(
        "replace-days",
        source,
        table,
        "--first-day",
        "2024-05-01",
        "--last-day",
        "2024-05-31",
    )
    run("watch", source, table)
    assert collect_trips(TripTable(spark, table).scan()) == sort_trips([Trip()])


def test_standardise_and_withdraw_commands(spark, run, tmp_path):
    raw, trusted, groups = (tmp_path / name for name in ("raw", "trusted", "groups"))
    TripTable(spark, raw).replace(
        make_trips_df(spark, [Trip(), Trip(), Trip(datasource="CAB")])
    )
    assert "|datasource|1|" in run("standardise", raw, trusted)
    rebuild_groups(TripTable(spark, trusted).scan(), groups)
    assert "|3|0|NULL|NULL|" in run("withdraw", trusted, groups, "cab")
    assert Path(run("superseded", groups).strip()).is_dir()


def test_streaming_and_predefined_query_commands(spark, run, odd_dir, tmp_path):
    make_trips_df(spark, [Trip()]).write.parquet(str(tmp_path / "landing"))
    paths = tmp_path / "landing", tmp_path / "weeks"
    assert "|Prague|1|1|1.0|" in run("stream", *paths, "--job", "weekly-averages")
    box_stream_paths = f"{odd_dir}/trip_feed*", tmp_path / "demand", odd_dir
    assert "onlyshowingtop1row" in run("stream-boxes", *box_stream_paths, "--rows", 1)
    assert "|Prague|" in run("query", odd_dir, "top_regions")


def test_failures_log_error_and_return_nonzero_exit_code(spark, tmp_path, caplog):
    # The malformed timestamp is synthetic test data.
    source = write_csv(tmp_path / "in" / "a.csv", "Prague,,,yesterday,cab")
    assert main(["ingest", source, str(tmp_path / "trips")], spark) == 1
    assert main(["frequencies", str(tmp_path / "trips")], spark) == 1
    assert "Invalid trip time 'yesterday'" in caplog.text
    assert "There is no table" in caplog.text
