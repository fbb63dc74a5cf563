"""Tests for CSV ingestion, the raw line archive and table storage."""

import gzip
import json
import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    HEADER,
    Trip,
    sort_trips,
    default_time_plus,
    make_trips_df,
    collect_trips,
    write_csv,
)
from tests.comparing import assert_same_rows, plan_of, rows_of
from tripgrid.scaling.settings import overriding
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import FILE_SCHEMA, TRIP_FIELDS
from tripgrid.sources import archive, csv_files
from tripgrid.sources.csv_files import CsvFiles, LineCounts
from tripgrid.sources.datasets import raw_trips, trip_file_lines
from tripgrid.sources.table import MAX_LOADS, NULL_PARTITION, Batch, Table
from tripgrid.sources.trip_table import TripTable

SMALL_BLOCKS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # The malformed lines are synthetic test data.
    write_csv(tmp_path / "plain.csv", 'NA,o,d, t ,""', "", "a,b", 'a"b,,,,', HEADER)
    reordered_header = (
        "datasource,remark,datetime,destination_coord,origin_coord,region"
    )
    write_csv(
        tmp_path / "deep" / "reordered.csv",
        '"s, ""x""",note,t,d,o,',
        header=reordered_header,
    )
    write_csv(tmp_path / "misspelt.csv", "r,o,d,t,s", header=HEADER.upper())
    write_csv(tmp_path / "headless.csv", HEADER, header="")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "exported.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\nr,o,d,t,s".encode("utf-8-sig"))
    )
    files = CsvFiles.open(spark, tmp_path)
    null_fields = (None,) * 5
    expected = [
        (2, "accepted", "NA", "o", "d", " t ", None),
        (3, "blank", *null_fields),
        (4, "malformed", *null_fields),
        (5, "malformed", *null_fields),
        (6, "accepted", *TRIP_FIELDS),
        (2, "accepted", None, "o", "d", "t", 's, "x"'),
        *[(2, "bad_header", *null_fields)] * 2,
        (2, "accepted", "r", "o", "d", "t", "s"),
    ]
    assert_same_rows(files.rows().select("line_no", "status", *TRIP_FIELDS), expected)
    assert files.line_counts() == LineCounts(
        files=5, bad_headers=2, rows=9, blank_rows=1
    )


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path):
    line_numbers = range(2, 600)
    lines = [f"{number},,,," for number in line_numbers]
    lines[200] += "longer than a block" * 100
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / name, *lines)
    with overriding(spark, SMALL_BLOCKS):
        df = CsvFiles.open(spark, tmp_path).rows()
        actual = rows_of(
            df.select("line_no", df.region.cast("long"), F.spark_partition_id())
        )
        assert ") Exchange" not in plan_of(df)
    assert sorted(row[:2] for row in actual) == sorted(
        [*zip(line_numbers, line_numbers)] * 2
    )
    assert len({row[2] for row in actual}) > 10


def test_lines_are_not_sorted_or_shuffled_even_above_broadcast_limit(
    spark, at_scale, tmp_path
):
    for number in range(20):
        write_csv(tmp_path / f"{number}.csv", f"{number},,,,")
    write_csv(tmp_path / "large.csv", *(f"{number},,,," for number in range(20, 1000)))
    checkpoint_patch = patch.object(
        csv_files, "checkpoint_and_measure", wraps=csv_files.checkpoint_and_measure
    )
    with overriding(spark, SMALL_BLOCKS), checkpoint_patch as checkpoint_spy:
        files = CsvFiles.open(spark, tmp_path)
        dfs = [files.records(), files.rows()]
        for df in dfs:
            actual = rows_of(df.select(df.region.cast("long"), F.spark_partition_id()))
            assert sorted(number for number, _ in actual) == list(range(1000))
            assert (
                len({partition_id for number, partition_id in actual if number >= 20})
                > 10
            )
            assert plan_of(df).count(") BroadcastExchange") > 1
        for plan in map(plan_of, [*dfs, checkpoint_spy.call_args.args[0]]):
            assert not re.search(r"\) (Sort|Exchange)\b.*\nInput .*line_text", plan)


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    write_csv(tmp_path / "joined.csv", "a,,,,", HEADER, HEADER)
    write_csv(tmp_path / "late.csv", HEADER, "b,,,,", header="exported today")
    write_csv(tmp_path / "bad.csv", f"{HEADER},region", header=f"{HEADER},region")
    records_df = CsvFiles.open(spark, tmp_path).records().select(*TRIP_FIELDS)
    assert_same_rows(
        records_df, [("a", None, None, None, None), TRIP_FIELDS, TRIP_FIELDS]
    )


def test_line_numbering_fails_when_file_splits_change(spark, tmp_path):
    write_csv(tmp_path / "a.csv", *[Trip()] * 50)
    df = CsvFiles.open(spark, tmp_path).rows()
    with overriding(spark, SMALL_BLOCKS), pytest.raises(
        PySparkException, match="changed while"
    ):
        df.count()


def test_restored_files_match_archive_when_split_into_parts(spark, odd_dir, tmp_path):
    lines_df = trip_file_lines(spark, odd_dir)
    archive.restore_files(lines_df, tmp_path / "files", lines_per_part=9)
    restored_df = CsvFiles.open(spark, tmp_path / "files").rows()
    restored_df = restored_df.withColumn(
        "file_id", archive.restored_file_id("file_path")
    )
    columns = ("file_id", "line_text", "status", *TRIP_FIELDS)
    archived_df = archive.parse_archived_lines(lines_df)
    assert_same_rows(
        restored_df.select(*columns), rows_of(archived_df.select(*columns))
    )
    assert restored_df.groupBy("file_path").count().agg(F.max("count")).first()[0] <= 9


def test_trip_table_preserves_all_rows_and_writes_sorted_files(
    spark, odd_dir, tmp_path
):
    trips_df = raw_trips(spark, odd_dir)
    TripTable(spark, tmp_path).replace(trips_df)
    stored_df = TripTable(spark, tmp_path).scan()
    assert collect_trips(stored_df) == collect_trips(trips_df)
    for file in stored_df.inputFiles():
        sort_keys = pq.ParquetFile(urlparse(file).path).read(["region", "datasource"])
        sort_order = [(name, "ascending") for name in sort_keys.column_names]
        assert sort_keys == sort_keys.sort_by(sort_order, null_placement="at_start")


def test_skewed_partition_is_written_to_multiple_files_and_small_partition_to_one(
    spark, tmp_path
):
    skewed_df = make_trips_df(
        spark, [Trip()] * 20_000 + [Trip(time=None)] * 8
    ).repartition(8)
    table = TripTable(spark, tmp_path)
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        table.replace(checkpoint(skewed_df))
    assert len(table.read(["2024-05-06"]).inputFiles()) > 1
    assert len(table.read([NULL_PARTITION]).inputFiles()) == 1


def test_scan_prunes_partitions_outside_date_range(spark, tmp_path):
    times = [
        datetime(2024, 5, 5, 23, 59, 59),
        datetime(2024, 5, 6),
        default_time_plus(days=1),
        default_time_plus(days=2),
    ]
    table = TripTable(spark, tmp_path)
    table.replace(make_trips_df(spark, [Trip(time=time) for time in [*times, None]]))
    scanned_df = table.scan(date(2024, 5, 6), date(2024, 5, 7))
    partitions = {Path(file).parent.name for file in scanned_df.inputFiles()}
    assert partitions == {"trip_date=2024-05-06", "trip_date=2024-05-07"}
    assert table.scan(first_day=date(2024, 5, 6)).count() == 3
    assert table.scan(last_day=date(2024, 5, 4)).count() == 0
    assert table.scan(region="").count() == 0


def test_replace_is_idempotent_and_append_deduplicates_by_batch_id(spark, tmp_path):
    trips_df = make_trips_df(spark, [Trip(), Trip()])
    for _ in range(2):
        TripTable(spark, tmp_path).replace(trips_df)
    initial_files = set(TripTable(spark, tmp_path).scan().inputFiles())
    for batch_id in (None, None, Batch("sender", 4), Batch("sender", 4)):
        TripTable(spark, tmp_path).append(trips_df, batch_id)
    stored_df = TripTable(spark, tmp_path).scan()
    assert stored_df.count() == 8
    assert initial_files < set(stored_df.inputFiles())


def test_replace_is_atomic_and_never_deletes_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    table = TripTable(spark, tmp_path)
    table.replace(make_trips_df(spark, [Trip()]))
    initial_files = set(tmp_path.rglob("*"))
    error_expr = F.raise_error("lost").cast("string")
    failing_df = make_trips_df(spark, [Trip()]).withColumn("region", error_expr)
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_trips(TripTable(spark, tmp_path).scan()) == [Trip()]
    table.replace(make_trips_df(spark, []))
    assert TripTable(spark, tmp_path).scan().count() == 0
    assert initial_files <= set(tmp_path.rglob("*"))


def test_superseded_folders_exclude_live_and_staged_data(spark, tmp_path):
    table = TripTable(spark, tmp_path)
    table.replace(make_trips_df(spark, [Trip(), Trip(time=None)]))
    (old_file,) = table.read(["2024-05-06"]).inputFiles()
    table.replace_partitions(make_trips_df(spark, [Trip()]), ["2024-05-06"])
    table.stage(make_trips_df(spark, [Trip()]))
    assert table.superseded_folders() == [str(Path(urlparse(old_file).path).parent)]


def test_frequent_batches_are_compacted_without_rewriting_large_load(spark, tmp_path):
    history = [Trip(origin=(step / 997, step / 991)) for step in range(9000)]
    table = TripTable(spark, tmp_path)
    table.replace(make_trips_df(spark, history))
    large_files = set(table.read().inputFiles())
    batch_numbers = range(MAX_LOADS + 3)
    for number in batch_numbers:
        table.append_and_fold(
            make_trips_df(spark, [Trip(str(number))]), Batch("stream", number)
        )
        assert Table.open(spark, tmp_path).version == table.version
        assert len(table.version.loads["2024-05-06"]) <= MAX_LOADS
    assert large_files < set(table.read().inputFiles())
    assert collect_trips(table.read()) == sort_trips(
        [*history, *(Trip(str(n)) for n in batch_numbers)]
    )


def test_mismatched_schema_or_partitioning_is_rejected(spark, tmp_path):
    trips_df = make_trips_df(spark, [Trip()]).withColumn("file_id", F.lit(1))
    TripTable(spark, tmp_path, [FILE_SCHEMA["file_id"]]).append(trips_df)
    string_id_df = trips_df.withColumn("file_id", F.lit("one"))
    with pytest.raises(ValueError, match="another layout"):
        TripTable(spark, tmp_path, [string_id_df.schema["file_id"]]).append(
            string_id_df
        )
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, tmp_path, trips_df.drop("file_id").schema).append(trips_df)
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, tmp_path, trips_df.schema).read()


def publish_without_layout(table: Table) -> None:
    """Republish the current version in the legacy format, which has column names but no layout."""
    next_version = table.version.number + 1
    loads = table.version.loads
    batches = table.version.batches
    legacy_manifest = {
        "number": next_version,
        "columns": list(TRIP_FIELDS),
        "loads": loads,
        "batches": batches,
    }
    Path(table.path, "versions", f"{next_version:010d}.json").write_text(
        json.dumps(legacy_manifest)
    )


def test_legacy_version_file_preserves_rows_columns_and_batch_ids(spark, tmp_path):
    trips = [Trip("first", time=None), Trip("second"), Trip("third")]
    first_df, second_df, third_df = (make_trips_df(spark, [trip]) for trip in trips)
    TripTable(spark, tmp_path).append(first_df, Batch("feed", 4))
    evolved_table = TripTable(spark, tmp_path, [FILE_SCHEMA["file_id"]])
    evolved_table.append(second_df.withColumn("file_id", F.lit(7)))
    publish_without_layout(evolved_table)
    assert Table.open(spark, tmp_path).superseded_folders() == []
    table = TripTable(spark, tmp_path)
    table.append(first_df, Batch("feed", 4))
    table.append(third_df, Batch("feed", 5))
    assert collect_trips(TripTable(spark, tmp_path).scan()) == sort_trips(trips)
    lineage_df = Table.open(spark, tmp_path).read().select("region", "file_id")
    assert_same_rows(lineage_df, [("first", None), ("second", 7), ("third", None)])


@pytest.mark.parametrize("stored", [[], [Trip("first")]])
@pytest.mark.parametrize("partition_by", [None, "region"])
def test_empty_and_unpartitioned_legacy_tables_accept_appends(
    spark, tmp_path, stored, partition_by
):
    trips_df = make_trips_df(spark, stored)
    table = Table(spark, tmp_path, trips_df.schema, partition_by)
    table.replace(trips_df)
    publish_without_layout(table)
    reopened_table = Table(spark, tmp_path, trips_df.schema, partition_by)
    reopened_table.append(make_trips_df(spark, [Trip("second")]))
    assert collect_trips(reopened_table.read()) == sort_trips([*stored, Trip("second")])


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = TripTable(spark, tmp_path)
    stale_writer = TripTable(spark, tmp_path)
    writer.append(make_trips_df(spark, [Trip("first")]))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_trips_df(spark, [Trip("second")]))
    assert collect_trips(TripTable(spark, tmp_path).scan()) == sort_trips(
        [Trip("first")]
    )


def test_scanning_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TripTable(spark, tmp_path / "nothing").scan()
