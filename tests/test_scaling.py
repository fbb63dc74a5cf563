"""Tests for the utilities that handle large and skewed inputs."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.brute_force import lower_median
from tests.builders import make_df
from tests.comparing import assert_same_rows, plan_of, rows_of
from tripgrid.scaling import copies, joins, ordering, workspace
from tripgrid.scaling.groups import map_groups
from tripgrid.scaling.settings import overriding


def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, any_scale
):
    sizes = {"hot": 900, None: 80, "single": 1}
    rows = [
        (key, value, value % 7 - 3)
        for key, size in sizes.items()
        for value in range(size)
    ]
    Random(1).shuffle(rows)
    df = make_df(spark, rows, "key string, value long, amount long")
    numbered_df = ordering.with_row_number(df, "number", ["value"], within=["key"])
    result_df = ordering.with_running_total(
        numbered_df, "total", "amount", ["value"], within=["key"]
    )
    expected = [
        (key, value, value % 7 - 3, value + 1, total)
        for key, size in sizes.items()
        for value, total in enumerate(
            accumulate(value % 7 - 3 for value in range(size))
        )
    ]
    assert_same_rows(result_df, expected)


def test_medians_are_exact_for_groups_of_any_size(spark, any_scale):
    rng = Random(2)
    sizes = [*range(1, 25), 166, 167, 333, 334, 999, 1000, 1001, 2001, 60_000]
    groups = {
        str(size): [rng.lognormvariate(0, 3) for _ in range(size)] for size in sizes
    }
    groups["tied"] = [rng.choice([-1.0, 0.0, 0.0, rng.random()]) for _ in range(9000)]
    groups[None] = [1.0] * 3000 + [2.0] * 3000
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rng.shuffle(rows)
    df = make_df(spark, [*rows, ("unknown", None)], "key string, value double")
    result_df = ordering.aggregate_with_median(
        df, ["key"], "value", F.count("value").alias("n")
    )
    expected = [
        (key, len(values), lower_median(values)) for key, values in groups.items()
    ]
    assert Counter(rows_of(result_df)) == Counter([*expected, ("unknown", 0, None)])


def test_quantile_splits_are_ordered_and_preserve_all_rows(spark):
    df = make_df(
        spark, [(value,) for value in [None, *range(100), *[50] * 60]], "value long"
    )
    splits = [
        [-1 if value is None else value for (value,) in rows_of(split_df)]
        for split_df in ordering.split_by_quantile(df, F.col("value"), 4)
    ]
    assert [x for split in splits for x in sorted(split)] == sorted(
        [*range(-1, 100), *[50] * 60]
    )
    assert sum(50 in split for split in splits) == 1


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts_df = make_df(
        spark, [("flood", 1001), ("one", 1), ("none", 0)], "name string, n long"
    )
    actual = rows_of(
        copies.repeat_rows(counts_df, "n", 10).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(name for name, _ in actual) == {"flood": 1001, "one": 1}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 300


@pytest.mark.parametrize(
    ("length", "join"), [(1, "BroadcastHashJoin"), (999, "SortMergeJoin")]
)
def test_measured_size_determines_join_strategy(spark, length, join):
    lookup_df = make_df(
        spark, [(1, [("a" * length,)])], "id long, notes array<struct<text: string>>"
    )
    with overriding(spark, {joins.BROADCAST_LIMIT_SETTING: "1000"}):
        assert join in plan_of(
            spark.range(9).join(joins.broadcast_if_small(lookup_df), "id")
        )


def test_work_folders_are_unique_and_under_shared_folder(spark, tmp_path):
    workspace.shared_folder(spark)
    session = SimpleNamespace(
        sparkContext=spark.sparkContext,
        conf={workspace.SHARED_FOLDER_SETTING: str(tmp_path)},
    )
    first, second = (workspace.new_work_folder(session, "trips") for _ in range(2))
    assert first != second
    assert Path(first).is_relative_to(tmp_path)


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_splits_skewed_keys_without_aqe(spark, at_scale, how):
    join_keys = [
        *["hot"] * 3000,
        *[None] * 2000,
        *["absent"] * 2000,
        *map(str, range(2000)),
    ]
    skewed_df = make_df(spark, list(enumerate(join_keys)), "number long, region string")
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(n), n) for n in range(1000, 3000)),
    ]
    lookup = joins.Lookup.of(make_df(spark, lookup_rows, "region string, value long"))
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = rows_of(
            lookup.join_to(skewed_df, ["region"], how).select(
                "*", F.spark_partition_id()
            )
        )
    expected_df = joins.null_safe_join(skewed_df, lookup.rows, ["region"], how)
    assert_same_rows(expected_df, [row[:-1] for row in actual])
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 4


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    df = make_df(spark, [(n % 3, n.bit_length()) for n in range(200)], "a long, b long")

    def count_group_rows(group):
        return {
            "a": group["a"].unique(),
            "b": group["b"].unique(),
            "count": [group.num_rows],
        }

    with overriding(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100"}):
        actual = rows_of(
            map_groups(
                df, ["a", "b"], count_group_rows, "a long, b long, count long", 2
            )
        )
    assert_same_rows(df.groupBy("a", "b").count().filter("count >= 2"), actual)


def test_checkpoint_together_preserves_order_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "together")
    try:
        checkpointed_dfs = workspace.checkpoint_together(
            *(spark.range(size) for size in (3, 0, 2))
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [df.count() for df in checkpointed_dfs] == [3, 0, 2]
    assert context.statusTracker().getJobIdsForGroup("together")


def test_checkpoint_together_raises_if_any_input_fails(spark):
    failing_df = spark.range(1).select(F.raise_error("unreadable"))
    with pytest.raises(Exception, match="unreadable"):
        workspace.checkpoint_together(spark.range(1), failing_df)
