"""Row numbers, running totals and exact medians for groups too large for one task.

A window function sorts each group in a single task. These functions range-partition the data
across the cluster instead, then apply a per-partition offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.scaling.joins import Lookup, null_safe_join
from tripgrid.scaling.workspace import checkpoint

Order = Sequence[Column | str]

# The quantile sketch has a relative rank error of at most 1 / accuracy, so the two quantiles below
# always bound the median.
_SKETCH_ACCURACY = 1000
_MEDIAN_QUANTILE_BOUNDS = (0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY)


def with_position(df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
    """Add a stable, unique ID that increases with ``order_by``, with gaps between partitions."""
    return checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number for each ``within`` group, ordered by ``order_by``.

    The group keys must have low cardinality (e.g. dates), because one row per group and one per
    partition is broadcast.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_keys = [*within, "_range"]
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(F.count("*").alias("_size"), F.min("_position").alias("_first"))
        .select(
            *partition_keys,
            (_range_offset(within) - F.col("_first") + 1).alias("_shift"),
        )
    )
    return null_safe_join(sorted_df, F.broadcast(offsets), partition_keys).select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Order,
    within: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per ``within`` group, including the current row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*within, "_range"]
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # nonzero offset per partition.
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias("_size"))
        .select(*partition_keys, _range_offset(within).alias("_carried"))
        .filter(F.col("_carried") != 0)
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(
        partitioned_df, F.broadcast(offsets), partition_keys, "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_carried") + F.sum(value_col).over(window)).alias(output_col),
    )


def _range_offset(within: Sequence[str]) -> Column:
    """Sum ``_size`` over a group's preceding range partitions.

    Each window holds at most one row per shuffle partition.
    """
    return F.sum("_size").over(Window.partitionBy(*within).orderBy("_range")) - F.col(
        "_size"
    )


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` (ceil(n/2)-th smallest value) per group.

    Values must be finite, and nulls are ignored. Spark's built-in exact median holds a whole group
    in memory. To avoid that, one pass bounds the median with a quantile sketch, and a second counts
    the values below the lower bound and ranks those within the bounds (under 1% of the values).
    """
    summary = Lookup.of(
        df.groupBy(*keys).agg(
            *aggregates,
            F.ceil(F.count(value_col) / 2).alias("_rank"),
            F.percentile_approx(
                value_col, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY
            ).alias("_bracket"),
        )
    )
    value = F.col(value_col)
    bounds = F.col("_bracket")
    counts = (
        summary.join_to(df.select(*keys, value_col), keys)
        .filter(value <= bounds[1])
        .groupBy(*keys, "_rank", F.when(value >= bounds[0], value).alias("median"))
        .agg(F.count("*").alias("_copies"))
    )
    ranked_df = with_running_total(
        counts, "_last", "_copies", [F.asc_nulls_first("median")], keys
    )
    is_median = F.col("_rank").between(
        F.col("_last") - F.col("_copies") + 1, F.col("_last")
    )
    medians = ranked_df.filter(is_median).select(*keys, "median")
    bounds_error = F.when(
        F.col("_rank") > 0, F.raise_error("A median lies outside its sketch's bracket")
    )
    return (
        null_safe_join(summary.rows, medians, keys, "left")
        .withColumn("median", F.coalesce("median", bounds_error))
        .drop("_rank", "_bracket")
    )


def quantile_bucket(df: DataFrame, column: Column, num_buckets: int) -> Column:
    """Return the 0-based approximate quantile bucket of ``column``. Nulls go in bucket 0."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    splits = df.select(column.alias("value")).approxQuantile(
        "value", probabilities, 1 / _SKETCH_ACCURACY
    )
    splits_below = F.filter(
        F.lit(splits).cast("array<double>"), lambda split: split < column
    )
    return F.array_size(splits_below)


def split_by_quantile(
    df: DataFrame, column: Column, num_buckets: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive quantile buckets of ``column``. Equal values share a bucket."""
    bucket = quantile_bucket(df, column, num_buckets)
    return [df.filter(bucket == i) for i in range(num_buckets)]
