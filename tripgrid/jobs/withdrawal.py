"""Delete a datasource from the trip table and the grouped table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.names import contains_name
from tripgrid.functions.predicates import all_of, all_not_null
from tripgrid.operators.filters import from_datasource
from tripgrid.operators.grouping import similar_trip_groups, with_group_keys
from tripgrid.scaling.joins import null_safe_join
from tripgrid.scaling.workspace import checkpoint, checkpoint_and_measure
from tripgrid.schema import GROUP_KEYS
from tripgrid.sources.grouped_table import GroupedTable
from tripgrid.sources.table import partition_names
from tripgrid.sources.trip_table import TripTable


def withdraw(
    trip_table: TripTable, grouped_table: GroupedTable, datasource: str
) -> DataFrame:
    """Delete a datasource's trips, rewriting only affected date partitions, and update their groups.

    Stale groups are detected from the grouped table itself, so a run interrupted between the two
    writes can be retried, and a run with no changes publishes nothing. Returns each original group
    with ``removed_trips``, ``stored_trips`` and its current values in the grouped table.
    """
    removed_trips = from_datasource(trip_table.scan(), datasource)
    original_groups = grouped_table.scan()
    # Find the partitions to rewrite and the removed trip counts per group in a single pass.
    daily_removals = checkpoint(
        with_group_keys(removed_trips).groupBy(*GROUP_KEYS, "trip_date").count()
    )
    if partitions := partition_names(daily_removals, F.col("trip_date")):
        remaining_trips = trip_table.read(partitions).filter(
            ~F.col("datasource").eqNullSafe(datasource)
        )
        trip_table.replace_partitions(remaining_trips, partitions)
    stored_counts = _correct_groups(
        grouped_table, original_groups, trip_table.read(), datasource
    )

    removed_counts = daily_removals.groupBy(*GROUP_KEYS).agg(
        F.sum("count").alias("removed_trips")
    )
    count_cols = (
        F.zeroifnull(name).alias(name) for name in ("removed_trips", "stored_trips")
    )
    report = null_safe_join(stored_counts, removed_counts, GROUP_KEYS, "left").select(
        *GROUP_KEYS, *count_cols
    )
    return null_safe_join(report, grouped_table.read(), GROUP_KEYS, "left")


def _correct_groups(
    grouped_table: GroupedTable,
    original_groups: DataFrame,
    remaining_trips: DataFrame,
    datasource: str,
) -> DataFrame:
    """Update groups that list the datasource and return ``stored_trips`` for each original group.

    Groups are recomputed rather than edited because another datasource name may contain this one.
    """
    renames = {"trip_count": "stored_trips", "datasources": "stored_datasources"}
    recomputed_groups = similar_trip_groups(remaining_trips).withColumnsRenamed(renames)
    is_affected = contains_name(F.col("datasources"), datasource)
    is_unchanged = all_of(
        F.col(old).eqNullSafe(F.col(new)) for old, new in renames.items()
    )
    joined_df, metrics = checkpoint_and_measure(
        null_safe_join(original_groups, recomputed_groups, GROUP_KEYS, "left"),
        stale=F.count_if(is_affected & ~is_unchanged),
    )
    if metrics["stale"]:
        nonempty_groups = joined_df.filter(is_affected & all_not_null("stored_trips"))
        updated_groups = nonempty_groups.select(*GROUP_KEYS, *renames.values()).toDF(
            *GROUP_KEYS, *renames
        )
        unaffected_groups = joined_df.filter(~is_affected).select(
            *original_groups.columns
        )
        grouped_table.replace(unaffected_groups.unionByName(updated_groups.distinct()))
    return joined_df.select(*GROUP_KEYS, "stored_trips")
