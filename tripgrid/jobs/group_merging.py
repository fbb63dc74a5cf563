"""Incremental aggregation of similar-trip groups without reprocessing historical trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tripgrid.operators.grouping import group_totals, with_joined_datasources
from tripgrid.schema import GROUP_KEY_SCHEMA, GROUP_KEYS
from tripgrid.sources.table import Batch
from tripgrid.sources.totals_table import TotalsTable

# Datasources are stored as an array rather than a delimited string because a name may contain the
# delimiter. The version columns are the table versions that inserted and last updated the group.
GROUP_TOTALS_SCHEMA = (
    StructType([*GROUP_KEY_SCHEMA])
    .add("trip_count", LongType())
    .add("datasource_names", ArrayType(StringType()))
    .add("first_version", LongType())
    .add("last_version", LongType())
)


class GroupTotals(TotalsTable):
    """An aggregate table of similar-trip groups, updated incrementally by merging batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, GROUP_TOTALS_SCHEMA, _combine_groups)

    def rebuild(self, trips: DataFrame) -> None:
        """Overwrite the table with the groups computed from ``trips``."""
        self.replace(self._next_version_of(trips))

    def merge(self, trips: DataFrame, batch_id: Batch) -> None:
        """Merge a batch of trips into the group totals, skipping batches already merged."""
        if not self.has_batch(batch_id):
            self.fold_loads()
            self.append(self._next_version_of(trips), batch_id)

    def groups(self) -> DataFrame:
        """Return all groups with the latest merge's ``outcome``: inserted, updated or unchanged."""
        outcome = (
            F.when(F.col("first_version") == self.version.number, "inserted")
            .when(F.col("last_version") == self.version.number, "updated")
            .otherwise("unchanged")
        )
        groups = with_joined_datasources(self.totals()).withColumn("outcome", outcome)
        return groups.drop("first_version", "last_version")

    def _next_version_of(self, trips: DataFrame) -> DataFrame:
        version = F.lit(self.version.number + 1).cast("long")
        return group_totals(trips).withColumns(
            {"first_version": version, "last_version": version}
        )


def _combine_groups(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP_KEYS).agg(
        F.sum("trip_count").alias("trip_count"),
        F.array_distinct(F.flatten(F.collect_list("datasource_names"))).alias(
            "datasource_names"
        ),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
    )
