"""The stored table of similar-trip groups, rebuilt by the reporting job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.names import contains_name
from tripgrid.schema import CELLS, GROUPED_SCHEMA
from tripgrid.sources.table import Table


class GroupedTable(Table):
    """A table of trip groups, clustered by region, time of day and datasources."""

    def __init__(self, spark: SparkSession, path: str):
        cluster_by = ("region", "time_of_day", "datasources")
        super().__init__(spark, path, GROUPED_SCHEMA, cluster_by=cluster_by)

    def scan(
        self,
        region: str | None = None,
        time_of_day: str | None = None,
        datasource: str | None = None,
    ) -> DataFrame:
        """Read the groups that match all given filters. Null column values never match a filter."""
        groups = self.require().read()
        if region is not None:
            groups = groups.filter(F.col("region") == region)
        if time_of_day is not None:
            groups = groups.filter(F.col("time_of_day") == time_of_day)
        if datasource is not None:
            groups = groups.filter(contains_name(F.col("datasources"), datasource))
        return groups

    def _arrange(self, df: DataFrame) -> DataFrame:
        # The grid cells make the sort key unique, so a skewed region is split across partitions.
        sort_cols = [*self.cluster_by, *CELLS]
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
