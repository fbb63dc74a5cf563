"""The trip table, partitioned by day and clustered by region and datasource."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tripgrid.functions.clock import utc_date
from tripgrid.operators.filters import from_datasource, in_region
from tripgrid.schema import TRIP_SCHEMA
from tripgrid.sources.table import NULL_PARTITION, Table, partition_names


class TripTable(Table):
    """Trips partitioned by ``trip_date``, which is derived from ``datetime`` on write.

    ``lineage`` declares additional columns that record the source of each trip.
    """

    def __init__(
        self, spark: SparkSession, path: str, lineage: Sequence[StructField] = ()
    ):
        schema = StructType([*lineage, *TRIP_SCHEMA]).add("trip_date", DateType())
        super().__init__(
            spark, path, schema, "trip_date", cluster_by=("region", "datasource")
        )

    def scan(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        region: str | None = None,
        datasource: str | None = None,
    ) -> DataFrame:
        """Read the trips that match all given filters. Null values never match a filter."""
        self.require()
        trips = self.read(
            self.days_between(first_day, last_day) if first_day or last_day else None
        )
        if region is not None:
            trips = in_region(trips, region)
        if datasource is not None:
            trips = from_datasource(trips, datasource)
        return trips

    def days_between(self, first_day: date | None, last_day: date | None) -> list[str]:
        """Return the existing partitions in an inclusive date range."""
        start = str(first_day or date.min)
        end = str(last_day or date.max)
        return [
            day
            for day in self.partitions
            if day != NULL_PARTITION and start <= day <= end
        ]

    @staticmethod
    def days_of(trips: DataFrame) -> list[str]:
        """Return the distinct date partitions of the given trips."""
        return partition_names(trips, utc_date("datetime"))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return super()._arrange(rows.withColumn("trip_date", utc_date("datetime")))
