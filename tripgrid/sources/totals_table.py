"""Persisted running totals, updated incrementally without rescanning historical trips."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripgrid.sources.table import Table


class TotalsTable(Table):
    """A table of partial aggregates, where each batch appends one row per affected key.

    ``combine`` aggregates rows of the table's schema to one per key. It runs on read and during
    compaction, so the cost of writing a batch is proportional to the batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, cluster_by=schema.names[:1])
        self._combine = combine

    def totals(self) -> DataFrame:
        """Merge the partial aggregates and return the current totals."""
        return self._combine(self.read())

    def _folded(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows)


def make_sum_combiner(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that groups by ``keys`` and sums all other columns."""

    def combine(partials_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in partials_df.columns if name not in keys
        ]
        return partials_df.groupBy(*keys).agg(*sum_exprs)

    return combine
