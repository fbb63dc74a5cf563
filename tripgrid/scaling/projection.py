"""Projections that evaluate expensive expressions only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns and block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. Filters on generator output can't be pushed down, so the columns are passed through
    a generator.
    """
    generator = F.inline_outer(F.array(F.struct(*columns)))
    return df.withColumns(columns).select(*df.columns, generator)
