"""Column expressions for delimited lists of region and datasource names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = ", "


def join_names(names: Column) -> Column:
    """Join an array of distinct names in code point order. Return null for an empty array."""
    return F.when(
        F.array_size(names) > 0, F.array_join(F.sort_array(names), NAME_SEPARATOR)
    )


def contains_name(delimited_names: Column, name: str) -> Column:
    """Check whether ``name`` is a complete entry in a ``join_names`` string. False for null."""
    separator = F.lit(NAME_SEPARATOR)
    padded = F.concat(separator, delimited_names, separator)
    return delimited_names.isNotNull() & padded.contains(
        f"{NAME_SEPARATOR}{name}{NAME_SEPARATOR}"
    )
