"""Column expressions for parsing trip fields from a CSV line.

Fields are comma-delimited. A double-quoted field may contain commas and escaped (doubled) quotes;
any other double quote makes the line malformed. Values are not trimmed, and only empty fields
are parsed as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.predicates import all_of
from tripgrid.schema import RECORD_SCHEMA

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Return null if it is empty."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def header_candidate(line: Column) -> Column:
    """Return the line if it could be a valid header, else null. Rejects almost all data lines."""
    return F.when(line.contains(max(RECORD_SCHEMA.names, key=len)), line)


def header_layout(header: Column) -> Column:
    """Return a struct of the header's ``width`` and the 1-based position of each schema column.

    The result is null unless every ``RECORD_SCHEMA`` column appears exactly once in the header.
    """
    column_names = F.transform(split_fields(header), field_value)
    width = F.array_size(column_names)
    is_valid_header = all_of(
        F.array_size(F.array_remove(column_names, name)) == width - 1
        for name in RECORD_SCHEMA.names
    )
    positions = [
        F.array_position(column_names, name).cast("int").alias(name)
        for name in RECORD_SCHEMA.names
    ]
    return F.when(is_valid_header, F.struct(width.alias("width"), *positions))
