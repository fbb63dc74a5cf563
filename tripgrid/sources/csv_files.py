"""Read delivered CSV files, parsing each according to its own header.

Spark's CSV source applies one column order to all files in a read, pads short lines and repairs
malformed quoting. Column order varies by sender, and repaired lines produce incorrect trips. The
files are therefore read as text, which Spark can split across tasks regardless of file size, and
each line is mapped to the all-string ``RECORD_SCHEMA`` by the column names in its file's header.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripgrid.functions.csv_fields import (
    field_value,
    header_layout,
    header_candidate,
    split_fields,
)
from tripgrid.scaling.copies import repeat_rows
from tripgrid.scaling.joins import broadcast_limit
from tripgrid.scaling.projection import with_columns_no_pushdown
from tripgrid.scaling.settings import limit_listing_parallelism
from tripgrid.scaling.workspace import checkpoint, checkpoint_and_measure
from tripgrid.schema import RECORD_SCHEMA

# Parse statuses for data lines.
ACCEPTED = "accepted"
BLANK = "blank"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"

_BLOCK = ["file_path", "block_start"]
# Overhead of each file or block entry in a lookup table, excluding its path and header.
_ENTRY_BYTES = 128
_LEAST_GROUP_BYTES = 4 << 10


class LineCounts(NamedTuple):
    """Counts of non-empty files, invalid headers, data lines (including blanks) and blank lines."""

    files: int
    bad_headers: int
    rows: int
    blank_rows: int


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under ``path`` as lines, each with its file path and block offset."""
    lines = reader.schema("line_text string").text(str(path), recursiveFileLookup=True)
    block_start = F.col("_metadata.file_block_start").alias("block_start")
    return lines.select("_metadata.file_path", block_start, "line_text")


class CsvFiles:
    """A set of CSV files whose headers have been read and validated.

    A first pass counts the lines and extracts each file's header. The headers are then broadcast,
    in batches if there are many files, so the lines are never sorted or shuffled.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        entry_bytes = F.octet_length("file_path") + F.zeroifnull(
            F.octet_length("header")
        )
        self._files, self._totals = checkpoint_and_measure(
            _describe_files(lines),
            files=F.count("*"),
            bad_headers=F.count_if(F.isnull("layout")),
            rows=F.sum(F.col("lines") - 1),
            blank_rows=F.sum("blank_rows"),
            repeated_headers=F.sum("repeated_headers"),
            lookup_bytes=F.sum(F.col("most_blocks") * (entry_bytes + _ENTRY_BYTES)),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Open the file at ``path``, or all files under it if it is a directory."""
        with limit_listing_parallelism(spark):
            return cls(scan_lines(spark.read, path))

    def line_counts(self) -> LineCounts:
        """Return the total counts across all files."""
        return LineCounts(*(self._totals[name] or 0 for name in LineCounts._fields))

    def records(self) -> DataFrame:
        """Return the five string fields and the ``file_path`` of every well-formed line."""
        headers = self._files.filter(F.isnotnull("layout")).select(
            "file_path", "header", "layout"
        )
        batches = [
            self._lines.filter(file_filter)
            .join(F.broadcast(headers.filter(file_filter)), "file_path")
            .filter(F.col("line_text") != F.col("header"))
            .select("file_path", "line_text", "layout")
            for file_filter in self._groups()
        ]
        if self._totals["repeated_headers"]:
            # Repeated header lines count as data. The filter above dropped them, so add them back.
            repeated_headers = self._files.select(*headers.columns, "repeated_headers")
            batches.append(repeat_rows(repeated_headers, "repeated_headers"))
        return accepted_records(parse_fields(reduce(DataFrame.union, batches)))

    def rows(self) -> DataFrame:
        """Return all data lines with ``file_path`` and ``line_no``, parsed by ``parse_fields``.

        Line numbering requires an extra scan. The read fails if the file splits change between
        scans; use ``pin_file_splits`` to prevent that.
        """
        return parse_fields(
            reduce(DataFrame.union, map(self._numbered, self._groups()))
        )

    def _groups(self) -> Iterator[Column]:
        """Yield a file-pruning filter per batch of files, sized so its lookup can be broadcast."""
        max_bytes = max(broadcast_limit(self._lines.sparkSession), _LEAST_GROUP_BYTES)
        num_batches = (self._totals["lookup_bytes"] or 0) // max_bytes + 1
        for i in range(num_batches):
            yield (
                F.pmod(F.xxhash64("file_path"), num_batches) == i
                if num_batches > 1
                else F.lit(True)
            )

    def _numbered(self, file_filter: Column) -> DataFrame:
        lines = self._lines.filter(file_filter).withColumn(
            "scan_id", F.monotonically_increasing_id()
        )
        file_window = Window.partitionBy("file_path").orderBy("block_start")
        blocks = checkpoint(
            lines.groupBy(*_BLOCK)
            .agg(F.min("scan_id").alias("first_id"), F.count("*").alias("lines"))
            .withColumn(
                "lines_before", F.sum("lines").over(file_window) - F.col("lines")
            )
            .join(self._files.select("file_path", "layout"), "file_path")
        )
        line_offset = F.col("scan_id") - F.col("first_id")
        line_no = F.when(
            line_offset.between(0, F.col("lines") - 1),
            F.col("lines_before") + line_offset + 1,
        ).otherwise(
            F.raise_error(
                F.concat("file_path", F.lit(" changed while it was being read"))
            )
        )
        numbered_lines = lines.join(F.broadcast(blocks), _BLOCK, "left").select(
            "file_path", line_no.alias("line_no"), "line_text", "layout"
        )
        return numbered_lines.filter(F.col("line_no") > 1)


def _describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts, plus its ``header`` and ``layout`` if the header is valid.

    Aggregating strings would force a sort of all lines. Instead, lines are grouped into blanks,
    header candidates and everything else, and only numeric columns are aggregated.
    """
    text, kind = F.col("line_text"), F.col("kind")
    line_stats = (
        lines.withColumn("scan_id", F.monotonically_increasing_id())
        .groupBy(
            *_BLOCK,
            F.when(text == "", text).otherwise(header_candidate(text)).alias("kind")
        )
        .agg(F.min("scan_id").alias("first_id"), F.count("*").alias("lines"))
    )
    file_window = Window.partitionBy("file_path").orderBy("block_start", "first_id")

    def count_data_lines(target_kind: Column) -> Column:
        return F.sum(
            F.when(kind == target_kind, F.col("lines") - F.col("is_first").cast("long"))
        )

    return (
        line_stats.withColumn("header", F.first("kind").over(file_window))
        .withColumn("is_first", F.row_number().over(file_window) == 1)
        .groupBy("file_path", "header")
        .agg(
            F.count("*").alias("most_blocks"),
            F.sum("lines").alias("lines"),
            count_data_lines(F.lit("")).alias("blank_rows"),
            count_data_lines(header_candidate(F.col("header"))).alias(
                "repeated_headers"
            ),
        )
        .withColumn("layout", header_layout(F.col("header")))
    )


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse each line, replacing its header ``layout`` with ``status`` and the five string fields.

    The fields are null unless the status is ``ACCEPTED``.
    """
    layout = F.col("layout")
    status = (
        F.when(F.col("line_text") == "", BLANK)
        .when(layout.isNull(), BAD_HEADER)
        .when(F.array_size("fields") == layout["width"], ACCEPTED)
        .otherwise(MALFORMED)
    )
    is_accepted = F.col("status") == ACCEPTED
    field_exprs = {
        name: F.when(is_accepted, field_value(F.try_element_at("fields", layout[name])))
        for name in RECORD_SCHEMA.names
    }
    split_df = with_columns_no_pushdown(
        lines, {"fields": split_fields(F.col("line_text"))}
    )
    return with_columns_no_pushdown(
        split_df.withColumn("status", status), field_exprs
    ).drop("fields", "layout")


def accepted_records(rows: DataFrame) -> DataFrame:
    """Filter parsed ``rows`` to well-formed records."""
    return rows.filter(F.col("status") == ACCEPTED).drop("status", "line_text")
