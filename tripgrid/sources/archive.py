"""Parse and restore CSV files archived as a table of ``file_id``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.csv_fields import header_layout, header_candidate
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.partitioning import repartition_for_compute
from tripgrid.sources.csv_files import parse_fields

LINES_PER_PART = 100_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_archived_lines(lines: DataFrame) -> DataFrame:
    """Parse all archived lines after each file's header with ``parse_fields``."""
    layouts = _files(lines).select(
        "file_id", "first_line", header_layout(F.col("header")).alias("layout")
    )
    data_lines = (
        Lookup.of(layouts).join_to(lines, ["file_id"]).filter(_follows_header())
    )
    return parse_fields(data_lines.drop("first_line"))


def restore_files(
    lines: DataFrame,
    output_dir: str,
    lines_per_part: int = LINES_PER_PART,
    **partition_exprs: Column,
) -> None:
    """Restore archived deliveries as CSV files in ``output_dir``, which must not exist yet.

    Each file is written by a single task, so large deliveries are split into parts that each repeat
    the header. The output is partitioned by ``partition_exprs``, which must derive from ``file_id``.
    """
    files = Lookup.of(
        _files(lines).withColumn("parts", F.ceil(F.col("lines") / lines_per_part))
    )
    part = F.width_bucket("line_no", "first_line", "last_line", "parts")
    original_lines = files.join_to(lines, ["file_id"]).select(
        "file_id",
        F.least(part, "parts").alias("part"),
        "line_no",
        "first_line",
        "line_text",
    )
    # Use an empty line as a placeholder for a header already known to be invalid.
    headers = files.rows.filter(F.col("parts") > 1).select(
        "file_id",
        F.explode(F.sequence(F.lit(2), "parts")).alias("part"),
        F.col("first_line").alias("line_no"),
        "first_line",
        F.coalesce("header", F.lit("")).alias("line_text"),
    )
    # Readers strip a leading byte order mark (BOM), so double it to preserve the original header.
    escaped_header = F.regexp_replace(
        "line_text", f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK
    )
    output_df = original_lines.unionByName(headers).select(
        *(expr.alias(name) for name, expr in partition_exprs.items()),
        F.concat_ws("_", "file_id", "part").alias("delivery"),
        "line_no",
        F.when(_follows_header(), F.col("line_text"))
        .otherwise(escaped_header)
        .alias("line_text"),
    )
    partition_cols = [*partition_exprs, "delivery"]
    sorted_df = repartition_for_compute(output_df, "delivery").sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy(*partition_cols).text(str(output_dir))


def restored_file_id(file_path: Column | str) -> Column:
    """Extract the ``file_id`` from the path of a file written by ``restore_files``."""
    return F.regexp_extract(file_path, r"/delivery=(-?\d+)_\d+/[^/]+$", 1).cast("long")


def _files(lines: DataFrame) -> DataFrame:
    """Return each file's line range, line count and ``header`` (null if not a header candidate).

    Header candidates are the only strings that are aggregated.
    """
    line_stats = lines.groupBy(
        "file_id", header_candidate(F.col("line_text")).alias("header")
    ).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.count("*").alias("lines"),
    )
    return line_stats.groupBy("file_id").agg(
        F.min_by("header", "first").alias("header"),
        F.min("first").alias("first_line"),
        F.max("last").alias("last_line"),
        F.sum("lines").alias("lines"),
    )


def _follows_header() -> Column:
    return F.col("line_no") > F.col("first_line")
