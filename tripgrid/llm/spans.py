"""Helpers for annotating, formatting and redacting text spans."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.batches import named, unused_column_name, with_text_columns

PLACEHOLDER = "[REDACTED]"


class Span(NamedTuple):
    """A match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


SpanFinder = Callable[[pa.Array], list[list[Span]]]


def with_spans(
    docs: DataFrame, find_spans: SpanFinder, text: str, output: str
) -> DataFrame:
    """Add an ``output`` column with the array of spans ``find_spans`` returns for each text."""
    schema = f"{output} array<struct<kind: string, start: int, end: int>>"
    return with_text_columns(
        docs, text, lambda texts: {output: find_spans(texts)}, schema
    )


def redact(
    docs: DataFrame, find_spans: SpanFinder, text: str, placeholder: str
) -> DataFrame:
    """Replace spans with ``placeholder``, merging overlaps. Texts without spans are unchanged."""
    temp_col = unused_column_name(docs)

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        text_spans = zip(texts, find_spans(texts))
        return {
            temp_col: [
                _redact_text(t.as_py(), s, placeholder) if s else None
                for t, s in text_spans
            ]
        }

    redacted = with_text_columns(docs, text, redact_batch, f"{temp_col} string")
    return redacted.withColumn(text, F.coalesce(temp_col, named(text))).drop(temp_col)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
    )
    return F.array_join(formatted, ",")


def _redact_text(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
