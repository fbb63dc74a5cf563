"""Run text kernels in Spark tasks on size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripgrid.scaling.settings import overriding

BATCH_BYTES = 1 << 20

_TRANSFER_BYTES = 8_000_000

TextKernel = Callable[[pa.Array], Mapping[str, Any]]


class WorkerCachedBroadcast:
    """A broadcast value deserialised once per Python worker, so its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._slot = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Any:
        """Return this worker's copy, deserialising it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame, prefix: str = "work") -> str:
    """Generate a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def sanitize_text(name: str) -> Column:
    """Prepare a text column for kernels: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at a few MB, as the default 64 MB is held in both the JVM and Python."""
    return overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _TRANSFER_BYTES}
    )


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` of text. An oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = (ends[start - 1] if start else 0) + max_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    kernel: TextKernel,
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``text_col``, replacing any of the same name.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    broadcast_kernel = WorkerCachedBroadcast(docs.sparkSession, kernel)

    @F.arrow_udf(output_schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                broadcast_kernel.get()(texts[row_slice]), arrow_schema
            )
            for row_slice in bounded_slices(texts, max_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    output_names = {name.lower() for name in output_schema.names}
    passthrough_cols = [
        named(name) for name in docs.columns if name.lower() not in output_names
    ]
    # Spark can't inline a generator into a downstream filter, so the kernel runs only once.
    return docs.select(
        *passthrough_cols,
        F.inline_outer(F.array(apply_kernel(sanitize_text(text_col)))),
    )


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of ``df`` to any number of rows. The ``text`` column must be non-null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    broadcast_kernel = WorkerCachedBroadcast(df.sparkSession, kernel)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], max_bytes):
                yield pa.RecordBatch.from_pydict(
                    broadcast_kernel.get()(batch[row_slice]), arrow_schema
                )

    return df.mapInArrow(map_partition, schema)
