"""Skew-resistant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripgrid.functions.predicates import all_of
from tripgrid.scaling.partitioning import (
    get_shuffle_partitions,
    repartition_for_compute,
)
from tripgrid.scaling.workspace import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.tripgrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
_SLOT_BYTES = 8
_ROWS_PER_SHARD = 1024
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with its row count and estimated size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and collect its row count and estimated size."""
        row_bytes = sum(
            _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
        )
        checkpointed_df, metrics = checkpoint_and_measure(
            df, row_count=F.count("*"), size_bytes=F.sum(row_bytes + _SLOT_BYTES)
        )
        return cls(checkpointed_df, metrics["row_count"], metrics["size_bytes"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast limit."""
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast hint if it is small, or a sort-merge hint otherwise.

        The sort-merge join is not salted. Use ``join_to`` if the join keys may be skewed.
        """
        return self.hinted(self.rows)

    def hinted(self, df: DataFrame) -> DataFrame:
        """Apply the ``join_side`` hint to ``df``, which must be no larger than this table."""
        return F.broadcast(df) if self.is_small else df.hint("merge")

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a large ``df`` to this table with a null-safe broadcast or salted join."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.rows), keys, how)
        return salted_join(df, self.rows, keys, how)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it fits within the broadcast limit."""
    return Lookup.of(df).join_side


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``null_safe_join`` as a sort-merge join, salting the hot keys of ``df``.

    A first pass counts rows per key. A key is hot if its count exceeds half the average partition
    size. Its rows are spread across tasks, and its ``lookup_df`` rows are replicated for each salt.
    This bounds the number of hot keys to under twice the partition count, and only their hashes
    are broadcast.
    """
    key_hash = F.xxhash64(*keys)
    key_counts, metrics = checkpoint_and_measure(
        df.groupBy(key_hash.alias("_hot")).count(), total=F.sum("count")
    )
    skew_threshold = (metrics["total"] or 1) / (2 * get_shuffle_partitions(df))
    hot_keys = key_counts.filter(F.col("count") > skew_threshold).select(
        "_hot",
        F.ceil(_SHARDS_PER_TASK * F.col("count") / skew_threshold).alias("_shards"),
    )
    num_shards = F.coalesce("_shards", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = side_df.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot", "_shards")

    # Unlike a random salt, a hash is deterministic across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salted_df = add_salt(df, F.pmod(row_hash, num_shards))
    exploded_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_shards - 1))
    ).hint("merge")
    return null_safe_join(salted_df, exploded_df, [*keys, "_salt"], how).drop("_salt")


def sharded_join(
    left: DataFrame, right: DataFrame, key: str, size: str, salt: str
) -> DataFrame:
    """Inner join on ``key``, distributing keys that are hot on both sides across tasks.

    Both sides need a ``size`` column with the key's row count (null for small keys) and a ``salt``
    column that varies by row. Hot keys are sharded by salt, and each pair of left and right shards
    is joined independently.
    """
    max_shards = 2 * math.ceil(math.sqrt(get_shuffle_partitions(left)))
    num_shards = F.least(
        F.ceil(F.coalesce(size, F.lit(1)) / _ROWS_PER_SHARD), F.lit(max_shards)
    )
    join_keys = [key, "_left", "_right"]

    def shard_rows(df: DataFrame, shard_col: str, other_shard_col: str) -> DataFrame:
        shard_id = F.pmod(F.xxhash64(salt), num_shards).alias(shard_col)
        other_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias(
            other_shard_col
        )
        return repartition_for_compute(
            df.select("*", shard_id, other_shard_ids).drop(size, salt), *join_keys
        )

    right_shards = shard_rows(right, "_right", "_left").hint("merge")
    return (
        shard_rows(left, "_left", "_right")
        .join(right_shards, join_keys)
        .drop("_left", "_right")
    )


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of each value in ``column``."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.zeroifnull(F.octet_length(column))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            column,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, slot_bytes)
    return slot_bytes
