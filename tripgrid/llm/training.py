"""Shared training utilities for model-based filters: fold assignment and bounded sampling."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.batches import named, sanitize_text
from tripgrid.scaling.partitioning import get_shuffle_partitions

MAX_TRAINING_ROWS = 20_000

_SAMPLE_ROWS_PER_TASK = 1_000


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Return whether the id's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(named(key).cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str, text: str
) -> DataFrame:
    """Return the distinct texts of at most ``max_rows`` labelled ids, as ``text`` and ``label``.

    The ids with the smallest hashes are selected, so the sample is independent of partitioning.
    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for a text are resolved
    by majority vote, with ties going to 1.
    """
    sampled_labels = (
        labels.select(
            named(key).alias("key"), named(label).try_cast("double").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .distinct()
        .join(docs.select(named(key).alias("key")), "key", "left_semi")
        .orderBy(F.xxhash64("key"), "label")
        .limit(max_rows)
    )
    texts = docs.select(named(key).alias("key"), sanitize_text(text).alias("text"))
    grouped = texts.join(F.broadcast(sampled_labels), "key").groupBy("text")
    num_partitions = min(
        get_shuffle_partitions(docs), max_rows // _SAMPLE_ROWS_PER_TASK + 1
    )
    return grouped.agg(F.round(F.avg("label")).cast("int").alias("label")).repartition(
        num_partitions, "text"
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
