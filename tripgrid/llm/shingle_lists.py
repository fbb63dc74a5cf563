"""Inverted index of the word shingles in a corpus.

Postings are shuffled once, as packed arrays, into buckets of bounded size. There, shingles that
occur in only one document are dropped, and shingles with the same set of documents are merged into
one weighted posting list.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm import arrays
from tripgrid.llm.batches import (
    WorkerCachedBroadcast,
    map_text_batches,
    with_text_columns,
)
from tripgrid.scaling.groups import map_numbered_groups
from tripgrid.scaling.ragged import (
    group_sums,
    offsets_from_counts,
    group_ids_from_offsets,
    concat_ranges,
    run_offsets,
)

POSTINGS_PER_BUCKET = 1_500_000
MAX_HOT_SHINGLES = 1_000_000

LIST_SCHEMA = "node long, list long, weight long, frequency long, leader long"

_BATCH_BYTES = 4 << 20
_SCOUT_EVERY = 256
_HOT_SIGHTINGS = 8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
    words = arrays.split_on_whitespace(pc.ascii_lower(texts))
    shingles, _, offsets = arrays.distinct_per_text(
        *arrays.hash_word_ngrams(words.hashes(), words.offsets, size)
    )
    return shingles, offsets


def with_set_digest(docs: DataFrame, size: int) -> DataFrame:
    """Add ``n_shingles`` and a 128-bit digest of the shingle set, as ``high`` and ``low``."""

    def compute_digests(texts: pa.Array) -> dict[str, np.ndarray]:
        shingles, offsets = shingle_sets(texts, size)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return {"n_shingles": np.diff(offsets), "high": high, "low": low}

    return with_text_columns(
        docs, "text", compute_digests, "n_shingles long, high long, low long"
    )


def shared_posting_lists(docs: DataFrame, size: int, postings: int) -> DataFrame:
    """Return the posting lists that each ``node`` shares with others, based on its ``text``.

    ``weight`` is the number of shingles a row represents, and is additive across rows with the same
    ``list`` and node. ``frequency`` and ``leader`` (the list's first node) are constant per list.
    """
    num_buckets = max(1, math.ceil(postings / POSTINGS_PER_BUCKET))
    hot = _hot_shingles(docs, size)
    bucketed = map_text_batches(
        docs,
        partial(_partition_postings, size, num_buckets, hot["shingle"]),
        "bucket long, shingles binary, nodes binary",
        _BATCH_BYTES,
    )
    hot_broadcast = WorkerCachedBroadcast(docs.sparkSession, hot)
    return map_numbered_groups(
        bucketed,
        "bucket",
        lambda bucket: _build_inverted_index(bucket, hot_broadcast.get()),
        LIST_SCHEMA,
        num_buckets,
    )


def _hot_shingles(docs: DataFrame, size: int) -> dict[str, np.ndarray]:
    """Estimate from a document sample which shingles are too frequent for a single bucket.

    This only affects how postings are partitioned and the order in which lists are processed,
    never which documents are linked.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], size)
        nodes = batch["node"].take(group_ids_from_offsets(offsets))
        return {"shingle": shingles.view(np.int64), "node": nodes}

    sampled_docs = docs.filter(F.pmod(F.xxhash64("node"), _SCOUT_EVERY) == 0)
    top_shingles = (
        map_text_batches(sampled_docs, explode_shingles, "shingle long, node long")
        .groupBy("shingle")
        .agg(
            (F.count("*") * _SCOUT_EVERY).alias("frequency"),
            F.min("node").alias("leader"),
        )
        .filter(F.col("frequency") >= _HOT_SIGHTINGS * _SCOUT_EVERY)
        .orderBy(F.desc("frequency"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    table = top_shingles.toArrow().sort_by("shingle")
    return {name: table[name].to_numpy() for name in table.column_names}


def _partition_postings(
    size: int, num_buckets: int, hot: np.ndarray, batch: pa.RecordBatch
) -> dict:
    """Hash-partition postings by shingle, or by document for hot shingles to avoid skew."""
    shingles, offsets = shingle_sets(batch["text"], size)
    nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
    partition_keys = shingles.copy()
    is_hot, _ = arrays.lookup_hashes(hot, shingles.view(np.int64))
    partition_keys[is_hot] = arrays.mix64(nodes[is_hot].view(np.uint64))
    bucket = (partition_keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_offsets = run_offsets(bucket[order])
    return {
        "bucket": bucket[order[bucket_offsets[:-1]]],
        "shingles": arrays.binary_column(shingles[order], bucket_offsets),
        "nodes": arrays.binary_column(nodes[order], bucket_offsets),
    }


def _build_inverted_index(
    bucket: pa.Table, hot: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    shingles, nodes = (
        np.concatenate(
            [arrays.to_utf8_buffers(chunk)[0] for chunk in bucket[name].chunks]
        ).view(np.int64)
        for name in ("shingles", "nodes")
    )
    is_hot, lookup_indices = arrays.lookup_hashes(hot["shingle"], shingles)
    hot_lists = {
        "node": nodes[is_hot],
        "list": shingles[is_hot],
        "weight": np.ones(len(lookup_indices), np.int64),
        "frequency": hot["frequency"][lookup_indices],
        "leader": hot["leader"][lookup_indices],
    }
    cold_lists = _weighted_posting_lists(
        np.delete(shingles, is_hot), np.delete(nodes, is_hot)
    )
    return {
        name: np.concatenate([cold_lists[name], values])
        for name, values in hot_lists.items()
    }


def _weighted_posting_lists(
    shingles: np.ndarray, nodes: np.ndarray
) -> dict[str, np.ndarray]:
    order = np.argsort(shingles)
    sizes = np.diff(run_offsets(shingles[order]))
    nodes = nodes[order[np.repeat(sizes > 1, sizes)]]
    offsets = offsets_from_counts(sizes[sizes > 1])
    list_hashes = group_sums(arrays.mix64(nodes.view(np.uint64)), offsets).view(
        np.int64
    )
    list_ids, first_indices, weights = np.unique(
        list_hashes, return_index=True, return_counts=True
    )
    sizes = np.diff(offsets)[first_indices]
    leaders = np.minimum.reduceat(nodes, offsets[:-1])[first_indices]
    list_metadata = {
        "list": list_ids,
        "weight": weights,
        "frequency": sizes,
        "leader": leaders,
    }
    posting_columns = {
        name: np.repeat(values, sizes) for name, values in list_metadata.items()
    }
    return {
        "node": nodes[concat_ranges(offsets[first_indices], sizes)],
        **posting_columns,
    }
