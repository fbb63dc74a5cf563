"""Exact near-duplicate detection for embeddings, accelerated by int8 quantisation.

Identical vectors are deduplicated first. Each label's vectors are partitioned into bounded-size
shards, and each pair of shards forms a tile. Within a tile, the int8 dot products and per-vector
quantisation errors give lower and upper bounds on every cosine similarity. Only pairs whose bounds
straddle the threshold are recomputed in double precision. A tile returns link counts and a spanning
forest instead of all matching pairs, so a dense cluster produces no more rows than a sparse one.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.components import union_roots
from tripgrid.llm.batches import named
from tripgrid.llm.clusters import smallest_ids, with_shard
from tripgrid.scaling.groups import map_groups
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.partitioning import get_shuffle_partitions
from tripgrid.scaling.workspace import written_copy

VECTORS_PER_SHARD = 4_096
MAX_SHARD_VALUES = 1 << 21

_DIGEST_COLUMNS = ["high", "low"]
_LARGEST_CODE = 127
_PAIRS_PER_STRIP, _LEAST_STRIP_ROWS = 1 << 18, 64
_VALUES_PER_RECHECK = 1 << 21
# Well above the float32 rounding error that can accumulate in a single bound.
_ROUNDING_TOLERANCE = 1e-5


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Find connected components of near-duplicate embeddings.

    Vectors are linked if they have the same label and dimension and a cosine similarity of at least
    ``threshold``. Returns one row per input row with ``key``, ``n_links`` (the number of directly
    linked rows), ``component_id`` (the smallest id in the component) and ``kept`` (whether that is
    the row's own id). Duplicate rows link to each other. Rows are never linked if the label is null
    or the vector is null, empty, all zeros or contains a null or non-finite value. Rows with a null
    id are linked as usual, but are ignored when choosing the component id.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    rows = embeddings.select(named(key), named(label), named(vector)).toDF(
        "id", "label", "vector"
    )
    rows = rows.withColumns({name: _digest(name) for name in _DIGEST_COLUMNS})
    distinct_vectors = written_copy(
        rows.dropna(subset=_DIGEST_COLUMNS)
        .groupBy(*_DIGEST_COLUMNS, "label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.array_size("vector")}
        )
    )
    tile_results = written_copy(
        _search_tiles(distinct_vectors, threshold, vectors_per_shard)
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("n_links"))
    edges = tile_results.select(
        F.col("node").alias("source"), F.col("root").alias("target")
    ).distinct()
    components = smallest_ids(
        distinct_vectors.select("node", "first_id", *_DIGEST_COLUMNS).join(
            link_counts, "node"
        ),
        edges,
    )
    labelled = Lookup.of(
        components.select(*_DIGEST_COLUMNS, "n_links", "component_id")
    ).join_to(rows.select("id", *_DIGEST_COLUMNS), _DIGEST_COLUMNS, "left")
    component_id = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(key),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _digest(seed: str) -> Column:
    """Hash the label and vector into one half of the digest, or null if either is invalid."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return F.when(is_valid, F.xxhash64(F.lit(seed), "label", "vector"))


def _search_tiles(
    distinct_vectors: DataFrame, threshold: float, vectors_per_shard: int
) -> DataFrame:
    """Shard the vectors of each label and dimension, then search every pair of shards.

    Each additional shard replicates the group's vectors once more, so the shard count is limited to
    what parallelism or memory requires.
    """
    group_keys = ["label", "width"]
    count = F.count("*")
    shards_for_parallelism = F.lit(
        math.ceil(math.sqrt(2 * get_shuffle_partitions(distinct_vectors)))
    )
    n_shards = F.greatest(
        F.least(F.ceil(count / vectors_per_shard), shards_for_parallelism),
        F.ceil(count * F.col("width") / MAX_SHARD_VALUES),
    )
    shard_counts = distinct_vectors.groupBy(*group_keys).agg(n_shards.alias("shards"))
    sharded = with_shard(
        distinct_vectors,
        Lookup.of(shard_counts.filter(F.col("shards") > 1)),
        group_keys,
    )
    tiles = sharded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    ).select(
        *group_keys,
        F.least("shard", "other").alias("first"),
        F.greatest("shard", "other").alias("second"),
        "shard",
        "node",
        "copies",
        "vector",
    )
    tile_keys = [*group_keys, "first", "second"]
    schema = "node long, links long, root long"
    return map_groups(tiles, tile_keys, partial(_search_tile, threshold), schema)


def _search_tile(threshold: float, tile: pa.Table) -> dict[str, np.ndarray]:
    nodes, copies, shards = (
        tile[name].to_numpy() for name in ("node", "copies", "shard")
    )
    values = (
        tile["vector"]
        .combine_chunks()
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
    )
    vectors = QuantisedVectors(values.reshape(len(nodes), -1))
    left_shard = tile["first"][0].as_py()
    right_shard = tile["second"][0].as_py()
    left_rows = np.flatnonzero(shards == left_shard)
    right_rows = np.flatnonzero(shards == right_shard)
    link_counts = (copies - 1) * (left_shard == right_shard)
    roots = np.arange(len(nodes))
    batch_size = max(_PAIRS_PER_STRIP // len(nodes), _LEAST_STRIP_ROWS)
    for start in range(0, len(left_rows), batch_size):
        left = left_rows[start : start + batch_size]
        right = right_rows[start * (left_shard == right_shard) :]
        matches = vectors.near(left, right, threshold)
        if left_shard == right_shard:
            matches[:, : len(left)] &= left[:, None] < left
        has_match = matches.any(axis=0)
        matches = matches[:, has_match]
        right = right[has_match]
        link_counts[left] += matches @ copies[right]
        link_counts[right] += copies[left] @ matches
        left_idx, right_idx = np.nonzero(matches & (roots[left, None] != roots[right]))
        roots = union_roots(roots, left[left_idx], right[right_idx])
    has_links = link_counts > 0
    return {
        "node": nodes[has_links],
        "links": link_counts[has_links],
        "root": nodes[roots[has_links]],
    }


class QuantisedVectors:
    """Unit vectors quantised to int8 ``codes`` times ``scales``, with L2 errors in ``errors``."""

    def __init__(self, values: np.ndarray) -> None:
        # Scaling by a power of two preserves cosines and keeps the squares within float range.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self._values = np.ldexp(values, -exponents)
        self._norms = np.linalg.norm(self._values, axis=1)
        unit_vectors = self._values / self._norms[:, None]
        self.scales = (np.abs(unit_vectors).max(axis=1) / _LARGEST_CODE).astype(
            np.float32
        )
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        residuals = unit_vectors - self.codes * self.scales[:, None].astype(np.float64)
        self.errors = (np.linalg.norm(residuals, axis=1) + _ROUNDING_TOLERANCE).astype(
            np.float32
        )
        # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
        fits_float32 = values.shape[1] * _LARGEST_CODE**2 < 1 << 24
        self._operands = self.codes.astype(np.float32 if fits_float32 else np.float64)

    def estimates(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cosines estimated from the int8 codes, and their Cauchy-Schwarz error bounds.

        For quantisation errors e and f, the bound is e + f + ef = (1 + e)(1 + f) - 1.
        """
        cosines = self._operands[left] @ self._operands[right].T
        cosines *= np.outer(self.scales[left], self.scales[right])
        return cosines, np.outer(1 + self.errors[left], 1 + self.errors[right]) - 1

    def near(self, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
        """Return a mask of the left-right pairs whose exact cosine is at least ``threshold``."""
        cosines, error_bounds = self.estimates(left, right)
        matches = cosines + error_bounds >= threshold
        candidates = np.flatnonzero(matches)
        borderline_pairs = candidates[
            cosines.flat[candidates] - error_bounds.flat[candidates] < threshold
        ]
        n_batches = (
            len(borderline_pairs) * self._values.shape[1] // _VALUES_PER_RECHECK + 1
        )
        for pairs in np.array_split(borderline_pairs, n_batches):
            rows, columns = np.unravel_index(pairs, matches.shape)
            left_idx, right_idx = left[rows], right[columns]
            dot_products = (self._values[left_idx] * self._values[right_idx]).sum(
                axis=1
            )
            matches.flat[pairs] = (
                dot_products / (self._norms[left_idx] * self._norms[right_idx])
                >= threshold
            )
        return matches
