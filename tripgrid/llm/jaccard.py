"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents are deduplicated by shingle set, and one representative per set is searched.
2. Prefix filtering: each set's posting lists are ordered from rare to frequent. Two similar sets
   must share a list in their prefixes, so each set is assigned to one block per prefix list, with
   the list's leader as the blocking key. Most sets have too many unique shingles and are pruned.
3. Blocks are split into bounded-size tiles, where a T-occurrence search finds the links.
4. If a sharded block still has multiple components, all rows outside the largest one are searched
   against the rest of the block. This finds every link between components without comparing a
   large cluster of near-duplicates pairwise.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.graph.components import with_component
from tripgrid.llm.batches import named, limit_arrow_batch_bytes, sanitize_text
from tripgrid.llm.clusters import smallest_ids, with_shard
from tripgrid.llm.divide_skip import link_tile
from tripgrid.llm.shingle_lists import shared_posting_lists, with_set_digest
from tripgrid.scaling.groups import map_groups
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.partitioning import repartition_for_compute
from tripgrid.scaling.workspace import checkpoint, checkpoint_and_measure, written_copy

ROWS_PER_TILE = 2_000

_LISTS_PER_ROW = 400
_HUBS = 8
_DIGEST = ["high", "low"]
_TILE_COLUMNS = ["n_shingles", "reach", "lists", "weights", "component", "asks"]


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles`` and ``component_id`` of each row.

    Documents are linked if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the smallest id in the connected component. Words are split on ASCII whitespace, and only A
    to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle; a
    null text or one without words has no shingles and is never linked. Duplicate rows and rows with
    a null or duplicate id are each matched on their own text. Null ids are ignored when choosing
    the component id.
    """
    result = _search_near_duplicates(
        docs, threshold, shingle_words, key, text, rows_per_tile
    )
    components = Lookup.of(result.groups.select(*_DIGEST, "component_id"))
    return components.join_to(result.rows, _DIGEST, "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Keep one row with the smallest id from each component found by ``jaccard_components``.

    Unlinked rows are kept, but rows with the same id and text are always deduplicated.
    """
    result = _search_near_duplicates(
        docs, threshold, shingle_words, key, text, rows_per_tile
    )
    components = Lookup.of(result.groups.select(*_DIGEST, "component", "component_id"))
    members = checkpoint(components.join_to(result.rows, _DIGEST))
    min_id_groups = members.filter(
        F.col("id").eqNullSafe(F.col("component_id"))
    ).groupBy("component")
    representatives = min_id_groups.agg(F.min("node").alias("node"))
    duplicates = Lookup.of(
        members.select("node").distinct().join(representatives, "node", "left_anti")
    )
    rows = docs.select(
        *_identity_columns(key, text), F.struct(*map(named, docs.columns)).alias("row")
    )
    deduplicated = _deduplicate_nodes(rows, result.shared_ids).join(
        duplicates.join_side, "node", "left_anti"
    )
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _SearchResult:
    """The result of a near-duplicate search.

    ``rows`` holds each row's id, node and digest. ``groups`` holds the shingle sets that have exact
    or near-duplicates. ``shared_ids`` holds the null or duplicate ids, which cannot be node ids.
    """

    rows: DataFrame
    groups: DataFrame
    shared_ids: Lookup


def _search_near_duplicates(
    docs: DataFrame,
    threshold: float,
    size: int,
    key: str,
    text: str,
    rows_per_tile: int,
) -> _SearchResult:
    if not 0 < threshold <= 1 or size < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        *_identity_columns(key, text), sanitize_text(text).alias("text")
    )
    digests = written_copy(with_set_digest(texts, size).drop("text"))
    id_counts = digests.groupBy("id").count()
    shared_ids = Lookup.of(id_counts.filter(F.isnull("id") | (F.col("count") > 1)))
    rows = _with_node(digests, shared_ids)
    distinct_sets, metrics = checkpoint_and_measure(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy(*_DIGEST, "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.min("id").alias("first_id"),
            F.count("*").alias("rows"),
        ),
        postings=F.sum(F.col("n_shingles") * F.col("rows")),
    )
    nodes = _deduplicate_nodes(texts, shared_ids).select("node", "text")
    posting_lists = shared_posting_lists(nodes, size, metrics["postings"] or 0)
    with limit_arrow_batch_bytes(docs.sparkSession):
        blocks = written_copy(
            _build_candidate_blocks(posting_lists, distinct_sets, rational_threshold)
        )
    links = _link_blocks(blocks, rational_threshold, rows_per_tile)
    self_links = distinct_sets.filter(F.col("rows") > 1).select("node", "node")
    return _SearchResult(
        rows, smallest_ids(distinct_sets, links.union(self_links)), shared_ids
    )


def _identity_columns(key: str, text: str) -> list[Column]:
    return [
        named(key).alias("id"),
        F.xxhash64(named(key), named(text)).alias("row_hash"),
    ]


def _with_node(rows: DataFrame, shared_ids: Lookup) -> DataFrame:
    """Add ``node``: the row's id, or a hash of id and text if the id is null or not unique."""
    row_id = F.col("id").cast("long")
    if not shared_ids.row_count:
        return rows.withColumn("node", row_id)
    node = F.when(F.isnull("count"), row_id).otherwise(F.col("row_hash"))
    return (
        shared_ids.join_to(rows, ["id"], "left").withColumn("node", node).drop("count")
    )


def _deduplicate_nodes(rows: DataFrame, shared_ids: Lookup) -> DataFrame:
    nodes = _with_node(rows, shared_ids)
    if not shared_ids.row_count:
        return nodes
    has_unique_id = F.col("node").eqNullSafe(F.col("id"))
    return nodes.filter(has_unique_id).unionByName(
        nodes.filter(~has_unique_id).dropDuplicates(["node"])
    )


def _build_candidate_blocks(
    posting_lists: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Emit each shingle set with all its posting lists, once per distinct leader in its prefix.

    ``reach`` is the cumulative weight from the leader's rarest list to the set's most frequent
    list. It is an upper bound on the overlap with any set whose rarest common list has that leader.
    """

    def meets_threshold(weight: Column) -> Column:
        return (
            weight * threshold.denominator >= F.col("n_shingles") * threshold.numerator
        )

    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc("frequency"), "list")
    merged_lists = (
        repartition_for_compute(posting_lists, "node")
        .join(distinct_sets.select("node", "n_shingles").hint("shuffle_hash"), "node")
        .groupBy("node", "n_shingles", "list", "frequency", "leader")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reach", F.sum("weight").over(frequency_window))
        .withColumn("shared", F.sum("weight").over(node_window))
        .filter(meets_threshold(F.col("shared")))
        .withColumn("reach", F.max("reach").over(Window.partitionBy("node", "leader")))
    )
    candidate_sets = merged_lists.groupBy("node", "n_shingles").agg(
        F.collect_list(F.struct("list", "weight")).alias("lists"),
        F.collect_set(
            F.when(meets_threshold(F.col("reach")), F.struct("leader", "reach"))
        ).alias("blocks"),
    )
    return candidate_sets.select(
        "node",
        "n_shingles",
        F.inline("blocks"),
        F.col("lists.list").alias("lists"),
        F.col("lists.weight").alias("weights"),
    )


def _link_blocks(
    blocks: DataFrame, threshold: Fraction, rows_per_tile: int
) -> DataFrame:
    """Find links within each shard of a block, then find the remaining cross-shard links."""
    row_cost = F.greatest(F.lit(1), F.array_size("lists") / _LISTS_PER_ROW)
    large_blocks = Lookup.of(
        blocks.groupBy("leader")
        .agg(
            F.ceil(F.sum(row_cost) / rows_per_tile).alias("shards"),
            F.min("n_shingles").alias("smallest"),
        )
        .filter(F.col("shards") > 1)
    )
    overlap_ratio = threshold / (1 + threshold)
    min_size_sum = F.col("n_shingles") + F.zeroifnull("smallest")
    sharded = with_shard(blocks, large_blocks, ["leader"]).filter(
        F.col("reach") * overlap_ratio.denominator
        >= min_size_sum * overlap_ratio.numerator
    )
    query_columns = {"component": F.col("node"), "asks": F.lit(True)}
    if not large_blocks.row_count:
        return _link_tiles(sharded.withColumns(query_columns), ["shard"], threshold)
    split_blocks = sharded.filter(F.col("shards") > 1)
    tiles = sharded.unionByName(_replicate_hubs(split_blocks)).withColumns(
        query_columns
    )
    links = checkpoint(_link_tiles(tiles, ["shard"], threshold))
    return links.union(_link_outside_largest_component(split_blocks, links, threshold))


def _replicate_hubs(split_blocks: DataFrame) -> DataFrame:
    """Replicate each block's most representative rows to its other shards to connect the shards."""
    hub_window = Window.partitionBy("leader").orderBy(
        F.col("n_shingles") / F.col("reach"), "node"
    )
    hubs = split_blocks.withColumn("rank", F.row_number().over(hub_window)).filter(
        F.col("rank") <= _HUBS
    )
    return _replicate_to_other_shards(hubs).drop("rank", "home")


def _link_outside_largest_component(
    split_blocks: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Search each row outside a block's largest component against the block's other shards."""
    members = written_copy(with_component(split_blocks, links))
    size_window = Window.partitionBy("leader").orderBy(F.desc("count"), "component")
    largest_components = (
        members.groupBy("leader", "component")
        .count()
        .withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") == 1)
        .select("leader", "component")
    )
    remaining_rows = Lookup.of(largest_components).join_to(
        members, ["leader", "component"], "left_anti"
    )
    queries = _replicate_to_other_shards(remaining_rows).withColumn("asks", F.lit(True))
    shard_pairs = queries.select("leader", "shard", "home").distinct()
    candidates = members.join(
        shard_pairs.hint("merge"), ["leader", "shard"]
    ).withColumn("asks", F.lit(False))
    return _link_tiles(queries.unionByName(candidates), ["shard", "home"], threshold)


def _replicate_to_other_shards(rows: DataFrame) -> DataFrame:
    target_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    replicas = rows.withColumnRenamed("shard", "home").withColumn("shard", target_shard)
    return replicas.filter(F.col("shard") != F.col("home"))


def _link_tiles(rows: DataFrame, tile: list[str], threshold: Fraction) -> DataFrame:
    tile_keys = ["leader", *tile]
    search_tile = partial(link_tile, threshold)
    tiles = rows.select(*tile_keys, *_TILE_COLUMNS)
    return map_groups(
        tiles, tile_keys, search_tile, "source long, target long", min_rows=2
    )
