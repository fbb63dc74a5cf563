"""Near-duplicate detection helpers for sharding large groups and labelling connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.components import with_component
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.workspace import checkpoint


def with_shard(
    df: DataFrame, shard_counts: Lookup, group_keys: Sequence[str]
) -> DataFrame:
    """Hash each ``node`` to a ``shard`` of its group. Groups not in ``shard_counts`` get one shard."""
    joined_df = shard_counts.join_to(df, group_keys, "left").fillna({"shards": 1})
    return joined_df.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))


def smallest_ids(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Filter to the classes whose ``node`` is linked by ``edges`` and add ``component_id``.

    ``component_id`` is the minimum ``first_id`` in the class's connected component.
    """
    linked_df = checkpoint(
        with_component(classes, edges).filter("linked").drop("linked")
    )
    component_ids = Lookup.of(
        linked_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return component_ids.join_to(linked_df, ["component"])
