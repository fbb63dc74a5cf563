"""Dividing a weighted graph into connected communities of high modularity."""

from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.chunks import both_ways
from tripgrid.graph.components import with_component
from tripgrid.scaling.workspace import checkpoint, written_copy


class _Division(NamedTuple):
    """``ties`` holds the weight from each ``node`` of a ``community`` to each ``other`` one."""

    members: DataFrame
    ties: DataFrame
    volumes: DataFrame
    total: float
    modularity: float


def find_communities(
    edges: DataFrame, to_beat: DataFrame, min_gain: float = 0.01
) -> DataFrame:
    """A connected ``community`` for each ``node`` of the undirected, weighted ``edges``.

    Communities grow from single nodes. Should that fall short of ``to_beat``, a known division of
    the same nodes, that one is improved instead. Splitting communities into their connected parts
    at the end cannot lower modularity.
    """
    links = checkpoint(
        both_ways(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    if links.isEmpty():
        return to_beat
    alone = links.select("source", "source").toDF("node", "community").distinct()
    best = _improve(links, _evaluate(links, alone), min_gain)
    known = _evaluate(links, to_beat)
    if known.modularity > best.modularity:
        best = _improve(links, known, min_gain)
    inside = _with_communities(links, best.members).filter(
        F.col("community") == F.col("other")
    )
    connected = with_component(best.members, inside)
    return connected.select("node", F.col("component").alias("community"))


def _improve(links: DataFrame, best: _Division, min_gain: float) -> _Division:
    """Merge communities and move nodes, many at once, until a pass gains at most ``min_gain``."""
    while True:
        before = best.modularity
        for step in (_merge_communities, _move_nodes):
            best = max(best, _evaluate(links, step(best)), key=attrgetter("modularity"))
        if best.modularity - before <= min_gain:
            return best


def _with_communities(links: DataFrame, members: DataFrame) -> DataFrame:
    of_source = members.select(F.col("node").alias("source"), "community")
    return links.join(of_source.toDF("target", "other"), "target").join(
        of_source, "source"
    )


def _evaluate(links: DataFrame, members: DataFrame) -> _Division:
    members = written_copy(members)
    ties = checkpoint(
        _with_communities(links, members)
        .groupBy(F.col("source").alias("node"), "community", "other")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    stays_inside = F.when(
        F.col("community") == F.col("other"), F.col("weight")
    ).otherwise(0)
    sizes = ties.groupBy("community").agg(
        F.sum("weight").alias("volume"), F.sum(stays_inside).alias("inside")
    )
    sums = sizes.agg(F.sum("volume"), F.sum("inside"), F.sum(F.pow("volume", 2)))
    total, inside, squares = sums.first()
    modularity = inside / total - squares / total**2
    return _Division(members, ties, sizes.drop("inside"), total, modularity)


def _with_volumes(rows: DataFrame, division: _Division) -> DataFrame:
    of_other = division.volumes.toDF("other", "other_volume")
    return rows.join(division.volumes, "community").join(of_other, "other")


def _merge_communities(division: _Division) -> DataFrame:
    """Merge every two communities that gain more from each other than from any third."""
    between = (
        division.ties.filter(F.col("community") != F.col("other"))
        .groupBy("community", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    gain = F.col("weight") - F.col("volume") * F.col("other_volume") / division.total
    mergers = (
        _with_volumes(between, division)
        .filter(gain > 0)
        .groupBy("community")
        .agg(F.max_by("other", F.struct(gain, "other")).alias("other"))
        .groupBy(
            F.greatest("community", "other").alias("community"),
            F.least("community", "other").alias("merged"),
        )
        .count()
        .filter(F.col("count") == 2)
    )
    merged = division.members.join(mergers, "community", "left")
    return merged.select("node", F.coalesce("merged", "community").alias("community"))


def _move_nodes(division: _Division) -> DataFrame:
    """Move every node to the adjacent community that would gain most if it moved alone."""
    at_home = F.col("community") == F.col("other")
    nodes = division.ties.groupBy("node").agg(
        F.sum("weight").alias("degree"),
        F.sum(F.when(at_home, F.col("weight")).otherwise(0)).alias("home_weight"),
    )
    added_volume = F.col("other_volume") - F.col("volume") + F.col("degree")
    gain = (
        F.col("weight")
        - F.col("home_weight")
        - F.col("degree") * added_volume / division.total
    )
    best_move = F.max_by(
        "other", F.when(~at_home & (gain > 0), F.struct(gain, "other"))
    )
    return (
        _with_volumes(division.ties.join(nodes, "node"), division)
        .groupBy("node")
        .agg(F.coalesce(best_move, F.first("community")).alias("community"))
    )
