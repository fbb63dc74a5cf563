"""Graph analytics with grid cells as nodes and observed trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import distance_km
from tripgrid.functions.grid import cell_centre, cell_columns
from tripgrid.graph.communities import find_communities
from tripgrid.graph.pagerank import pagerank
from tripgrid.graph.paths import shortest_paths
from tripgrid.operators.flows import cell_flows
from tripgrid.scaling.workspace import checkpoint


def cell_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each cell's PageRank ``score``: its share of time in a random walk along trips."""
    return pagerank(cell_flows(trips), damping).select(*cell_columns("node"), "score")


def reachable_from_busiest_cell(trips: DataFrame) -> DataFrame:
    """Return the cells reachable in the trip graph from the cell with the most departures.

    ``fewest_legs`` and ``shortest_km`` may come from different paths.
    """
    flows = checkpoint(cell_flows(trips))
    busiest_cell = (
        flows.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("departures"))
        .orderBy(F.desc("departures"), "node")
        .limit(1)
    )
    length = distance_km(cell_centre(F.col("source")), cell_centre(F.col("target")))
    edges = flows.select("source", "target", length.alias("length"))
    return shortest_paths(edges, busiest_cell).select(
        *cell_columns("node"),
        F.col("hops").alias("fewest_legs"),
        F.col("distance").alias("shortest_km"),
    )


def cell_zones(trips: DataFrame) -> DataFrame:
    """Group cells into connected zones of mostly internal trips, labelled by their smallest cell.

    Zones come from community detection on the traffic between cells. Their modularity is never
    lower than that of grouping cells by their most frequent region.
    """
    flows = checkpoint(
        cell_flows(trips, "region").filter(F.col("source") != F.col("target"))
    )
    region_sort_key = F.struct(-F.col("ends"), F.isnull("region"), "region")
    region_baseline = (
        flows.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node", "region")
        .agg(F.sum("weight").alias("ends"))
        .groupBy("node")
        .agg(F.min_by(F.xxhash64("region"), region_sort_key).alias("community"))
    )
    communities = checkpoint(
        find_communities(flows.drop("region"), to_beat=region_baseline)
    )
    zone_ids = communities.groupBy("community").agg(F.min("node").alias("zone"))
    zoned_cells = communities.join(zone_ids, "community")
    return zoned_cells.select(*cell_columns("node"), *cell_columns("zone", "zone_"))
