"""Origin-destination flows between grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import utc_date
from tripgrid.functions.grid import cell_columns, cell_id
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_time_of_day
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.workspace import checkpoint


def with_cell_ids(trips: DataFrame) -> DataFrame:
    """Add ``source`` and ``target``, the IDs of the origin and destination cells."""
    return trips.withColumns(
        {
            "source": cell_id(F.col("origin_coord")),
            "target": cell_id(F.col("destination_coord")),
        }
    )


def cell_flows(trips: DataFrame, *keys: str) -> DataFrame:
    """Build the ``source`` to ``target`` edge list per key, with the trip count as ``weight``."""
    flows = with_cell_ids(filter_with_coordinates(trips)).groupBy(
        *keys, "source", "target"
    )
    return flows.agg(F.count("*").alias("weight"))


def flow_matrix(trips: DataFrame) -> DataFrame:
    """Return each flow's trip count, share of its origin's departures and reverse trip count."""
    flows = checkpoint(cell_flows(trips))
    departures = flows.groupBy("source").agg(F.sum("weight").alias("departures"))
    reverse_flows = flows.toDF("target", "source", "reverse_trips")
    return (
        flows.join(reverse_flows, ["source", "target"], "left")
        .join(departures, "source")
        .select(
            *cell_columns("source", "origin_"),
            *cell_columns("target", "destination_"),
            F.col("weight").alias("trip_count"),
            (F.col("weight") / F.col("departures")).alias("origin_share"),
            F.zeroifnull("reverse_trips").alias("reverse_trips"),
        )
    )


def net_flows(trips: DataFrame) -> DataFrame:
    """Count departures, arrivals and net arrivals per cell and time of day.

    A trip with one missing endpoint is still counted at the other.
    """
    counts = (
        with_time_of_day(with_cell_ids(trips))
        .select(
            "time_of_day",
            F.posexplode(F.array("source", "target")).alias("end", "cell"),
        )
        .filter(all_not_null("cell"))
        .groupBy("cell", "time_of_day")
        .agg(
            F.count_if(F.col("end") == 0).alias("departures"),
            F.count_if(F.col("end") == 1).alias("arrivals"),
        )
    )
    net_arrivals = (F.col("arrivals") - F.col("departures")).alias("net_arrivals")
    return counts.select(
        *cell_columns("cell"), "time_of_day", "departures", "arrivals", net_arrivals
    )


def commutes(trips: DataFrame) -> DataFrame:
    """Find each region's routes with an outbound morning trip and a return the same afternoon."""
    is_outbound = F.col("time_of_day") == "Morning"
    source, target = F.col("source"), F.col("target")
    daily_counts = (
        with_time_of_day(
            with_cell_ids(
                filter_with_coordinates(trips).filter(
                    all_not_null("region", "datetime")
                )
            )
        )
        .filter((F.col("time_of_day") != "Night") & (source != target))
        .groupBy(
            "region",
            F.when(is_outbound, source).otherwise(target).alias("home"),
            F.when(is_outbound, target).otherwise(source).alias("work"),
            utc_date("datetime"),
        )
        .agg(
            F.count_if(is_outbound).alias("out"), F.count_if(~is_outbound).alias("back")
        )
    )
    round_trips = F.least("out", "back")
    totals = {
        "commute_days": F.count_if(round_trips > 0),
        "round_trips": F.sum(round_trips),
        "outward_trips": F.sum("out"),
        "return_trips": F.sum("back"),
    }
    return (
        daily_counts.groupBy("region", "home", "work")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .filter(F.col("commute_days") > 0)
        .select(
            "region",
            *cell_columns("home", "home_"),
            *cell_columns("work", "work_"),
            *totals,
        )
    )
