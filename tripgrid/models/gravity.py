"""Gravity model: flows increase with origin and destination traffic and decay with distance."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import distance_km
from tripgrid.functions.grid import cell_centre
from tripgrid.functions.predicates import all_of
from tripgrid.operators.features import with_time_of_day
from tripgrid.operators.flows import cell_flows
from tripgrid.scaling.workspace import checkpoint

FACTORS = ("origin", "destination", "distance")

# Factor variances and correlation determinants below these tolerances are rounding error.
_MIN_VARIANCE = 1e-20
_MIN_INDEPENDENCE = 1e-12


def fit_gravity(trips: DataFrame, min_km: float = 1.0) -> DataFrame:
    """Fit a least-squares model per time of day, over all ordered cell pairs that have trips::

        ln(trips) = intercept + origin_power * ln(departures) + destination_power * ln(arrivals)
                    + distance_power * ln(km)

    Pairs less than ``min_km`` apart are excluded. Coefficients are null if they aren't unique.
    Computes the covariances in one aggregation and solves the normal equations by Cramer's rule.
    """
    variables = (*FACTORS, "flow")
    moments = (
        _observations(trips, min_km)
        .groupBy("time_of_day")
        .agg(
            F.count("*").alias("cell_pairs"),
            *(F.avg(name).alias(name) for name in variables),
            *(
                F.covar_pop(a, b).alias(_covariance_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )
    variances = [F.col(_covariance_name(name, name)) for name in FACTORS]
    determinant = F.col("determinant")
    is_full_rank = all_of(variance > _MIN_VARIANCE for variance in variances) & (
        determinant > _MIN_INDEPENDENCE * variances[0] * variances[1] * variances[2]
    )
    powers = {
        f"{factor}_power": F.when(
            is_full_rank,
            _determinant(["flow" if x == factor else x for x in FACTORS]) / determinant,
        )
        for factor in FACTORS
    }
    intercept = F.col("flow") - sum(
        F.col(f"{name}_power") * F.col(name) for name in FACTORS
    )
    return (
        moments.withColumn("determinant", _determinant(FACTORS))
        .withColumns(powers)
        .select("time_of_day", "cell_pairs", intercept.alias("intercept"), *powers)
    )


def _observations(trips: DataFrame, min_km: float) -> DataFrame:
    km = distance_km(cell_centre(F.col("source")), cell_centre(F.col("target")))
    flows = checkpoint(
        cell_flows(with_time_of_day(trips), "time_of_day").withColumn("km", km)
    )
    flows = flows.filter(F.col("km") >= min_km)
    log_traffic = F.log(F.sum("weight"))
    departures = flows.groupBy("time_of_day", "source").agg(log_traffic.alias("origin"))
    arrivals = flows.groupBy("time_of_day", "target").agg(
        log_traffic.alias("destination")
    )
    return (
        flows.join(departures, ["time_of_day", "source"])
        .join(arrivals, ["time_of_day", "target"])
        .withColumns({"distance": F.log("km"), "flow": F.log("weight")})
    )


def _covariance_name(first: str, second: str) -> str:
    return "_".join(sorted([first, second]))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix between ``FACTORS`` and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_covariance_name(row, column)) for column in columns] for row in FACTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
