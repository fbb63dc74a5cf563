"""Models fitted to historical trips. Predictors use a time-based train/test split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.clock import utc_midnight
from tripgrid.functions.predicates import all_not_null
from tripgrid.models.anomalies import FEATURE_GROUPS, NormalTrips
from tripgrid.models.datasource import DatasourceModel
from tripgrid.models.destination import DestinationModel
from tripgrid.models.forecast import backtest
from tripgrid.models.gravity import fit_gravity
from tripgrid.models.pickup_zones import pickup_zones
from tripgrid.models.region import RegionModel
from tripgrid.operators.features import flatten, with_cells, with_coordinates
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.schema import CELLS
from tripgrid.sources.datasets import raw_trips

TRAINING_END = date(2025, 1, 1)
FORECAST_CUT_OFF = date(2025, 2, 3)


def _train_test_split(
    trips: DataFrame, *label_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (labelled trips before ``TRAINING_END``) and a test set (the rest)."""
    is_training = all_not_null("datetime", *label_cols) & (
        F.col("datetime") < utc_midnight(TRAINING_END)
    )
    return trips.filter(is_training), trips.filter(~is_training)


def predict_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the region of each new, undated or unlabelled trip from its origin."""
    train_df, test_df = _train_test_split(raw_trips(spark, data_dir), "region")
    predictions = with_coordinates(RegionModel.fit(train_df).predict(test_df))
    trip_columns = ("origin_lon", "origin_lat", "datetime", "datasource", "region")
    return predictions.select(*trip_columns, "predicted_region")


def predict_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely datasource of each new, undated or unlabelled trip."""
    train_df, test_df = _train_test_split(raw_trips(spark, data_dir), "datasource")
    return flatten(
        DatasourceModel.fit(train_df).predict(test_df), "predicted_datasource"
    )


def predict_destination_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual destination cell for each trip in the test set."""
    train_df, test_df = _train_test_split(
        filter_with_coordinates(raw_trips(spark, data_dir)).filter(
            all_not_null("datetime")
        )
    )
    predictions = with_cells(DestinationModel.fit(train_df).predict(test_df))
    trip_columns = ("region", "datasource", "datetime", *CELLS)
    return predictions.select(
        *trip_columns, "predicted_latitude", "predicted_longitude"
    )


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's forecast against actuals for the four weeks from the cut-off."""
    return backtest(raw_trips(spark, data_dir), FORECAST_CUT_OFF)


def gravity_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model per time of day, relating flows to cell trip volume and distance."""
    return fit_gravity(raw_trips(spark, data_dir))


def pickup_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to eight pickup zone centres per region, with the trip count assigned to each."""
    return pickup_zones(raw_trips(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's location, distance and time anomaly scores relative to its peer group."""
    trips = raw_trips(spark, data_dir)
    score_columns = [f"{feature_group}_score" for feature_group in FEATURE_GROUPS]
    return flatten(
        NormalTrips.fit(trips).score(trips),
        *score_columns,
        "unusual_score",
        "main_reason",
    )
