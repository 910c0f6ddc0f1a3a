"""Queries that train the models and apply them to a dataset."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripworks.learning import anomalies, clustering, forecast
from tripworks.learning.regression import (
    DurationModel,
    TipModel,
    TripRegression,
    is_held_out,
)
from tripworks.models.facts import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    read_facts,
    read_pickups,
)
from tripworks.schemas import YELLOW
from tripworks.sources.scratch import materialize, generate_temp_path

_TRIP_COLUMNS = (
    "service_type",
    "tripid",
    *ROUTE_COLUMNS,
    "pickup_borough",
    "dropoff_borough",
    *TIMESTAMP_COLUMNS,
)


def predict_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tip model on card-paid trips and return predictions for the holdout set."""
    bill_columns = [
        "ratecodeid",
        "payment_type_description",
        "fare_amount",
        *TipModel.SURCHARGES,
    ]
    return _held_out_predictions(
        spark, data_dir, TipModel(), [*_TRIP_COLUMNS, *bill_columns, "tip_amount"]
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the trip duration model and return predictions for the holdout set."""
    return _held_out_predictions(
        spark, data_dir, DurationModel(), [*_TRIP_COLUMNS, "trip_distance"]
    )


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2019, 1, 1),
    start: date = date(2020, 2, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily yellow taxi pickups per zone and join the actual counts."""
    end = start + timedelta(days=days)
    pickups = read_pickups(
        spark, data_dir, services=[YELLOW], start=history_start, end=end
    )
    daily_df = materialize(forecast.daily_pickups(pickups))
    return forecast.with_actuals(
        forecast.forecast_demand(daily_df, history_start, start, days), daily_df
    )


def cluster_zones(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster zones by their hourly pickup distribution."""
    return clustering.cluster_zones(read_pickups(spark, data_dir), k)


def flag_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-route baselines and compute an anomaly score for every trip."""
    facts = materialize(
        read_facts(spark, data_dir, [*_TRIP_COLUMNS, "fare_amount", "trip_distance"])
    )
    return anomalies.score_trips(facts, materialize(anomalies.fit_baselines(facts)))


def _held_out_predictions(
    spark: SparkSession, data_dir: str, model: TripRegression, columns: Sequence[str]
) -> DataFrame:
    trips = materialize(read_facts(spark, data_dir, columns).filter(model.eligible()))
    model_path = generate_temp_path(spark, "model")
    model.train(trips.filter(~is_held_out()), model_path)
    predictions = model.predict(trips.filter(is_held_out()), model_path)
    return predictions.select(
        "service_type", "tripid", model.actual(), predictions.columns[-1]
    )
