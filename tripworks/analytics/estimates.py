"""Approximate metrics computed from sketches whose size does not grow with the trip count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    substring_index,
    xxhash64,
)

from tripworks.functions.times import month_label, month_start
from tripworks.models.facts import ROUTE_COLUMNS, trip_seconds
from tripworks.models.marts import (
    FARE_PERCENTILES,
    SERVICE_MONTH_KEYS,
    filter_valid_fares,
)
from tripworks.operators.percentiles import approx_percentiles
from tripworks.operators.summaries import SKETCH_BITS


def approx_fare_percentiles(facts: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate the upper percentiles of valid fares per service and month."""
    fare = col("fare_amount").cast("double")
    estimates = approx_percentiles(
        filter_valid_fares(facts),
        SERVICE_MONTH_KEYS,
        fare,
        FARE_PERCENTILES,
        rank_error,
    )
    return estimates.withColumnRenamed("row_count", "trips")


def approx_travel_times(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50 and p90 trip duration in seconds per borough pair and hour of day."""
    valid_trips = trips.filter(trip_seconds() > 0).withColumn(
        "hour", hour("pickup_datetime")
    )
    group_keys = ["pickup_borough", "dropoff_borough", "hour"]
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9}
    estimates = approx_percentiles(
        valid_trips, group_keys, trip_seconds(), percentiles, rank_error
    )
    return estimates.withColumnRenamed("row_count", "trips")


def monthly_route_sketches(facts: DataFrame) -> DataFrame:
    """Compute the trip count and a mergeable HyperLogLog route sketch per service and month."""
    return (
        facts.filter(isnotnull("pickup_datetime"))
        .groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate monthly, yearly and overall distinct route counts per service."""
    month = month_label("pickup_month")
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("service_type", "period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )
