"""Entry points for analytics queries on a dataset. Each stages only the fact columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from tripworks.analytics import demand, estimates, network, revenue
from tripworks.models.facts import (
    ROUTE_COLUMNS,
    TIMESTAMP_COLUMNS,
    ZONE_NAME_COLUMNS,
    union_all_services,
    read_facts,
    read_fhv_trips,
    read_pickups,
)
from tripworks.models.marts import FARE_INPUT_COLUMNS
from tripworks.models.zones import read_zones
from tripworks.sources import scratch
from tripworks.sources.catalog import replace_table

_TRIP_COLUMNS = ("service_type", *ROUTE_COLUMNS, *ZONE_NAME_COLUMNS, *TIMESTAMP_COLUMNS)


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire pickups per zone and month."""
    trips = union_all_services(
        read_pickups(spark, data_dir), read_fhv_trips(spark, data_dir)
    )
    return demand.service_share(trips)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups per zone and hour of the week."""
    return demand.hourly_demand(
        read_facts(spark, data_dir, [*_TRIP_COLUMNS, "fare_amount"])
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak concurrent trip count per service and day."""
    return demand.peak_concurrent_trips(read_facts(spark, data_dir, _TRIP_COLUMNS))


def top_dispatch_bases(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Rank the top `k` for-hire dispatch bases by trip count per borough and month."""
    return demand.top_dispatch_bases(read_fhv_trips(spark, data_dir), k)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares and tips per service, month and payment type."""
    return revenue.payment_mix(
        read_facts(spark, data_dir, [*FARE_INPUT_COLUMNS, "tip_amount"])
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year, borough and zone, with subtotals."""
    return revenue.revenue_rollup(read_facts(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per zone with rolling and year-to-date totals."""
    return revenue.daily_revenue_trend(read_facts(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix for all three services."""
    return network.route_matrix(_read_all_trips(spark, data_dir))


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the route graph."""
    return network.zone_rank(
        read_facts(spark, data_dir, ROUTE_COLUMNS), read_zones(spark, data_dir)
    )


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between all connected zones using shortest paths on the route graph."""
    return network.fastest_zone_paths(read_facts(spark, data_dir, _TRIP_COLUMNS))


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper fare percentiles per service and month."""
    return estimates.approx_fare_percentiles(
        read_facts(spark, data_dir, FARE_INPUT_COLUMNS)
    )


def approx_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between boroughs by hour of day, across all services."""
    return estimates.approx_travel_times(_read_all_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly route sketches and estimate distinct routes per month, per year and overall."""
    sketches = estimates.monthly_route_sketches(read_pickups(spark, data_dir))
    stored_sketches = replace_table(
        sketches, scratch.generate_temp_table_name(spark, "monthly_route_sketches")
    )
    return estimates.distinct_routes(stored_sketches)


def _read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all_services(
        read_facts(spark, data_dir, _TRIP_COLUMNS), read_fhv_trips(spark, data_dir)
    )
