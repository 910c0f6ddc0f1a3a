"""Data marts that aggregate the fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, quarter, year

from tripworks.functions.amounts import growth_ratio
from tripworks.functions.times import month_start, year_and_month
from tripworks.models.facts import ROUTE_COLUMNS, ZONE_NAME_COLUMNS, trip_seconds
from tripworks.models.zones import join_pickup_dropoff_zones, filter_known_zones
from tripworks.operators.percentiles import exact_percentiles
from tripworks.schemas import TIMESTAMP_TYPE

MONTHLY_MEASURES = {
    "revenue_monthly_fare": "sum(fare_amount)",
    "revenue_monthly_extra": "sum(extra)",
    "revenue_monthly_mta_tax": "sum(mta_tax)",
    "revenue_monthly_tip_amount": "sum(tip_amount)",
    "revenue_monthly_tolls_amount": "sum(tolls_amount)",
    "revenue_monthly_ehail_fee": "sum(ehail_fee)",
    "revenue_monthly_improvement_surcharge": "sum(improvement_surcharge)",
    "revenue_monthly_total_amount": "sum(total_amount)",
    "total_monthly_trips": "count(*)",
    "avg_monthly_passenger_count": "avg(passenger_count)",
    # Divide as a double because avg() on this decimal column keeps only six decimal places.
    "avg_monthly_trip_distance": "try_divide(double(sum(trip_distance)), count(trip_distance))",
}

QUARTER_ORDER = ("service_type", "year", "quarter")
SERVICE_MONTH_KEYS = ("service_type", "year", "month")
FARE_PERCENTILES = {"p97": 0.97, "p95": 0.95, "p90": 0.90}

# Fact columns required by `quarterly_revenue` and `filter_valid_fares`.
QUARTERLY_INPUT_COLUMNS = ("service_type", "pickup_datetime", "total_amount")
FARE_INPUT_COLUMNS = (
    "service_type",
    "pickup_datetime",
    "fare_amount",
    "trip_distance",
    "payment_type_description",
)


def monthly_zone_revenue(
    facts: DataFrame, measures: Sequence[str] = tuple(MONTHLY_MEASURES)
) -> DataFrame:
    """Aggregate revenue and trip metrics by pickup zone name, month and service."""
    return facts.groupBy(
        col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").cast(TIMESTAMP_TYPE).alias("revenue_month"),
        "service_type",
    ).agg(*[expr(f"{MONTHLY_MEASURES[name]} AS {name}") for name in measures])


def quarterly_revenue(facts: DataFrame) -> DataFrame:
    """Compute total revenue and year-over-year growth per quarter and service.

    The baseline is the same quarter of the most recent prior year with trips in that quarter.
    Growth is 0 if there is no baseline.
    """
    yoy_window = Window.partitionBy("service_type", "quarter").orderBy("year")
    return (
        facts.groupBy(
            year("pickup_datetime").cast("bigint").alias("year"),
            quarter("pickup_datetime").cast("bigint").alias("quarter"),
            "service_type",
        )
        .agg(F.sum("total_amount").alias("total_revenue"))
        .withColumn("prev_total_revenue", lag("total_revenue").over(yoy_window))
        .withColumn("yoy_growth", growth_ratio("total_revenue", "prev_total_revenue"))
    )


def filter_valid_fares(facts: DataFrame) -> DataFrame:
    """Keep the cash and card trips with a positive fare and distance, adding `year` and `month`."""
    return facts.filter(
        (col("fare_amount") > 0)
        & (col("trip_distance") > 0)
        & col("payment_type_description").isin("Cash", "Credit card")
    ).select("*", *year_and_month("pickup_datetime"))


def monthly_fare_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the exact 97th, 95th and 90th percentiles of valid fares per service and month."""
    percentiles_df = exact_percentiles(
        filter_valid_fares(facts), SERVICE_MONTH_KEYS, "fare_amount", FARE_PERCENTILES
    )
    return percentiles_df.drop("row_count")


def travel_time_p90(fhv_facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact 90th percentile of for-hire trip duration (seconds) per month and route.

    Routes are grouped by location ID pair but reported by zone name. IDs can share a name, so a
    name pair gets one row for each distinct percentile among its routes.
    """
    percentiles_df = exact_percentiles(
        fhv_facts, [*ROUTE_COLUMNS, "year", "month"], trip_seconds(), {"p90": 0.9}
    )
    return (
        join_pickup_dropoff_zones(percentiles_df, filter_known_zones(zones))
        .select(
            "year",
            "month",
            *ZONE_NAME_COLUMNS,
            F.round("p90", 1).alias("trip_duration_p90"),
        )
        .distinct()
    )
