"""Reports on the fact table and the marts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, struct

from tripworks.functions.times import in_period, quarter_label
from tripworks.models.marts import FARE_PERCENTILES, SERVICE_MONTH_KEYS
from tripworks.operators.combine import join_aggregate
from tripworks.operators.percentiles import exact_percentiles
from tripworks.operators.ranking import filter_by_rank
from tripworks.sources.scratch import materialize


def get_lookback_start_date(lookback_days: int = 30, as_of: date | None = None) -> date:
    """Return the date `lookback_days` days before `as_of`, which defaults to today."""
    return (as_of or date.today()) - timedelta(days=lookback_days)


def get_recent_trips(
    facts: DataFrame, lookback_days: int = 30, as_of: date | None = None
) -> DataFrame:
    """Return trips picked up on or after the lookback start date, including future-dated trips."""
    return facts.filter(
        in_period(
            "pickup_datetime", get_lookback_start_date(lookback_days, as_of), None
        )
    )


def add_fare_percentiles(fares: DataFrame) -> DataFrame:
    """Add the upper fare percentiles per service and month to each row from `filter_valid_fares`.

    A window function would process each month in a single task, so the fares are scanned twice
    instead: once to compute the percentiles and once to join them back. The percentiles are
    materialized so that Spark has an accurate size estimate when planning the join.
    """
    monthly_percentiles = exact_percentiles(
        fares, SERVICE_MONTH_KEYS, "fare_amount", FARE_PERCENTILES
    )
    return join_aggregate(
        fares, materialize(monthly_percentiles.drop("row_count")), SERVICE_MONTH_KEYS
    )


def filter_by_month(mart: DataFrame, year: int, month: int) -> DataFrame:
    """Filter a monthly mart to the given year and month."""
    return mart.filter((col("year") == year) & (col("month") == month))


def get_best_and_worst_quarters(quarterly_revenue: DataFrame, year: int) -> DataFrame:
    """Return each service's best and worst quarters by YoY growth. Ties go to the earliest."""
    growth = col("yoy_growth")
    growth_extremes = (
        quarterly_revenue.filter((col("year") == year) & growth.isNotNull())
        .groupBy("service_type", "year")
        .agg(
            min_by("quarter", struct(-growth, "quarter")).alias("best_quarter"),
            F.max(growth).alias("best_growth"),
            min_by("quarter", struct(growth, "quarter")).alias("worst_quarter"),
            F.min(growth).alias("worst_growth"),
        )
    )
    labels = {
        name: quarter_label("year", name) for name in ("best_quarter", "worst_quarter")
    }
    return growth_extremes.withColumns(labels).drop("year")


def get_nth_slowest_dropoff(
    travel_times: DataFrame,
    year: int,
    month: int,
    n: int = 2,
    pickup_zones: Sequence[str] | None = None,
) -> DataFrame:
    """Return each pickup zone's nth slowest dropoff zones by p90 duration. Ties leave rank gaps."""
    required_columns = ["pickup_zone", "trip_duration_p90"]
    routes = filter_by_month(travel_times, year, month).dropna(subset=required_columns)
    if pickup_zones is not None:
        routes = routes.filter(col("pickup_zone").isin(*pickup_zones))
    ranked = filter_by_rank(routes, ["pickup_zone"], [desc("trip_duration_p90")], n)
    return ranked.select("pickup_zone", "dropoff_zone", "trip_duration_p90")
