"""Forecast daily pickups per zone as a recent level multiplied by day-of-week seasonality.

High-volume zones are forecast from their own history. Low-volume zones have too few trips for that,
so both their level and their seasonality are shrunk towards the citywide estimates.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_diff,
    explode,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tripworks.functions.times import date_of

_RECENT_WEEKS = 4

# The trip count at which a zone's own data has the same weight as the citywide prior.
_PRIOR_TRIPS = 200


def daily_pickups(facts: DataFrame) -> DataFrame:
    """Count `trips` per `pickup_locationid` and `pickup_date`, omitting days without trips."""
    grouped = facts.groupBy(
        "pickup_locationid", date_of("pickup_datetime").alias("pickup_date")
    )
    return grouped.agg(F.count("*").alias("trips"))


def forecast_demand(
    daily_df: DataFrame, history_start: date, start: date, days: int
) -> DataFrame:
    """Forecast `days` days from `start`, using only the `daily_pickups` before it.

    Every zone with a trip in the history gets one row per day. The history is read twice.
    """
    history_weeks = (start - history_start).days // 7
    if history_weeks < 1:
        raise ValueError("the history must span at least a week")
    recent_weeks = min(history_weeks, _RECENT_WEEKS)
    trips = col("trips")
    age_days = date_diff(lit(start), "pickup_date")
    weekday = F.weekday("pickup_date")

    def sum_trips_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, trips)))

    history_df = daily_df.filter((age_days > 0) & (col("pickup_date") >= history_start))
    weekday_totals = [
        sum_trips_if((age_days <= 7 * history_weeks) & (weekday == day))
        for day in range(7)
    ]
    agg_exprs = [
        zeroifnull(F.sum(trips)).alias("total"),
        sum_trips_if(age_days <= 7 * recent_weeks).alias("recent"),
        array(weekday_totals).alias("week"),
    ]
    city_stats = history_df.agg(*agg_exprs).first()
    city_seasonality = lit(
        [(count + 1) / (sum(city_stats.week) + 7) for count in city_stats.week]
    )

    expected_recent = col("total") * (city_stats.recent / max(city_stats.total, 1))
    trend = (col("recent") + _PRIOR_TRIPS) / (expected_recent + _PRIOR_TRIPS)
    full_week_trips = sum(col("week")[day] for day in range(7))
    weekday_share = (
        get("week", weekday) + _PRIOR_TRIPS * get(city_seasonality, weekday)
    ) / (full_week_trips + _PRIOR_TRIPS)
    horizon = sequence(lit(start), lit(start + timedelta(days=days - 1)))
    return (
        history_df.groupBy("pickup_locationid")
        .agg(*agg_exprs)
        .withColumn("pickup_date", explode(horizon))
        .select(
            "pickup_locationid",
            "pickup_date",
            (expected_recent * trend / recent_weeks * weekday_share).alias(
                "forecast_trips"
            ),
        )
    )


def with_actuals(forecast_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Left-join the actual trip counts to the forecast, filling missing counts with zero."""
    join_keys = ["pickup_locationid", "pickup_date"]
    actual = zeroifnull("trips").alias("actual_trips")
    return forecast_df.join(daily_df, join_keys, "left").select(
        *join_keys, actual, "forecast_trips"
    )
