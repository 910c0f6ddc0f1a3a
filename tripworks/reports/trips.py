"""Reports on raw trips. Duplicate rows and zones in the `Unknown` borough are included."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, isnotnull, lit

from tripworks.functions.amounts import cents, usable
from tripworks.functions.columns import any_of
from tripworks.functions.times import (
    TimeLike,
    date_of,
    hours_between,
    in_period,
    local_time,
    on_day,
)
from tripworks.ingest.layout import filter_time_range
from tripworks.models.zones import (
    join_zone,
    join_pickup_dropoff_zones,
    with_location_ids,
)
from tripworks.operators.ranking import first_per_key, top_k
from tripworks.operators.summaries import count_by_condition
from tripworks.schemas import Service


def trips_by_distance_band(
    trips: DataFrame,
    service: Service,
    start: TimeLike,
    end: TimeLike,
    edges: Sequence[float] = (1, 3, 7, 10),
) -> DataFrame:
    """Count trips that start and end in a period by mileage band (upper bound inclusive)."""
    miles = usable("trip_distance")
    bands = {
        f"up_to_{edges[0]}": miles <= edges[0],
        **{
            f"{low}_to_{high}": (miles > low) & (miles <= high)
            for low, high in pairwise(edges)
        },
        f"over_{edges[-1]}": miles > edges[-1],
    }
    within_period = in_period(service.pickup, start, end) & in_period(
        service.dropoff, start, end
    )
    return count_by_condition(trips.filter(within_period), bands, "band", "trips")


def longest_trip_day(
    trips: DataFrame, service: Service, days: Sequence[date]
) -> DataFrame:
    """Return the pickup date in `days` with the longest trip distance. Ties go to the earliest."""
    return (
        trips.filter(any_of(on_day(service.pickup, day) for day in days))
        .select(
            date_of(service.pickup).alias("pickup_date"),
            col("trip_distance").alias("max_trip_distance"),
        )
        .dropna(subset="max_trip_distance")
        .orderBy(desc("max_trip_distance"), "pickup_date")
        .limit(1)
    )


def top_pickup_zones(
    trips: DataFrame, service: Service, zones: DataFrame, day: date, threshold: int
) -> DataFrame:
    """Return the pickup zone names whose revenue on `day` exceeds `threshold`, highest first."""
    day_trips = with_location_ids(trips.filter(on_day(service.pickup, day)))
    return (
        join_zone(day_trips, zones, "pickup")
        .groupBy(col("pickup_zone").alias("zone"))
        .agg(F.sum(cents("total_amount")).alias("total_amount"))
        .filter(col("total_amount") > threshold)
        .orderBy(desc("total_amount"), asc_nulls_last("zone"))
    )


def largest_tip_dropoff(
    trips: DataFrame, service: Service, zones: DataFrame, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Return each non-null pickup zone's largest tip in a period, with its dropoff zone."""
    period_trips = trips.filter(in_period(service.pickup, start, end)).withColumn(
        "tip_amount", cents("tip_amount")
    )
    max_tip_by_route = (
        join_pickup_dropoff_zones(with_location_ids(period_trips), zones)
        .filter(isnotnull("pickup_zone") & isnotnull("tip_amount"))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.max("tip_amount").alias("tip_amount"))
    )
    order_by = [desc("tip_amount"), asc_nulls_last("dropoff_zone")]
    return first_per_key(max_tip_by_route, ["pickup_zone"], order_by)


def vendors_in_period(
    trips: DataFrame, service: Service, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Return distinct vendors with a dropoff in [start, end]. Dates are treated as midnight."""
    period_trips = filter_time_range(trips, service.dropoff, "dropoff_date", start, end)
    return period_trips.select("vendorid").distinct()


def trips_on_day(
    trips: DataFrame, service: Service, day: date, time_zones: Sequence[str] = ("UTC",)
) -> DataFrame:
    """Count trips whose local pickup date is `day` in each time zone. Input timestamps are UTC."""
    within_one_day = in_period(
        service.pickup, day - timedelta(days=1), day + timedelta(days=2)
    )
    conditions = {tz: on_day(local_time(service.pickup, tz), day) for tz in time_zones}
    counts = count_by_condition(
        trips.filter(within_one_day), conditions, "time_zone", "trips"
    )
    return counts.select("time_zone", lit(day).alias("pickup_date"), "trips")


def longest_trips(trips: DataFrame, service: Service, k: int = 5) -> DataFrame:
    """Return the top `k` trips by duration. Ties go to the earliest pickup."""
    time_columns = [service.pickup, service.dropoff]
    durations = trips.dropna(subset=time_columns).select(
        hours_between(*time_columns).alias("duration_hours"), *time_columns
    )
    return top_k(durations, [desc("duration_hours"), *time_columns], k)


def rarest_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` zone names with the fewest pickups. Missing names are grouped under null."""
    counts = (
        join_zone(with_location_ids(trips), zones, "pickup", "left")
        .groupBy(col("pickup_zone").alias("zone"))
        .agg(count("*").alias("trips"))
    )
    return top_k(counts, ["trips", asc_nulls_last("zone")], k)


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Count the trips whose fare is exactly 0."""
    return trips.filter(col("fare_amount") == 0).agg(count("*").alias("trips"))
