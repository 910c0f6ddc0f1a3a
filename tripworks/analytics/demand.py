"""Trip demand metrics by time, location, service and dispatch base."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    hour,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    unix_date,
    weekday,
    zeroifnull,
)

from tripworks.functions.amounts import ratio
from tripworks.functions.columns import first_match
from tripworks.functions.times import date_of, month_start
from tripworks.operators.combine import join_aggregate
from tripworks.operators.ranking import top_k_per_key
from tripworks.operators.running import with_running_aggregate
from tripworks.schemas import FHV, GREEN, YELLOW
from tripworks.sources.scratch import materialize

HOURS_PER_WEEK = 168


def drop_null_pickup_times(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup timestamp."""
    return trips.filter(isnotnull("pickup_datetime"))


def service_share(trips: DataFrame) -> DataFrame:
    """Count each service's pickups per month and zone ID, and identify the leading service."""
    count_columns = {
        service.label: f"{service.name}_trips" for service in (YELLOW, GREEN, FHV)
    }
    max_count = greatest(*count_columns.values())
    leading_service = first_match(
        {label: col(name) == max_count for label, name in count_columns.items()}
    )
    return (
        drop_null_pickup_times(trips)
        .groupBy(
            month_start("pickup_datetime").alias("pickup_month"),
            "pickup_locationid",
            "pickup_zone",
        )
        .agg(
            *[
                count_if(col("service_type") == label).alias(name)
                for label, name in count_columns.items()
            ]
        )
        .withColumn(
            "fhv_share", col("fhv_trips") / sum(map(col, count_columns.values()))
        )
        .withColumn("leading_service", leading_service)
    )


def hourly_demand(facts: DataFrame) -> DataFrame:
    """Aggregate pickups per zone for all 168 hours of the week, starting Monday (1) at hour 0."""
    hour_of_week = weekday("pickup_datetime") * 24 + hour("pickup_datetime")
    avg_fare = ratio(F.sum("fare_amount"), count("fare_amount"))
    hourly_metrics = (
        drop_null_pickup_times(facts)
        .groupBy("pickup_locationid", hour_of_week.alias("slot"))
        .agg(
            struct(count("*").alias("trips"), avg_fare.alias("avg_fare")).alias(
                "figures"
            )
        )
    )
    # Collect each zone's rows (at most 168) into a map, then fill in the hours with no trips.
    weekly_profiles = hourly_metrics.groupBy("pickup_locationid").agg(
        map_from_entries(collect_list(struct("slot", "figures"))).alias("week"),
        F.sum("figures.trips").alias("total"),
    )
    hour_slots = sequence(lit(0), lit(HOURS_PER_WEEK - 1))
    dense_metrics = transform(hour_slots, lambda slot: try_element_at("week", slot))
    trip_count = zeroifnull("col.trips")
    return weekly_profiles.select(
        "pickup_locationid", "total", posexplode(dense_metrics)
    ).select(
        "pickup_locationid",
        (col("pos") / 24 + 1).cast("int").alias("weekday"),
        (col("pos") % 24).alias("hour"),
        trip_count.alias("trips"),
        (trip_count / col("total")).alias("share"),
        "col.avg_fare",
    )


def peak_concurrent_trips(facts: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and when it first occurred, per service and day.

    Concurrency is measured at pickup times, with each trip active over [pickup, dropoff). It is
    computed as a running sum of starts minus ends, bucketed by hour, which avoids a self-join.
    """
    event_time = col("moment")
    start_count = col("starts")
    event_counts = (
        facts.filter(col("dropoff_datetime") > col("pickup_datetime"))
        .select(
            "service_type", posexplode(array("pickup_datetime", "dropoff_datetime"))
        )
        .groupBy(col("col").alias("moment"), "service_type")
        .agg(count_if(col("pos") == 0).alias("starts"), F.sum("pos").alias("ends"))
    )
    net_change = start_count - col("ends")
    epoch_hour = unix_date(date_of(event_time)).cast("bigint") * 24 + hour(event_time)
    running_totals = with_running_aggregate(
        event_counts,
        "before",
        F.sum,
        net_change,
        keys=["service_type"],
        order_by="moment",
        bands=[epoch_hour],
    )
    concurrency_levels = (
        running_totals.filter(start_count > 0)
        .groupBy(
            "service_type",
            date_of(event_time).alias("pickup_date"),
            (zeroifnull("before") + net_change).alias("under_way"),
        )
        .agg(F.min(event_time).alias("first_at"))
    )
    return concurrency_levels.groupBy("service_type", "pickup_date").agg(
        F.max("under_way").alias("peak_trips"),
        max_by("first_at", "under_way").alias("peak_at"),
    )


def top_dispatch_bases(fhv_trips: DataFrame, k: int = 3) -> DataFrame:
    """Rank the top `k` bases by trips per month and pickup borough, ignoring case and padding."""
    group_keys = ["year", "month", "pickup_borough"]
    normalized_base = translate(
        trim("dispatching_base_num"), ascii_lowercase, ascii_uppercase
    )
    base_counts = materialize(
        drop_null_pickup_times(fhv_trips)
        .filter(trim("dispatching_base_num") != "")
        .groupBy(*group_keys, normalized_base.alias("base"))
        .agg(
            count("*").alias("trips"),
            count_if(col("sr_flag") == "1").alias("shared_trips"),
        )
    )
    # Base numbers are free text, so their cardinality per group may be too high for a window sum.
    totals = base_counts.groupBy(*group_keys).agg(F.sum("trips").alias("total"))
    top_bases = top_k_per_key(base_counts, group_keys, [desc("trips"), "base"], k)
    trip_share = ratio("trips", "total").alias("trip_share")
    return join_aggregate(top_bases, totals, group_keys).select(
        *group_keys, "place", "base", "trips", "shared_trips", trip_share
    )
