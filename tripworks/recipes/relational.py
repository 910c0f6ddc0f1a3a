"""Recipes for selecting, filtering, joining, aggregating and sorting raw trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    lag,
    lit,
)

from tripworks.functions.amounts import cents, ratio, usable
from tripworks.functions.times import date_of, in_period, month_start, time_literal
from tripworks.models.zones import (
    join_zone,
    join_pickup_dropoff_zones,
    read_zones,
    with_location_ids,
)
from tripworks.operators.combine import union_all, anti_join
from tripworks.operators.ranking import first_per_key, filter_by_rank, top_k
from tripworks.operators.summaries import describe
from tripworks.schemas import FHV, GREEN, METERED_SERVICES, YELLOW
from tripworks.sources.dataset import read_trips
from tripworks.streaming.messages import clean_trips


def select_fares_with_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the vendor, pickup time, fare and fare plus tip for each yellow trip."""
    return read_trips(spark, data_dir, YELLOW).select(
        "vendorid",
        col(YELLOW.pickup).alias("pickup_datetime"),
        "fare_amount",
        (col("fare_amount") + col("tip_amount")).alias("fare_with_tip"),
    )


def align_yellow_to_green_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the service type and defaults for the green-only columns to yellow trips."""
    return read_trips(spark, data_dir, YELLOW).withColumns(
        {"service_type": lit(YELLOW.label), "trip_type": lit(1), "ehail_fee": lit(0.0)}
    )


def fill_trip_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing timestamps, IDs and numeric values in green trips with defaults."""
    return clean_trips(read_trips(spark, data_dir, GREEN))


def filter_short_paid_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips paid by card with a nonzero fare and a distance in (1, 3] miles."""
    miles = col("trip_distance")
    return read_trips(spark, data_dir, GREEN).filter(
        (col("payment_type") == 1)
        & (col("fare_amount") != 0)
        & (miles > 1)
        & (miles <= 3)
    )


def filter_pickups_in_period(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 10, 1),
    end: date = date(2019, 11, 1),
) -> DataFrame:
    """Return green trips picked up between `start` (inclusive) and `end` (exclusive)."""
    return read_trips(spark, data_dir, GREEN).filter(
        in_period(GREEN.pickup, start, end)
    )


def filter_dropoffs_between(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 1),
    end: date = date(2024, 3, 15),
) -> DataFrame:
    """Return yellow trips dropped off between 00:00 on `start` and 00:00 on `end`, inclusive."""
    in_range = col(YELLOW.dropoff).between(time_literal(start), time_literal(end))
    return read_trips(spark, data_dir, YELLOW).filter(in_range)


def filter_unpaid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips with a no-charge, disputed or voided payment type."""
    return read_trips(spark, data_dir, YELLOW).filter(col("payment_type").isin(3, 4, 6))


def filter_trips_by_filename(
    spark: SparkSession, data_dir: str, pattern: str = "%2020%"
) -> DataFrame:
    """Return green trips whose file name matches a `LIKE` pattern."""
    return read_trips(spark, data_dir, GREEN).filter(col("filename").like(pattern))


def filter_dispatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return for-hire trips with a non-null dispatching base."""
    return read_trips(spark, data_dir, FHV).filter(isnotnull("dispatching_base_num"))


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join green trips to the zone lookup on pickup location ID."""
    return join_zone(
        _read_green_routes(spark, data_dir), read_zones(spark, data_dir), "pickup"
    )


def join_pickup_and_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join green trips to the zone lookup for both pickup and dropoff locations."""
    return join_pickup_dropoff_zones(
        _read_green_routes(spark, data_dir), read_zones(spark, data_dir)
    )


def left_join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join green trips to their pickup zones, leaving zone columns null if unmatched."""
    return join_zone(
        _read_green_routes(spark, data_dir),
        read_zones(spark, data_dir),
        "pickup",
        "left",
    )


def anti_join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips whose pickup location ID is null, malformed or not in the zone lookup."""
    zones = read_zones(spark, data_dir).withColumnRenamed(
        "locationid", "pickup_locationid"
    )
    return anti_join(_read_green_routes(spark, data_dir), zones, ["pickup_locationid"])


def count_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the yellow trips."""
    return read_trips(spark, data_dir, YELLOW).agg(count("*").alias("trips"))


def count_non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the yellow trips."""
    trips = read_trips(spark, data_dir, YELLOW)
    return trips.agg(*[count(name).alias(name) for name in trips.columns])


def count_distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pickup location IDs in yellow trips, using the raw, unparsed values."""
    distinct_count = count_distinct("pulocationid").alias("pickup_locations")
    return read_trips(spark, data_dir, YELLOW).agg(distinct_count)


def count_trips_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per pickup location ID. Null IDs form their own group."""
    by_location = read_trips(spark, data_dir, YELLOW).groupBy("pulocationid")
    return by_location.agg(count("*").alias("trips"))


def sum_charges_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum green fares, e-hail fees and totals per file. An all-null charge sums to null."""
    sums = [
        F.sum(cents(name)).alias(name)
        for name in ("fare_amount", "ehail_fee", "total_amount")
    ]
    return read_trips(spark, data_dir, GREEN).groupBy("filename").agg(*sums)


def compute_vendor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average passenger count and distance per yellow vendor, ignoring nulls."""
    miles = cents("trip_distance")
    return (
        read_trips(spark, data_dir, YELLOW)
        .groupBy("vendorid")
        .agg(
            avg("passenger_count").alias("avg_passengers"),
            ratio(F.sum(miles), count(miles)).alias("avg_distance"),
        )
    )


def get_max_distance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum green trip distance for each pickup date."""
    by_day = read_trips(spark, data_dir, GREEN).groupBy(
        date_of(GREEN.pickup).alias("pickup_date")
    )
    return by_day.agg(F.max(usable("trip_distance")).alias("max_trip_distance"))


def get_high_revenue_locations(
    spark: SparkSession, data_dir: str, threshold: int = 1000
) -> DataFrame:
    """Return pickup locations whose total green trip revenue exceeds `threshold`."""
    return (
        read_trips(spark, data_dir, GREEN)
        .groupBy("pulocationid")
        .agg(F.sum(cents("total_amount")).alias("total_amount"))
        .filter(col("total_amount") > threshold)
    )


def count_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green pickups per zone ID and include the zone name, which is constant per group."""
    by_zone = join_pickup_zone(spark, data_dir).groupBy("pickup_locationid")
    return by_zone.agg(
        any_value("pickup_zone").alias("pickup_zone"), count("*").alias("trips")
    )


def get_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup and dropoff location ID pairs in yellow trips."""
    return (
        read_trips(spark, data_dir, YELLOW)
        .select("pulocationid", "dolocationid")
        .distinct()
    )


def describe_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column of the yellow trips."""
    return describe(read_trips(spark, data_dir, YELLOW))


def deduplicate_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate for-hire trips, keeping the first record in file name order."""
    dedup_keys = list(dict.fromkeys([FHV.pickup, *FHV.columns]))
    return first_per_key(read_trips(spark, data_dir, FHV), dedup_keys, ["filename"])


def compute_lagged_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup location's monthly green revenue and that of its previous month with trips."""
    location_window = Window.partitionBy("pulocationid").orderBy("pickup_month")
    return (
        read_trips(spark, data_dir, GREEN)
        .filter(isnotnull(GREEN.pickup))
        .groupBy("pulocationid", month_start(GREEN.pickup).alias("pickup_month"))
        .agg(F.sum(cents("total_amount")).alias("revenue"))
        .withColumn("previous_revenue", lag("revenue").over(location_window))
    )


def get_second_busiest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destinations ranked second by yellow trip count for each pickup location.

    A tie for first place skips rank 2, so that location returns no rows.
    """
    by_route = read_trips(spark, data_dir, YELLOW).groupBy(
        "pulocationid", "dolocationid"
    )
    counts = by_route.agg(count("*").alias("trips"))
    return filter_by_rank(counts, ["pulocationid"], [desc("trips")], 2)


def trips_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort for-hire trips by pickup time descending, breaking ties on the other columns."""
    tiebreakers = [name for name in FHV.columns if name != FHV.pickup]
    return read_trips(spark, data_dir, FHV).orderBy(
        desc_nulls_last(FHV.pickup), *tiebreakers
    )


def get_largest_tips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` largest tips on yellow trips, breaking ties by earliest pickup."""
    trips = read_trips(spark, data_dir, YELLOW)
    tips = trips.select(cents("tip_amount").alias("tip"), YELLOW.pickup)
    return top_k(tips, [desc_nulls_last("tip"), asc_nulls_last(YELLOW.pickup)], k)


def preview_trips(spark: SparkSession, data_dir: str, num_rows: int = 100) -> DataFrame:
    """Return up to `num_rows` yellow trips in no guaranteed order."""
    return read_trips(spark, data_dir, YELLOW).limit(num_rows)


def union_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw green and yellow trips, keeping duplicates."""
    return union_all(
        read_trips(spark, data_dir, service).withColumnsRenamed(
            {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
        )
        for service in METERED_SERVICES
    )


def _read_green_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = with_location_ids(read_trips(spark, data_dir, GREEN))
    return trips.select(
        GREEN.pickup, "pickup_locationid", "dropoff_locationid", "total_amount"
    )
