"""Entry points that run the reports on a dataset, with defaults suited to the sample data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripworks.functions.times import in_period, next_month
from tripworks.models import marts
from tripworks.models.facts import read_facts, read_fhv_trips
from tripworks.models.zones import read_zones
from tripworks.reports import marts as mart_reports
from tripworks.reports import products, trips
from tripworks.schemas import GREEN, YELLOW
from tripworks.sources import scratch
from tripworks.sources.catalog import create_temp_view
from tripworks.sources.dataset import read_table, read_trips
from tripworks.sources.documents import write_records

DEFAULT_REPORT_MONTH = date(2019, 10, 1)
DEFAULT_COMPARISON_DAYS = tuple(
    DEFAULT_REPORT_MONTH.replace(day=day) for day in (11, 24, 26, 31)
)


def count_trips_by_distance_band(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Count a month's green trips in five distance bands."""
    green_trips = read_trips(spark, data_dir, GREEN)
    return trips.trips_by_distance_band(green_trips, GREEN, month, next_month(month))


def get_longest_trip_day(
    spark: SparkSession, data_dir: str, days: Sequence[date] = DEFAULT_COMPARISON_DAYS
) -> DataFrame:
    """Return the pickup date in `days` with the longest green trip by distance."""
    return trips.longest_trip_day(read_trips(spark, data_dir, GREEN), GREEN, days)


def get_top_pickup_zones(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2019, 10, 18),
    threshold: int = 13_000,
) -> DataFrame:
    """Return the pickup zones whose green trip revenue on `day` exceeds `threshold`."""
    green_trips = read_trips(spark, data_dir, GREEN)
    zones = read_zones(spark, data_dir)
    return trips.top_pickup_zones(green_trips, GREEN, zones, day, threshold)


def get_largest_tip_dropoff(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_REPORT_MONTH
) -> DataFrame:
    """Return each pickup zone's largest green trip tip in a month, with its dropoff zone."""
    green_trips = read_trips(spark, data_dir, GREEN)
    zones = read_zones(spark, data_dir)
    return trips.largest_tip_dropoff(
        green_trips, GREEN, zones, month, next_month(month)
    )


def get_vendors_in_period(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 1),
    end: date = date(2024, 3, 15),
) -> DataFrame:
    """Return distinct vendors with a yellow dropoff in [start, end], both bounds at midnight."""
    return trips.vendors_in_period(
        read_trips(spark, data_dir, YELLOW), YELLOW, start, end
    )


def count_trips_on_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 10, 15),
    time_zones: Sequence[str] = ("UTC", "Europe/Berlin"),
) -> DataFrame:
    """Count a day's yellow trips per time zone. Also registers the `yellow_trips` temp view."""
    yellow_trips = create_temp_view(read_trips(spark, data_dir, YELLOW), "yellow_trips")
    return trips.trips_on_day(yellow_trips, YELLOW, day, time_zones)


def get_longest_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` yellow trips by duration."""
    return trips.longest_trips(read_trips(spark, data_dir, YELLOW), YELLOW, k)


def get_least_frequent_pickup_zones(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the `k` zone names with the fewest yellow pickups."""
    yellow_trips = read_trips(spark, data_dir, YELLOW)
    zones = read_zones(spark, data_dir)
    return trips.rarest_pickup_zones(yellow_trips, zones, k)


def count_zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the yellow trips whose fare is exactly 0."""
    return trips.zero_fare_trips(read_trips(spark, data_dir, YELLOW))


def recent_trips(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 30,
    as_of: date = date(2024, 10, 31),
) -> DataFrame:
    """Return fact trips from the lookback start date onward, including any after `as_of`."""
    facts = read_facts(
        spark,
        data_dir,
        start=mart_reports.get_lookback_start_date(lookback_days, as_of),
    )
    return mart_reports.get_recent_trips(facts, lookback_days, as_of)


def fares_with_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the upper monthly fare percentiles to each valid trip to help identify outliers."""
    facts = read_facts(spark, data_dir, ["tripid", *marts.FARE_INPUT_COLUMNS])
    columns = ["service_type", "tripid", "year", "month", "fare_amount"]
    fares = scratch.materialize(marts.filter_valid_fares(facts).select(columns))
    return mart_reports.add_fare_percentiles(fares)


def best_and_worst_quarters(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Return each service's best and worst quarters of `year` by YoY revenue growth."""
    facts = read_facts(
        spark, data_dir, marts.QUARTERLY_INPUT_COLUMNS, end=date(year + 1, 1, 1)
    )
    return mart_reports.get_best_and_worst_quarters(
        marts.quarterly_revenue(facts), year
    )


def get_fare_percentiles_for_month(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 4
) -> DataFrame:
    """Return each service's upper fare percentiles for one month, reading only that month."""
    start = date(year, month, 1)
    facts = read_facts(
        spark, data_dir, marts.FARE_INPUT_COLUMNS, start=start, end=next_month(start)
    )
    return marts.monthly_fare_percentiles(facts)


def nth_slowest_dropoff(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 11, n: int = 2
) -> DataFrame:
    """Return each pickup zone's nth slowest dropoff zones by p90 FHV trip duration in a month."""
    start = date(year, month, 1)
    in_month = in_period("pickup_datetime", start, next_month(start))
    fhv_trips = read_fhv_trips(spark, data_dir).filter(in_month)
    travel_times = marts.travel_time_p90(fhv_trips, read_zones(spark, data_dir))
    return mart_reports.get_nth_slowest_dropoff(travel_times, year, month, n)


def product_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ("brand", "price")
) -> DataFrame:
    """Write the given fields of every product as JSON records and read them back."""
    pages = read_table(spark, data_dir, "product_documents")
    records = products.extract_product_records(pages, fields)
    return write_records(records, scratch.generate_temp_path(spark, "products"))


def brand_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON records from the product pages and compute the average price per brand."""
    return products.compute_average_price_by_brand(product_records(spark, data_dir))
