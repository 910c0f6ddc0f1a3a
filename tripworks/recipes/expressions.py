"""Column expression recipes for converting, labelling and hashing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    month,
    quarter,
    replace,
    year,
)

from tripworks.functions import amounts, keys, times
from tripworks.functions.parsing import parse_time, whole_number
from tripworks.ingest.trip_table import ROW_ID, five_fields, seven_fields
from tripworks.recipes.relational import compute_lagged_monthly_revenue
from tripworks.schemas import FHV, GREEN, YELLOW
from tripworks.session import configured
from tripworks.sources.dataset import read_table, read_trips
from tripworks.sources.documents import explode_records
from tripworks.streaming.messages import decode, encode


def cast_values_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast archive columns in ANSI mode. A year that overflows `smallint` raises an error."""
    with configured(spark, {"spark.sql.ansi.enabled": "true"}):
        return read_table(spark, data_dir, "archive_tripdata").select(
            col("data_year").cast("smallint"),
            col("passenger_count").cast("bigint"),
            col("fare_amount").cast("decimal(38,9)"),
            col("trip_distance").cast("double"),
            col("payment_type").cast("string"),
        )


def cast_ids_to_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse yellow vendor and pickup location IDs as integers, returning null if invalid."""
    return read_trips(spark, data_dir, YELLOW).select(
        "vendorid",
        whole_number("vendorid").alias("vendor_number"),
        "pulocationid",
        whole_number("pulocationid").alias("pickup_number"),
    )


def fill_missing_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null payment types in green trips with 0."""
    payment_type = coalesce("payment_type", lit(0)).alias("payment_type")
    return read_trips(spark, data_dir, GREEN).select(GREEN.pickup, payment_type)


def label_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each green trip's payment type code to its description."""
    description = amounts.payment_description("payment_type").alias(
        "payment_type_description"
    )
    return read_trips(spark, data_dir, GREEN).select("payment_type", description)


def compute_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup location's green revenue growth over its previous month with trips."""
    growth = amounts.growth_ratio("revenue", "previous_revenue")
    return compute_lagged_monthly_revenue(spark, data_dir).withColumn("growth", growth)


def convert_distances_to_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived distances from miles to kilometres, rounded to two decimal places."""
    kilometres = F.round(col("trip_distance") * expr("1.609344"), 2).cast(
        "decimal(20,2)"
    )
    archive = read_table(spark, data_dir, "archive_tripdata")
    return archive.select("trip_distance", kilometres.alias("kilometres"))


def shorten_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten the file name of each green trip to a label such as `green 2019-01.csv`."""
    label = replace("filename", lit("_tripdata_"), lit(" ")).alias("file_label")
    return read_trips(spark, data_dir, GREEN).select(GREEN.pickup, label)


def label_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each green trip's route, e.g. `58 to 17`, or return null if either ID is null."""
    label = concat("pulocationid", lit(" to "), "dolocationid").alias("route")
    return read_trips(spark, data_dir, GREEN).select(GREEN.pickup, label)


def derive_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the `tripid` surrogate key for each raw green trip."""
    tripid = keys.surrogate_key(["vendorid", times.time_text.sql(GREEN.pickup)]).alias(
        "tripid"
    )
    return read_trips(spark, data_dir, GREEN).select(tripid, "vendorid", GREEN.pickup)


def compute_hex_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash seven fields of each yellow trip into a hex fingerprint."""
    fingerprint = keys.fingerprint_hex(seven_fields(YELLOW)).alias(ROW_ID)
    return read_trips(spark, data_dir, YELLOW).select(fingerprint, "filename")


def compute_binary_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash five fields of each green trip into a binary fingerprint."""
    fingerprint = keys.fingerprint_binary(five_fields(GREEN)).alias(ROW_ID)
    return read_trips(spark, data_dir, GREEN).select(fingerprint, "filename")


def parse_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw pickup string and parsed timestamp for each trip message."""
    decoded = decode(
        read_table(spark, data_dir, "green_row_messages"), {GREEN.pickup: "string"}
    )
    return decoded.select(
        "msg_id", GREEN.pickup, parse_time(GREEN.pickup).alias("pickup_datetime")
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event message's epoch milliseconds to a timestamp."""
    messages = read_table(spark, data_dir, "event_messages")
    decoded = decode(messages, {"event_timestamp": "string"})
    return decoded.select(
        "msg_id", times.from_epoch_millis("event_timestamp").alias("event_time")
    )


def extract_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each for-hire pickup timestamp."""
    pickup_date = times.date_of(FHV.pickup).alias("pickup_date")
    return read_trips(spark, data_dir, FHV).select(FHV.pickup, pickup_date)


def truncate_pickups_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each for-hire pickup timestamp to the first day of its month."""
    pickup_month = times.month_start(FHV.pickup).alias("pickup_month")
    return read_trips(spark, data_dir, FHV).select(FHV.pickup, pickup_month)


def extract_pickup_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, quarter and month from each for-hire pickup timestamp."""
    return read_trips(spark, data_dir, FHV).select(
        FHV.pickup,
        year(FHV.pickup).alias("year"),
        quarter(FHV.pickup).alias("quarter"),
        month(FHV.pickup).alias("month"),
    )


def label_pickup_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format quarter and month labels for each for-hire pickup."""
    return read_trips(spark, data_dir, FHV).select(
        FHV.pickup,
        times.quarter_label(year(FHV.pickup), quarter(FHV.pickup)).alias(
            "quarter_label"
        ),
        times.month_label(FHV.pickup).alias("month_label"),
    )


def trip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each for-hire trip's duration in whole seconds. Durations may be negative."""
    seconds = times.seconds_between(FHV.pickup, FHV.dropoff).alias("seconds")
    return read_trips(spark, data_dir, FHV).select(FHV.pickup, FHV.dropoff, seconds)


def compute_trip_duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each for-hire trip's duration in hours."""
    hours = times.hours_between(FHV.pickup, FHV.dropoff).alias("hours")
    return read_trips(spark, data_dir, FHV).select(FHV.pickup, FHV.dropoff, hours)


def convert_pickups_to_local_time(
    spark: SparkSession, data_dir: str, timezone: str = "Europe/Berlin"
) -> DataFrame:
    """Convert each for-hire pickup timestamp from UTC to the given time zone."""
    local_pickup = times.local_time(FHV.pickup, timezone).alias("local_pickup")
    return read_trips(spark, data_dir, FHV).select(FHV.pickup, local_pickup)


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalogue page's `products` array into one row per product."""
    pages = read_table(spark, data_dir, "product_documents")
    return explode_records(pages, "products", ["id", "title", "category", "tags"])


def serialize_trips_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each for-hire trip as a JSON object, including null fields."""
    return encode(read_trips(spark, data_dir, FHV))
