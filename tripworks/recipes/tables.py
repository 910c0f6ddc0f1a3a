"""Recipes for creating and loading tables and registering views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripworks.functions.parsing import whole_number
from tripworks.ingest.archive import conform_trips
from tripworks.ingest.layout import write_partitioned_by_day
from tripworks.models.staging import stage_fhv
from tripworks.models.zones import read_zone_list, restore_zone_file
from tripworks.schemas import COLUMN_DESCRIPTIONS, FHV, GREEN, YELLOW
from tripworks.sources import catalog
from tripworks.sources.dataset import read_table, read_trips
from tripworks.sources.scratch import generate_temp_table_name


def create_table_if_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a green trips table with column comments. A second create keeps its rows."""
    trips = read_trips(spark, data_dir, GREEN)
    table = generate_temp_table_name(spark, GREEN.table)
    catalog.ensure_table(spark, table, trips.schema, descriptions=COLUMN_DESCRIPTIONS)
    catalog.append_table(trips, table)
    catalog.ensure_table(spark, table, trips.schema, descriptions=COLUMN_DESCRIPTIONS)
    return spark.table(table)


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write FHV trips to a table partitioned by pickup date."""
    trips = read_trips(spark, data_dir, FHV)
    return write_partitioned_by_day(
        trips, generate_temp_table_name(spark, FHV.table), FHV.pickup, "pickup_date"
    )


def create_table_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the yellow trips in the archive."""
    yellow_trips = read_table(spark, data_dir, "archive_tripdata").filter(
        col("service") == YELLOW.name
    )
    return catalog.replace_table(
        yellow_trips, generate_temp_table_name(spark, "yellow_archive")
    )


def query_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register staged FHV trips as a temp view and count its trips per dispatching base."""
    catalog.create_temp_view(stage_fhv(read_trips(spark, data_dir, FHV)), "stage_fhv")
    return (
        spark.table("stage_fhv")
        .groupBy("dispatching_base_num")
        .agg(count("*").alias("trips"))
    )


def append_later_years(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2019
) -> DataFrame:
    """Load the archive up to and including `cutoff_year`, then append all later years."""
    archive = read_table(spark, data_dir, "archive_tripdata")
    table = generate_temp_table_name(spark, "archive")
    catalog.replace_table(archive.filter(col("data_year") <= cutoff_year), table)
    catalog.append_table(archive.filter(col("data_year") > cutoff_year), table)
    return spark.table(table)


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a populated table before reloading it to avoid duplicating rows."""
    archive = read_table(spark, data_dir, "archive_tripdata")
    table = generate_temp_table_name(spark, "archive")
    catalog.replace_table(archive, table)
    catalog.truncate_table(spark, table)
    catalog.append_table(archive, table)
    return spark.table(table)


def conform_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived green trips with columns renamed to match the green trip schema."""
    return conform_trips(read_table(spark, data_dir, "archive_tripdata"), GREEN)


def count_pickups_by_seeded_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the zone lookup table from CSV and count yellow pickups per zone."""
    zone_lookup = read_zone_list(spark, restore_zone_file(spark, data_dir))
    zones = catalog.replace_table(
        zone_lookup, generate_temp_table_name(spark, "zone_lookup")
    )
    pickup_counts = (
        read_trips(spark, data_dir, YELLOW)
        .groupBy(whole_number("pulocationid").alias("locationid"))
        .agg(count("*").alias("pickups"))
    )
    return zones.join(pickup_counts, "locationid", "left").fillna({"pickups": 0})


def query_temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register yellow trips as a temp view and count them per pickup date with Spark SQL."""
    catalog.create_temp_view(read_trips(spark, data_dir, YELLOW), "yellow_trips")
    return spark.sql(
        "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips"
        " FROM yellow_trips GROUP BY ALL"
    )
