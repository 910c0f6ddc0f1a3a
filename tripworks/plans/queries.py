"""Queries that run the warehouse build and refresh on a dataset, each in a temporary database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tripworks.ingest.queries import BACKFILL_MONTHS
from tripworks.models.zones import read_zone_list, read_zones, restore_zone_file
from tripworks.plans import build, chain, refresh
from tripworks.schemas import METERED_SERVICES, SERVICES
from tripworks.session import create_local_dataframe
from tripworks.sources import catalog, scratch
from tripworks.sources.dataset import read_trips, get_table_sql_ref
from tripworks.sources.trip_files import extract_month, restore_files


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all ten models, and return one result row per model."""
    raw_tables = {
        service: get_table_sql_ref(spark, data_dir, service.table)
        for service in SERVICES.values()
    }
    zone_lookup = read_zone_list(spark, restore_zone_file(spark, data_dir))
    results = build.build_star_schema(
        raw_tables, zone_lookup, scratch.create_temp_database(spark)
    )
    return create_local_dataframe(spark, results, build.RESULT_COLUMNS)


def refresh_revenue_incrementally(
    spark: SparkSession, data_dir: str, month: str = "2020-12"
) -> DataFrame:
    """Build the revenue mart without one month's files, then add them and flag refreshed rows."""
    raw_trips = {
        service: read_trips(spark, data_dir, service) for service in METERED_SERVICES
    }
    zones = read_zones(spark, data_dir)
    is_new = extract_month("filename") == month
    database = scratch.create_temp_database(spark)
    tables = refresh.RevenueTables(
        f"{database}.fact_trips", f"{database}.monthly_zone_revenue"
    )
    tables.build(
        {service: df.filter(~is_new) for service, df in raw_trips.items()}, zones
    )
    new_trips = {service: df.filter(is_new) for service, df in raw_trips.items()}
    is_refreshed = catalog.in_partitions(
        refresh.PARTITION_BY, tables.refresh(raw_trips, new_trips, zones)
    )
    mart = spark.table(tables.mart).withColumn(
        "refreshed", coalesce(is_refreshed, lit(False))
    )
    keys = ["revenue_zone", "revenue_month", "service_type"]
    return mart.select(*keys, *mart.drop(*keys, refresh.MONTH_COLUMN).columns)
