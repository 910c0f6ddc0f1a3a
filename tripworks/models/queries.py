"""Model entry points: staging models are built as temp views, the rest as scratch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripworks.models import marts, staging, zones
from tripworks.models.facts import read_facts, read_fhv_trips, read_pickups
from tripworks.operators.combine import union_all
from tripworks.schemas import FHV, GREEN, METERED_SERVICES, YELLOW
from tripworks.sources import scratch
from tripworks.sources.catalog import create_temp_view, replace_table
from tripworks.sources.dataset import read_trips


def stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned green trips as the temp view `stage_green`."""
    return create_temp_view(staging.read_staged(spark, data_dir, GREEN), "stage_green")


def stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned yellow trips as the temp view `stage_yellow`."""
    return create_temp_view(
        staging.read_staged(spark, data_dir, YELLOW), "stage_yellow"
    )


def stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed for-hire trips as the temp view `stage_fhv`."""
    return create_temp_view(
        staging.stage_fhv(read_trips(spark, data_dir, FHV)), "stage_fhv"
    )


def stage_test_run(
    spark: SparkSession, data_dir: str, sample_size: int = 100
) -> DataFrame:
    """Return a deterministic sample of both metered staging models for a quick test run."""
    return union_all(
        staging.sample_staged_trips(
            read_trips(spark, data_dir, service), service, sample_size
        ).select(lit(service.label).alias("service_type"), "*")
        for service in METERED_SERVICES
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the zone dimension from the zone lookup CSV."""
    zone_lookup = zones.read_zone_list(spark, zones.restore_zone_file(spark, data_dir))
    return _save_scratch_table(zones.dim_zones(zone_lookup), "dim_zones")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the green and yellow trips with known pickup and dropoff zones."""
    return _save_scratch_table(read_facts(spark, data_dir), "fact_trips")


def fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the for-hire trips with known pickup and dropoff zones."""
    return _save_scratch_table(read_fhv_trips(spark, data_dir), "fhv_trips")


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save revenue and trip metrics per pickup zone, month and service."""
    return _save_scratch_table(
        marts.monthly_zone_revenue(read_facts(spark, data_dir)), "monthly_zone_revenue"
    )


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save quarterly revenue and YoY growth; return rows sorted by service, year and quarter."""
    mart = marts.quarterly_revenue(
        read_facts(spark, data_dir, marts.QUARTERLY_INPUT_COLUMNS)
    )
    return _save_scratch_table(mart, "quarterly_revenue").orderBy(*marts.QUARTER_ORDER)


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the 97th, 95th and 90th fare percentiles per service and month."""
    mart = marts.monthly_fare_percentiles(
        read_pickups(spark, data_dir, marts.FARE_INPUT_COLUMNS)
    )
    return _save_scratch_table(mart, "monthly_fare_percentiles")


def travel_time_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the 90th percentile of for-hire travel time per month and route."""
    fhv_facts = read_fhv_trips(spark, data_dir)
    mart = marts.travel_time_p90(fhv_facts, zones.read_zones(spark, data_dir))
    return _save_scratch_table(mart, "travel_time_p90")


def _save_scratch_table(df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, scratch.generate_temp_table_name(df.sparkSession, name))
