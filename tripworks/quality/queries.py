"""Data quality checks and audit queries for a dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tripworks.functions.amounts import cents
from tripworks.models import marts
from tripworks.models.facts import ROUTE_COLUMNS, fact_trips, read_facts
from tripworks.models.staging import staging_model_name, read_staged
from tripworks.models.zones import read_zones
from tripworks.operators.combine import union_all
from tripworks.operators.summaries import describe, profile_columns
from tripworks.quality import audits, files, linkage, suite
from tripworks.quality.checks import Relationship, Unique, run_checks
from tripworks.quality.quarantine import quarantine_invalid_trips
from tripworks.schemas import GREEN, METERED_SERVICES, SERVICES, YELLOW, Service
from tripworks.session import run_concurrently
from tripworks.sources import scratch
from tripworks.sources.dataset import read_table, read_trips
from tripworks.sources.trip_files import extract_month


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse data quality checks and report each as pass, warn or error."""
    zones = read_zones(spark, data_dir)
    check_columns = [
        "tripid",
        *ROUTE_COLUMNS,
        "payment_type",
        "pickup_datetime",
        "total_amount",
    ]
    staged = _materialize_staging(spark, data_dir, check_columns)
    facts = fact_trips(staged, zones, ["service_type", "pickup_zone", *check_columns])
    revenue = marts.monthly_zone_revenue(facts, [suite.REVENUE_NOT_NULL_CHECK.column])
    models = {staging_model_name(service): df for service, df in staged.items()}
    models["monthly_zone_revenue"] = revenue
    return union_all(
        run_checks(name, models[name], checks)
        for name, checks in suite.get_model_checks(zones).items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs within each staging model and the fact table."""
    staged = _materialize_staging(spark, data_dir, ["tripid", *ROUTE_COLUMNS])
    models = {staging_model_name(service): df for service, df in staged.items()}
    models["fact_trips"] = fact_trips(staged, read_zones(spark, data_dir), ["tripid"])
    return union_all(
        Unique("tripid").violations(df).select(lit(name).alias("model"), "*")
        for name, df in models.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the monthly revenue mart with a null total amount."""
    mart = marts.monthly_zone_revenue(read_facts(spark, data_dir))
    return suite.REVENUE_NOT_NULL_CHECK.violations(mart).select(
        "revenue_zone", "revenue_month", "service_type", "total_monthly_trips"
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs in staged trips that are missing from the zone lookup."""
    trips = union_all(
        read_staged(spark, data_dir, service, ["tripid", *ROUTE_COLUMNS]).withColumn(
            "model", lit(staging_model_name(service))
        )
        for service in METERED_SERVICES
    )
    location_ids = trips.unpivot(
        ["model", "tripid"], list(ROUTE_COLUMNS), "column_name", "locationid"
    )
    return Relationship(
        "locationid", read_zones(spark, data_dir), "locationid"
    ).violations(location_ids)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips for each payment type outside the accepted values."""
    return union_all(
        suite.PAYMENT_TYPE_CHECK.violations(
            read_staged(spark, data_dir, service, ["payment_type"])
        ).select(lit(staging_model_name(service)).alias("model"), "*")
        for service in METERED_SERVICES
    )


def rows_per_file(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Count rows and bytes per CSV file and service, comparing with `expected` totals if given."""
    counts = files.rows_per_file(read_table(spark, data_dir, "trip_file_lines"))
    return files.compare_totals(counts, expected) if expected else counts


def find_invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV lines that are not valid UTF-8."""
    return files.find_invalid_utf8(read_table(spark, data_dir, "trip_file_lines"))


def find_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV rows with fewer fields than expected."""
    return files.find_short_rows(read_table(spark, data_dir, "trip_file_lines"))


def inferred_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to reveal schema drift between months."""
    return files.infer_column_types(read_table(spark, data_dir, "trip_file_lines"))


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column of the raw green trips."""
    return describe(read_trips(spark, data_dir, GREEN))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each raw trip column."""
    return union_all(
        profile_columns(read_trips(spark, data_dir, service)).select(
            lit(service.table).alias("table_name"), "*"
        )
        for service in SERVICES.values()
    )


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and retained between the raw and fact tables for each service."""
    zones = read_zones(spark, data_dir)
    return union_all(
        audits.build_row_loss_funnel(
            read_trips(spark, data_dir, service), service, zones
        )
        for service in SERVICES.values()
    )


def trips_lost_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green and yellow trips incorrectly dropped by staging deduplication, per month."""
    return union_all(
        audits.count_trips_lost_to_staging(
            read_trips(spark, data_dir, service), service
        )
        for service in METERED_SERVICES
    )


def delivery_calendar(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Flag monthly files that are missing from a raw table or have anomalous row counts."""
    filename_dfs = (
        read_trips(spark, data_dir, s).select("filename") for s in SERVICES.values()
    )
    return audits.audit_monthly_deliveries(union_all(filename_dfs), factor)


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion fingerprints shared by distinct green or yellow records."""
    return union_all(
        audits.find_fingerprint_collisions(
            read_trips(spark, data_dir, service), service
        )
        for service in METERED_SERVICES
    )


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each file whose pickup falls outside the file's month."""
    pickups = union_all(
        read_trips(spark, data_dir, service).selectExpr(
            "filename", f"{service.pickup} AS pickup"
        )
        for service in SERVICES.values()
    )
    return audits.count_out_of_month_trips(pickups)


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid trips to separate tables and return totals per file and outcome."""
    zones = read_zones(spark, data_dir)
    database = scratch.create_temp_database(spark)

    def run_quarantine(service: Service) -> DataFrame:
        tables = quarantine_invalid_trips(
            read_trips(spark, data_dir, service), service, zones, database
        )
        return union_all(tables).withColumn("service", lit(service.name))

    return (
        union_all(run_concurrently(spark, run_quarantine, METERED_SERVICES))
        .groupBy(
            "service", "filename", coalesce("reason", lit("accepted")).alias("outcome")
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(cents("total_amount")).alias("total_amount"),
        )
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match green and yellow refunds to their original charges."""
    return union_all(
        audits.match_refunds(read_trips(spark, data_dir, service), service)
        for service in METERED_SERVICES
    )


def unbalanced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metered trips whose total differs from the sum of charges, per file and vendor."""
    return union_all(
        audits.count_total_mismatches(read_trips(spark, data_dir, service), service)
        for service in METERED_SERVICES
    )


def reconcile_stream_with_file(
    spark: SparkSession, data_dir: str, month: str = "2019-10"
) -> DataFrame:
    """Find green trips from a monthly file that are missing, duplicated or altered in the topic."""
    trips = read_trips(spark, data_dir, GREEN).filter(
        extract_month("filename") == month
    )
    messages = read_table(spark, data_dir, "green_row_messages")
    return audits.reconcile_with_topic(trips, messages, GREEN)


def linked_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group yellow records of the same trip, linked transitively by timestamp corrections."""
    return linkage.find_linked_trip_records(read_trips(spark, data_dir, YELLOW), YELLOW)


def _materialize_staging(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> dict[Service, DataFrame]:
    """Materialize each metered service's staging model once for reuse across checks."""
    staged = [
        read_staged(spark, data_dir, service, columns) for service in METERED_SERVICES
    ]
    return dict(
        zip(
            METERED_SERVICES,
            run_concurrently(spark, scratch.materialize, staged),
            strict=True,
        )
    )
