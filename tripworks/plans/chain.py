"""End-to-end batch pipeline: load monthly files into trip tables, then build validated marts."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tripworks.functions.times import month_start
from tripworks.ingest import loading
from tripworks.ingest.trip_table import TripTable
from tripworks.models.marts import QUARTER_ORDER, SERVICE_MONTH_KEYS
from tripworks.operators.combine import join_aggregate, union_all
from tripworks.plans.build import build_star_schema
from tripworks.schemas import AMOUNT_SUM_TYPE
from tripworks.sources.catalog import quote_table_name

log = logging.getLogger(__name__)

_GROUP_KEYS = ("service_type", "pickup_month")


class PipelineReport(NamedTuple):
    """The file outcomes, check results and `reconcile_monthly_totals` output of a run."""

    files: list[loading.FileOutcome]
    checks: list[Row]
    months: DataFrame


def run_pipeline(
    source_dir: str,
    tables: Sequence[TripTable],
    zone_lookup: DataFrame,
    database: str,
    first_month: str,
    last_month: str,
) -> PipelineReport:
    """Merge a range of `yyyy-MM` files into the green and yellow tables, and rebuild the marts.

    The facts are built from the full tables, so trips are deduplicated across old and new files.
    Corrupt files and failed checks are reported without aborting or rolling back the run. The
    pipeline is idempotent, so an interrupted run can be completed by rerunning it.
    """
    spark = zone_lookup.sparkSession
    file_outcomes = loading.backfill(spark, source_dir, tables, first_month, last_month)
    raw_tables = {table.service: quote_table_name(table.name) for table in tables}
    check_results = []
    build_star_schema(
        raw_tables, zone_lookup, database, enforce=False, on_check=check_results.append
    )
    check_results.sort()
    for result in check_results:
        level = logging.WARNING if result.failures else logging.INFO
        log_format = "%(status)s: %(check_name)s on %(model)s.%(column_name)s, %(failures)d failures"
        log.log(level, log_format, result.asDict())
    return PipelineReport(
        file_outcomes, check_results, reconcile_monthly_totals(spark, tables, database)
    )


def reconcile_monthly_totals(
    spark: SparkSession, tables: Sequence[TripTable], database: str
) -> DataFrame:
    """Join loaded row counts per service and pickup month to the metrics in the stored marts.

    Null pickups form their own group. A month without facts has 0 trips and no other metrics.
    """
    loaded_counts = union_all(
        spark.table(table.name)
        .groupBy(month_start(table.partition).alias("pickup_month"))
        .agg(
            lit(table.service.label).alias("service_type"),
            count("*").alias("loaded_rows"),
        )
        for table in tables
    )
    revenue = (
        spark.table(f"{database}.monthly_zone_revenue")
        .groupBy("service_type", month_start("revenue_month").alias("pickup_month"))
        .agg(
            F.sum("total_monthly_trips").alias("trips"),
            F.sum("revenue_monthly_total_amount")
            .cast(AMOUNT_SUM_TYPE)
            .alias("revenue"),
        )
    )
    date_parts = {
        part: expr(f"{part}(pickup_month)") for part in ("year", "quarter", "month")
    }
    monthly_df = join_aggregate(
        loaded_counts.withColumns(date_parts), revenue, _GROUP_KEYS, "left"
    )
    fare_percentiles = spark.table(f"{database}.monthly_fare_percentiles")
    quarterly_revenue = spark.table(f"{database}.quarterly_revenue")
    monthly_df = join_aggregate(
        monthly_df, fare_percentiles, SERVICE_MONTH_KEYS, "left"
    )
    return join_aggregate(
        monthly_df, quarterly_revenue, QUARTER_ORDER, "left"
    ).selectExpr(
        *_GROUP_KEYS,
        "loaded_rows",
        "coalesce(trips, 0) AS trips",
        "revenue",
        "p95 AS fare_p95",
        "yoy_growth AS quarter_growth",
    )
