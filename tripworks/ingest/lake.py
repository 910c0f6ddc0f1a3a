"""Load monthly CSV files into a typed Parquet data lake.

The lake is a catalog database. Each service has its own table, and therefore its own directory,
partitioned by `file_month`. Lines that fail to parse are quarantined in `rejected_lines`.
"""

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tripworks.operators.combine import union_all
from tripworks.schemas import Service
from tripworks.session import run_concurrently
from tripworks.sources import catalog
from tripworks.sources.csv_rows import get_malformed_lines, parse_typed, get_valid_rows
from tripworks.sources.scratch import cached
from tripworks.sources.trip_files import find_files, extract_month, read_data_lines

REJECTS_TABLE = "rejected_lines"


def land_files(
    spark: SparkSession,
    source_dir: str,
    database: str,
    services: Collection[Service],
    months: Collection[str] | None = None,
) -> None:
    """Load files for the given `yyyy-MM` months (default: all). Each overwrites only its month."""
    files = [
        f
        for f in find_files(spark, source_dir, services)
        if months is None or f.month in months
    ]

    def load_service(service: Service) -> DataFrame:
        service_files = [file for file in files if file.service is service]
        parsed_df = parse_typed(read_data_lines(spark, service_files), service.columns)
        staged_df = stack.enter_context(cached(parsed_df))
        _overwrite_partitions(
            get_valid_rows(staged_df),
            f"{database}.{service.table}",
            [],
            [(f.month,) for f in service_files],
        )
        return get_malformed_lines(staged_df).withColumn("service", lit(service.name))

    with ExitStack() as stack:
        rejected_df = union_all(run_concurrently(spark, load_service, services))
        loaded_partitions = [(file.service.name, file.month) for file in files]
        _overwrite_partitions(
            rejected_df, f"{database}.{REJECTS_TABLE}", ["service"], loaded_partitions
        )


def lake_summary(
    spark: SparkSession, database: str, services: Collection[Service]
) -> DataFrame:
    """Return loaded and rejected counts and the pickup time range per service and month."""
    loaded_dfs = [
        spark.table(f"{database}.{service.table}").select(
            lit(service.name).alias("service"),
            "file_month",
            col(service.pickup).alias("pickup"),
        )
        for service in services
    ]
    rejected_df = spark.table(f"{database}.{REJECTS_TABLE}").select(
        "service", "file_month", "fault"
    )
    return (
        union_all(
            [
                *loaded_dfs,
                rejected_df.filter(col("service").isin([s.name for s in services])),
            ]
        )
        .groupBy("service", "file_month")
        .agg(
            count_if(col("fault").isNull()).alias("landed_rows"),
            count("fault").alias("rejected_lines"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
    )


def _overwrite_partitions(
    df: DataFrame,
    table: str,
    parent_cols: list[str],
    partitions: list[catalog.Partition],
) -> None:
    """Overwrite the given partitions of a table partitioned by `parent_cols`, then `file_month`."""
    df = df.withColumn("file_month", extract_month("filename"))
    catalog.ensure_table(
        df.sparkSession, table, df.schema, [*parent_cols, "file_month"]
    )
    catalog.replace_partitions(df, table, [*parent_cols, "file_month"], partitions)
