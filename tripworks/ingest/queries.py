"""Run ingestion jobs on a dataset, writing to scratch tables and reading back the results."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tripworks.functions.amounts import cents
from tripworks.functions.parsing import whole_number
from tripworks.functions.times import date_of, time_text
from tripworks.ingest import archive, compaction, inferred, lake, layout, withdrawal
from tripworks.ingest.trip_table import TripTable, WarehouseTripTable
from tripworks.models.zones import read_zone_list, restore_zone_file
from tripworks.operators.combine import join_aggregate, union_all
from tripworks.schemas import (
    AMOUNT_SUM_TYPE,
    GREEN,
    METERED_SERVICES,
    SERVICES,
    TIMESTAMP_TYPE,
    YELLOW,
    Service,
)
from tripworks.session import create_local_dataframe
from tripworks.sources import catalog, parquet_files, scratch
from tripworks.sources.dataset import read_table, read_trips
from tripworks.sources.jdbc import get_default_database
from tripworks.sources.trip_files import find_files, extract_month, restore_files

log = logging.getLogger(__name__)

BACKFILL_MONTHS = ("2021-01", "2021-07")


def merge_new_rows(
    spark: SparkSession, data_dir: str, overlap: str = "2019-12"
) -> DataFrame:
    """Load yellow files through the `overlap` month, then merge those from that month onward."""
    trips_df = read_trips(spark, data_dir, YELLOW)
    month = extract_month("filename")
    is_initial = month <= overlap
    is_incremental = month >= overlap
    table = TripTable(scratch.generate_temp_table_name(spark, YELLOW.table), YELLOW)
    table.insert(table.stamp(trips_df.filter(is_initial)))
    with scratch.cached(table.stamp(trips_df.filter(is_incremental))) as batch_df:
        inserted_counts = table.merge(batch_df)

    schema = {"filename": "string", "rows_inserted": "bigint"}
    inserted_df = create_local_dataframe(spark, inserted_counts.items(), schema)
    after_df = (
        spark.table(table.name)
        .groupBy("filename")
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        trips_df.groupBy("filename")
        .agg(
            count_if(is_initial).alias("rows_before"),
            count_if(is_incremental).alias("rows_offered"),
        )
        .join(inserted_df, "filename", "left")
        .join(after_df, "filename", "left")
        .fillna(0)
    )


def withdraw_month(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 10
) -> DataFrame:
    """Merge all green files, roll back one month's load, and reconcile row counts per file."""
    table = TripTable(scratch.generate_temp_table_name(spark, GREEN.table), GREEN)
    with scratch.cached(table.stamp(read_trips(spark, data_dir, GREEN))) as batch_df:
        initial_counts = table.merge(batch_df, file_by_file=True)
        removed, restored = withdrawal.withdraw_month(table, batch_df, year, month)

    changes = [
        (f, count, removed.get(f, 0), restored.get(f, 0))
        for f, count in initial_counts.items()
    ]
    count_schema = dict.fromkeys(
        ["rows_before", "rows_removed", "rows_restored"], "bigint"
    )
    after_df = _totals(spark.table(table.name), "filename", "rows_after")
    changes_df = create_local_dataframe(
        spark, changes, {"filename": "string", **count_schema}
    )
    return changes_df.join(after_df, "filename", "left").fillna({"rows_after": 0})


def compact_trip_table(
    spark: SparkSession, data_dir: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Append green files to a table partitioned by pickup date, compact it, and report per day."""
    table = scratch.generate_temp_table_name(spark, GREEN.table)
    layout.append_deliveries(
        read_trips(spark, data_dir, GREEN), table, GREEN.pickup, "pickup_date"
    )
    report_df = compaction.compact_table(spark, table, rows_per_file)
    totals_df = _totals(spark.table(table), "pickup_date", "row_count")
    return join_aggregate(report_df, totals_df, ["pickup_date"], "left")


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load green files with schema inference and return the values as strings formatted by type.

    Integers have no decimal places and doubles have two. Pickup and dropoff remain timestamps.
    """
    files = find_files(spark, restore_files(spark, data_dir, GREEN))
    timestamp_cols = [GREEN.pickup, GREEN.dropoff]
    table = scratch.generate_temp_table_name(spark, GREEN.table)
    loaded_df = inferred.load_inferred(
        spark, files, timestamp_cols, table, names=list(GREEN.columns)
    )
    formatters = {"double": cents, TIMESTAMP_TYPE: time_text}
    dtypes = loaded_df.drop(*timestamp_cols).dtypes
    return loaded_df.withColumns(
        {c: formatters.get(sql_type, col)(c).cast("string") for c, sql_type in dtypes}
    )


def land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files into a data lake and summarize it per service and month."""
    services = SERVICES.values()
    database = scratch.create_temp_database(spark)
    lake.land_files(
        spark, restore_files(spark, data_dir, *services), database, services
    )
    return lake.lake_summary(spark, database, services)


def import_archive(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Build a table per metered service from the archive and return their union."""
    archive_df = read_table(spark, data_dir, "archive_tripdata")
    database = scratch.create_temp_database(spark)
    combined_df = union_all(
        archive.import_archive(
            archive_df, service, f"{database}.{service.table}", years
        )
        for service in METERED_SERVICES
    )
    timestamp_cols = [YELLOW.pickup, YELLOW.dropoff, GREEN.pickup, GREEN.dropoff]
    leading_cols = ["service", "data_year", "vendorid", *timestamp_cols]
    return combined_df.select(*leading_cols, *combined_df.drop(*leading_cols).columns)


def external_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips in an external table of monthly Parquet files and a materialized copy."""
    output_dir = scratch.generate_temp_path(spark, "months")
    database = scratch.create_temp_database(spark)
    trips_df = read_trips(spark, data_dir, YELLOW)
    parquet_files.write_split_by_column(trips_df, output_dir, "filename")
    external_df = catalog.register_parquet_folder(
        spark, f"{database}.external", output_dir, trips_df.schema
    )
    catalog.replace_table(external_df, f"{database}.materialized")
    return union_all(
        spark.table(f"{database}.{table_kind}").agg(
            lit(table_kind).alias("table_kind"),
            F.count("*").alias("row_count"),
            count_distinct("pulocationid").alias("pickup_locations"),
            count_if(col("fare_amount") == 0).alias("zero_fare_trips"),
        )
        for table_kind in ("external", "materialized")
    )


def partition_and_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow trips partitioned by dropoff date and sorted by vendor within each file."""
    trips_df = read_trips(spark, data_dir, YELLOW)
    table = scratch.generate_temp_table_name(spark, YELLOW.table)
    return layout.write_partitioned_by_day(
        trips_df, table, YELLOW.dropoff, "dropoff_date", ["vendorid"]
    )


def repartition_parquet(
    spark: SparkSession, data_dir: str, num_files: int = 4
) -> DataFrame:
    """Rewrite the yellow trips as evenly sized Parquet files and log their mean size."""
    trips_df = read_trips(spark, data_dir, YELLOW)
    output_dir = scratch.generate_temp_path(spark, "even")
    write_stats = parquet_files.write_even_files(trips_df, output_dir, num_files)
    log.info(
        "wrote %d files of %.0f bytes on average",
        write_stats.count,
        write_stats.mean_bytes,
    )
    return spark.read.schema(trips_df.schema).parquet(output_dir)


def _totals(trips_df: DataFrame, group_col: str, count_alias: str) -> DataFrame:
    total_amount = F.sum(cents("total_amount")).alias("total_amount")
    return trips_df.groupBy(group_col).agg(
        F.count("*").alias(count_alias), total_amount
    )
