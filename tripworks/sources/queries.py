"""Example queries that run each file reader and writer against a dataset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripworks.schemas import FHV, GREEN, METERED_SERVICES, SERVICES, YELLOW, Service
from tripworks.sources import csv_rows, documents, external, parquet_files, scratch
from tripworks.sources.catalog import create_temp_view, replace_view
from tripworks.sources.dataset import read_table, read_trips, get_table_path
from tripworks.sources.jdbc import get_default_database
from tripworks.sources.strict import build_validation_report
from tripworks.sources.trip_files import (
    build_data_lines_sql,
    find_files,
    read_data_lines,
    restore_files,
)

log = logging.getLogger(__name__)


def read_csv_typed(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the yellow trip files with the declared schema, flagging files a load would reject.

    If `strict`, fail on the first malformed line instead, with its filename in the error.
    """
    lines_df = _read_service_lines(spark, data_dir, YELLOW)
    if strict:
        return csv_rows.parse_or_fail(lines_df, YELLOW.columns)
    parsed_df = scratch.materialize(csv_rows.parse_typed(lines_df, YELLOW.columns))
    malformed_counts = dict(
        csv_rows.get_malformed_lines(parsed_df).groupBy("filename").count().collect()
    )
    for filename, malformed_count in sorted(malformed_counts.items()):
        log.warning("%s has %d bad lines", filename, malformed_count)
    return parsed_df.withColumn("file_refused", col("filename").isin(*malformed_counts))


def read_csv_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every monthly file and report where and why each invalid file failed."""
    folder = restore_files(spark, data_dir, *SERVICES.values())
    return build_validation_report(spark, find_files(spark, folder))


def read_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gzipped green trip files and return the valid lines as typed rows."""
    return csv_rows.get_valid_rows(
        csv_rows.parse_typed(_read_service_lines(spark, data_dir, GREEN), GREEN.columns)
    )


def read_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the for-hire files with all columns as strings, setting `fault` on malformed lines."""
    return csv_rows.parse_typed(
        _read_service_lines(spark, data_dir, FHV), dict.fromkeys(FHV.columns, "string")
    )


def read_csv_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the for-hire files leniently and return all recoverable rows.

    Skipped lines and their filenames are available in the `skipped_lines` temporary view.
    """
    parsed_df = scratch.materialize(
        csv_rows.parse_lenient(_read_service_lines(spark, data_dir, FHV), FHV.columns)
    )
    if skipped_count := create_temp_view(
        csv_rows.get_malformed_lines(parsed_df), "skipped_lines"
    ).count():
        log.warning(
            "skipped %d lines with too many fields; see the view skipped_lines",
            skipped_count,
        )
    return csv_rows.get_valid_rows(parsed_df)


def external_csv_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Query the green trip files through a persistent view, ignoring extra trailing fields.

    A malformed line has `fault` set. If `strict`, it instead fails every query, with its filename
    in the error.
    """
    lines_sql = build_data_lines_sql(
        spark, find_files(spark, restore_files(spark, data_dir, GREEN))
    )
    query = csv_rows.build_parse_sql(
        lines_sql, GREEN.columns, extra_fields=True, strict=strict
    )
    return replace_view(
        spark, scratch.generate_temp_table_name(spark, "green_files"), query
    )


def catalog_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each green and yellow file as a table, and summarize them from another session."""
    database = scratch.create_temp_database(spark)
    files = find_files(spark, restore_files(spark, data_dir, *METERED_SERVICES))
    table_names = external.register_months(spark, files, database)
    path = scratch.generate_temp_path(spark, "summary")
    external.summarize_months(spark.newSession(), database, table_names).write.parquet(
        path
    )
    return spark.read.parquet(path)


def read_lines_with_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line of the yellow trip files with its source filename, without `.gz`."""
    files = find_files(spark, restore_files(spark, data_dir, YELLOW))
    lines_df = read_data_lines(spark, files, unpacked_names=True)
    return lines_df.select("filename", col("line").cast("binary").alias("line_bytes"))


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yellow trips using the schema embedded in the Parquet files."""
    return spark.read.parquet(get_table_path(data_dir, YELLOW.table))


def write_parquet(spark: SparkSession, data_dir: str, num_files: int = 4) -> DataFrame:
    """Write the for-hire trips to `num_files` Parquet files and read them back."""
    folder = scratch.generate_temp_path(spark, "parquet")
    parquet_files.write_even_files(read_trips(spark, data_dir, FHV), folder, num_files)
    return spark.read.parquet(folder)


def count_products_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each JSON catalog page; the count is null if parsing fails."""
    return documents.count_records(
        read_table(spark, data_dir, "product_documents"), "products"
    )


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the for-hire trips as JSON records and read them back."""
    trips_df = read_trips(spark, data_dir, FHV)
    return documents.write_records(trips_df, scratch.generate_temp_path(spark, "json"))


def write_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a JDBC table with the archived trips and read it back."""
    database = get_default_database(spark)
    trips_df = read_table(spark, data_dir, "archive_tripdata")
    database.replace(trips_df, "archive_trips")
    return database.read(spark, "archive_trips", split_by="pickup_datetime")


def _read_service_lines(
    spark: SparkSession, data_dir: str, service: Service
) -> DataFrame:
    return read_data_lines(
        spark, find_files(spark, restore_files(spark, data_dir, service))
    )
