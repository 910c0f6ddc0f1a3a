"""Strict readers that reject a monthly file on any malformed line and report its location."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from tripworks.operators.combine import union_all
from tripworks.schemas import SERVICES, Columns, Service
from tripworks.session import create_local_dataframe, run_concurrently
from tripworks.sources import csv_rows, scratch
from tripworks.sources.trip_files import (
    TripFile,
    get_bom_and_newline_sizes,
    read_data_lines,
    read_file_lines,
)

STATUS_READ = "read"
FAILED = "failed"

_ERROR_LABELS = {
    csv_rows.NOT_UTF8: "encoding",
    csv_rows.TOO_FEW_FIELDS: "short",
    csv_rows.TOO_MANY_FIELDS: "long",
    csv_rows.INVALID_VALUE: "value",
}
_FILE_COLUMNS: Columns = {
    "filename": "string",
    "mark_bytes": "bigint",
    "end_bytes": "bigint",
}


class StrictReadResult(NamedTuple):
    """The typed `rows` of the valid files, and a validation `report` with one row per file.

    The report contains `filename`, `status` and the output `row_count`. For a failed file, it also
    describes the first malformed line: the `fault` code, the 1-based `line_number`, the
    `byte_offset` in the uncompressed file and, for a missing or invalid field, the `column_name`.
    """

    rows: DataFrame
    report: DataFrame


def read_or_fail(spark: SparkSession, file: TripFile) -> DataFrame:
    """Read a file as typed rows. If it is malformed, any query fails and reports the filename."""
    return csv_rows.parse_or_fail(read_data_lines(spark, [file]), file.service.columns)


def read_valid_files(
    spark: SparkSession, files: Sequence[TripFile], service: Service
) -> StrictReadResult:
    """Read the `files` that belong to `service`, skipping and reporting any invalid files."""
    files = [file for file in files if file.service is service]
    lines_df = read_file_lines(spark, files).selectExpr(
        "filename",
        "line_no",
        "length(line_bytes) AS line_length",
        "line_no > 1 AND length(line_bytes) > 0 AS is_data",
        "string(line_bytes) AS line",
    )
    parsed_df = scratch.materialize(csv_rows.parse_typed(lines_df, service.columns))
    errors_df = scratch.materialize(
        _get_first_errors(parsed_df.filter("is_data"), service.columns)
    )
    valid_df = parsed_df.filter("is_data").join(errors_df, "filename", "left_anti")
    files_df = create_local_dataframe(
        spark,
        [(f.name, *get_bom_and_newline_sizes(spark, f)) for f in files],
        _FILE_COLUMNS,
    )
    report_df = _build_report(files_df, parsed_df, errors_df, valid_df)
    return StrictReadResult(valid_df.select("filename", *service.columns), report_df)


def build_validation_report(
    spark: SparkSession, files: Sequence[TripFile]
) -> DataFrame:
    """Run `read_valid_files` for every service and union the reports."""
    results = run_concurrently(
        spark,
        lambda service: read_valid_files(spark, files, service),
        SERVICES.values(),
    )
    return union_all(result.report for result in results)


def _get_first_errors(parsed_df: DataFrame, columns: Columns) -> DataFrame:
    first_error = min_by(struct("line_no", "fault", "line_bytes"), "line_no")
    return (
        parsed_df.filter("fault IS NOT NULL")
        .groupBy("filename")
        .agg(first_error.alias("first"))
        .select(
            "filename",
            "first.fault",
            col("first.line_no").alias("line_number"),
            csv_rows.faulty_column("string(first.line_bytes)", columns).alias(
                "column_name"
            ),
        )
        .replace(_ERROR_LABELS, subset="fault")
    )


def _build_report(
    files_df: DataFrame, lines_df: DataFrame, errors_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    row_counts_df = valid_df.groupBy("filename").count()
    bytes_before_error_df = (
        lines_df.join(errors_df.select("filename", "line_number"), "filename")
        .filter("line_no < line_number")
        .groupBy("filename")
        .agg(F.sum("line_length").alias("text_bytes"))
    )
    return (
        files_df.join(row_counts_df, "filename", "left")
        .join(errors_df, "filename", "left")
        .join(bytes_before_error_df, "filename", "left")
        .selectExpr(
            "filename",
            f"IF(fault IS NULL, '{STATUS_READ}', '{FAILED}') AS status",
            "coalesce(count, 0) AS row_count",
            "fault",
            "line_number",
            "mark_bytes + text_bytes + end_bytes * (line_number - 1) AS byte_offset",
            "column_name",
        )
    )
