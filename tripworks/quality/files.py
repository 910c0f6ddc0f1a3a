"""Audits of source CSV files, given as one (`filename`, `line_no`, `line_bytes`) row per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    size,
    try_element_at,
    when,
)

from tripworks.functions.columns import evaluate_once, first_match
from tripworks.functions.csv_text import field_count, split_fields
from tripworks.functions.parsing import narrowest_type
from tripworks.operators.combine import join_aggregate
from tripworks.sources.scratch import materialize
from tripworks.sources.trip_files import get_expected_field_count, extract_service


def rows_per_file(file_lines: DataFrame) -> DataFrame:
    """Count each file's parsable rows, lines with too many fields, and uncompressed bytes.

    Each service also gets a total row, which has a null `filename`.
    """
    has_extra_fields = field_count("line") > get_expected_field_count("filename")
    file_counts = (
        _with_line_text(file_lines)
        .groupBy("filename")
        .agg(
            count_if("is_data").alias("data_lines"),
            count_if(col("is_data") & has_extra_fields).alias("overlong"),
            F.sum(length("line_bytes") + 1).alias("bytes"),
        )
    )
    return (
        file_counts.withColumn("service", extract_service("filename"))
        .groupingSets([["service", "filename"], ["service"]], "service", "filename")
        .agg(
            F.sum(col("data_lines") - col("overlong")).alias("parsed_rows"),
            F.sum("overlong").alias("skipped_lines"),
            F.sum("bytes").alias("file_bytes"),
        )
    )


def compare_totals(counts: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Add `expected_rows` and `as_expected` to the total rows of `rows_per_file`."""
    lookup = create_map(*[lit(item) for pair in expected.items() for item in pair])
    expected_rows = when(
        col("filename").isNull(), try_element_at(lookup, col("service"))
    )
    return counts.withColumns(
        {
            "expected_rows": expected_rows.cast("bigint"),
            "as_expected": col("parsed_rows") == expected_rows,
        }
    )


def find_invalid_utf8(file_lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid UTF-8, flagging the first in each file."""
    invalid_df = materialize(
        file_lines.filter(~is_valid_utf8(col("line_bytes").cast("string")))
    )
    first_invalid_df = invalid_df.groupBy("filename").agg(
        F.min("line_no").alias("first_line")
    )
    is_first = col("line_no") == col("first_line")
    return join_aggregate(invalid_df, first_invalid_df, ["filename"]).select(
        "filename", "line_no", "line_bytes", is_first.alias("is_first")
    )


def find_short_rows(file_lines: DataFrame) -> DataFrame:
    """Return the data lines that have fewer fields than expected for their service."""
    return (
        _with_line_text(file_lines)
        .filter("is_data")
        .select(
            "filename",
            "line_no",
            field_count("line").alias("field_count"),
            get_expected_field_count("filename").alias("expected_fields"),
        )
        .filter(col("field_count") < col("expected_fields"))
    )


def infer_column_types(file_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Every valid UTF-8 line with the header's field count is examined. Lines are aggregated by field
    count before being joined to their header, so only the counts are shuffled.
    """
    lines = (
        _with_line_text(file_lines)
        .filter(is_valid_utf8("line"))
        .withColumn("fields", evaluate_once(split_fields("line")))
        .withColumn("width", size("fields"))
    )
    field_keys = ["filename", "width", "pos"]
    field_value = col("col")

    def explode_fields(df: DataFrame) -> DataFrame:
        return df.select("filename", "width", posexplode("fields"))

    value_type = when(field_value == "", "empty").otherwise(narrowest_type("col"))
    type_counts = (
        explode_fields(lines.filter("is_data"))
        .groupBy(*field_keys, value_type.alias("kind"))
        .count()
        .groupBy(*field_keys)
        .pivot("kind", ["empty", "bigint", "double", "timestamp", "string"])
        .sum("count")
    )
    numeric_count = col("bigint") + col("double")
    value_count = numeric_count + col("timestamp") + col("string")
    type_conditions = {
        "string": value_count == 0,
        "bigint": col("bigint") == value_count,
        "double": numeric_count == value_count,
        "timestamp": col("timestamp") == value_count,
    }
    return (
        explode_fields(lines.filter(col("line_no") == 1))
        .join(type_counts, field_keys, "left")
        .fillna(0)
        .select(
            "filename",
            (col("pos") + 1).alias("ordinal"),
            field_value.alias("column_name"),
            first_match(type_conditions, default="string").alias("inferred_type"),
            value_count.alias("value_count"),
            col("empty").alias("null_count"),
        )
    )


def _with_line_text(file_lines: DataFrame) -> DataFrame:
    """Add `line` (the unchanged bytes as a string) and `is_data` (non-empty and not the header)."""
    is_data = (col("line_no") > 1) & (length("line_bytes") > 0)
    return file_lines.withColumns(
        {"line": col("line_bytes").cast("string"), "is_data": is_data}
    )
