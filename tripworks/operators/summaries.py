"""Conditional counts, summary statistics and column profiles for a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from tripworks.functions.macro import literal, quoted
from tripworks.operators.combine import join_aggregate
from tripworks.operators.percentiles import build_histogram, histogram_percentiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 buckets give distinct-count sketches a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14


def count_by_condition(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str, count_col: str
) -> DataFrame:
    """Count the rows matching each condition in one scan. Conditions with no matches get 0."""
    counts = [
        struct(lit(name).alias(label_col), count_if(condition).alias(count_col))
        for name, condition in conditions.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the exact count, mean, sample stddev, min, max and quartiles of numeric columns.

    Nulls, NaN and infinities are excluded. The table is scanned once to build a histogram of all
    the columns, from which every statistic is derived.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    keys = ["column_name"]
    value = col("value")
    frequency = col("frequency")
    unpivoted_df = df.select([col(name).cast("double") for name in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    histogram = build_histogram(
        unpivoted_df.filter(F.abs(value) < float("inf")), keys, value
    )
    base_stats = histogram.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    sum_of_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
    stats = (
        join_aggregate(histogram, base_stats, keys)
        .groupBy(*base_stats.columns)
        .agg(sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("stddev"))
    )
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return (
        names_df.join(stats, keys, "left")
        .join(histogram_percentiles(histogram, keys, QUARTILES), keys, "left")
        .fillna({"value_count": 0})
        .select(
            *keys, "value_count", "mean", "stddev", "min_value", *QUARTILES, "max_value"
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in one scan."""
    # HLL sketches support few types and ignore empty strings, so hash each value first.
    profiles = ", ".join(
        f"""struct(
            {literal(name)} AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            hll_sketch_estimate(
                hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})
            ) AS distinct_values)"""
        for name, column in zip(df.columns, map(quoted, df.columns), strict=True)
    )
    return df.selectExpr(f"array({profiles}) AS profiles").select(inline("profiles"))
