"""Skew-resistant percentiles that never process a large group in a single task.

Spark's `percentile` collects all distinct values of a group in one in-memory map. This module
first aggregates rows into a histogram, which partitions a skewed group by value, then computes
exact, linearly interpolated percentiles from the cumulative counts.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    log,
    percentile_approx,
    signum,
    zeroifnull,
)

from tripworks.functions.columns import ColumnOrName, as_column
from tripworks.operators.combine import join_aggregate, union_all
from tripworks.sources.scratch import materialize

Fractions = Mapping[str, float]
"""Mapping of output column name to percentile, expressed as a fraction from 0 to 1."""

MAX_SORTED_VALUES = 200_000

# Log-scale buckets per factor of e. The coarsest resolution splits all doubles into 93,000 buckets
# and each subsequent one splits a bucket into 4,096. At the finest, a bucket can hold only a few
# thousand distinct doubles.
_BUCKET_RESOLUTIONS = (2**5, 2**17, 2**29, 2**41)
_LOG_BELOW_MIN_DOUBLE = -746


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Compute and materialize the `frequency` of each `value` per group, including nulls."""
    grouped = df.groupBy(*keys, as_column(value).alias("value"))
    return materialize(grouped.agg(count("*").alias("frequency")))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, fractions: Fractions
) -> DataFrame:
    """Return each group's `row_count` and percentiles, which are null if all values are null."""
    return histogram_percentiles(build_histogram(df, keys, value), keys, fractions)


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    fractions: Fractions,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute `exact_percentiles` from the output of `build_histogram`. Values must be finite.

    Cents and seconds usually have low cardinality. If a group has more than `max_sorted` distinct
    values, the histogram is first compressed using progressively finer buckets, without changing
    the requested percentiles.
    """
    for resolution in _BUCKET_RESOLUTIONS:
        oversized_groups = (
            histogram.groupBy(*keys).count().filter(col("count") > max_sorted)
        )
        if histogram.count() <= max_sorted or oversized_groups.isEmpty():
            break
        histogram = materialize(
            _compress_histogram(histogram, keys, fractions, resolution)
        )
    return (
        _with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("row_count"), *_interpolate_percentiles(fractions)
        )
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    fractions: Fractions,
    rank_error: float,
) -> DataFrame:
    """Return each group's `row_count` and percentiles accurate to within `rank_error * n` ranks."""
    sketch = percentile_approx(
        value, list(fractions.values()), math.ceil(1 / rank_error)
    )
    estimates = [col("_estimates")[i].alias(name) for i, name in enumerate(fractions)]
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), sketch.alias("_estimates"))
        .select(*keys, "row_count", *estimates)
    )


def _compress_histogram(
    histogram: DataFrame, keys: Sequence[str], fractions: Fractions, resolution: int
) -> DataFrame:
    """Collapse each bucket to its minimum value unless it holds a requested percentile position."""
    magnitude = ceil((log(F.abs("value")) - _LOG_BELOW_MIN_DOUBLE) * resolution)
    bucketed_df = histogram.withColumn(
        "_band", signum("value").cast("bigint") * zeroifnull(magnitude)
    )
    bucket_totals = bucketed_df.groupBy(*keys, "_band").agg(
        F.min("value").alias("value"), F.sum("frequency").alias("frequency")
    )
    buckets = materialize(_with_cumulative_counts(bucket_totals, keys))
    contains_percentile = " OR ".join(
        f"_before <= ceil({position}) AND _before + frequency > floor({position})"
        for position in map(_percentile_position_sql, fractions.values())
    )
    uncompressed_df = join_aggregate(
        bucketed_df, buckets.filter(contains_percentile), [*keys, "_band"], "left_semi"
    )
    return union_all(
        [uncompressed_df, buckets.filter(f"NOT ({contains_percentile})")]
    ).select(histogram.columns)


def _with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add per-group counts of non-null values: preceding each row (`_before`) and in `_total`."""
    non_null_count = expr("nvl2(value, frequency, 0)")
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_before": F.sum(non_null_count).over(cumulative_window) - non_null_count,
            "_total": F.sum(non_null_count).over(full_window),
        }
    )


def _interpolate_percentiles(fractions: Fractions) -> list[Column]:
    """Build aggregates that interpolate the value at zero-based position `fraction * (n - 1)`."""
    agg_exprs = []
    for name, fraction in fractions.items():
        position = _percentile_position_sql(fraction)
        lower = f"max(IF(_before <= floor({position}), double(value), NULL))"
        upper = f"max(IF(_before <= ceil({position}), double(value), NULL))"
        agg_exprs.append(
            expr(f"{lower} + max({position} % 1) * ({upper} - {lower})").alias(name)
        )
    return agg_exprs


def _percentile_position_sql(fraction: float) -> str:
    return f"({fraction}D * (_total - 1))"
