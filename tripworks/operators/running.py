"""Running aggregates over groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright

from tripworks.functions.columns import ColumnOrName, as_column
from tripworks.operators.combine import union_all


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: ColumnOrName,
    *,
    keys: Sequence[str] = (),
    order_by: str,
    bands: Sequence[Column],
) -> DataFrame:
    """Add `agg_func` of `value` over all preceding rows of the group; null for the first row.

    A plain window would sort each group in one task. Instead, the first of `bands` splits a group
    into buckets that are processed independently. A carry row holding the aggregate of all
    preceding buckets is prepended to each bucket. Carry rows are computed recursively using the
    remaining, progressively coarser bands. Each band must be a non-decreasing function of
    `order_by`. `agg_func` must be able to merge its own partial results, as `F.sum`, `F.min` and
    `F.max` can.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    df = df.withColumn("_value", as_column(value))
    if not bands:
        window = (
            Window.partitionBy(*keys).orderBy(order_by).rowsBetween(*preceding_frame)
        )
        return df.withColumn(output_col, agg_func("_value").over(window)).drop("_value")

    bucketed_df = df.withColumns({"_band": bands[0], "_carry": lit(False)})
    bucket_totals = bucketed_df.groupBy(*keys, col("_band").alias("_stretch")).agg(
        F.min(order_by).alias(order_by), agg_func("_value").alias("_total")
    )
    carry_df = with_running_aggregate(
        bucket_totals,
        "_carried",
        agg_func,
        "_total",
        keys=keys,
        order_by=order_by,
        bands=bands[1:],
    ).selectExpr(*keys, "_stretch AS _band", "_carried AS _value", "true AS _carry")
    window = (
        Window.partitionBy("_band", *keys)
        .orderBy(desc("_carry"), order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        union_all([bucketed_df, carry_df])
        .withColumn(output_col, agg_func("_value").over(window))
        .filter(~col("_carry"))
        .drop("_band", "_value", "_carry")
    )


def id_buckets(column: str) -> list[Column]:
    """Return `bands` with at most 65,536 distinct ids per bucket, for any id distribution."""
    return [shiftright(column, bits) for bits in (16, 32, 48)]
