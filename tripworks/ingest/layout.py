"""Partition tables by day so that date range queries benefit from partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod

from tripworks.functions.times import TimeLike, date_of, time_literal
from tripworks.session import get_fixed_partition_count
from tripworks.sources import catalog


def write_partitioned_by_day(
    df: DataFrame,
    table: str,
    timestamp_col: str,
    date_col: str,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table, partitioning by a new `date_col` derived from `timestamp_col`."""
    dated_df = df.withColumn(date_col, date_of(timestamp_col))
    row_counts = catalog.count_rows_by_partition(dated_df, [date_col])
    return catalog.replace_table(dated_df, table, [date_col], cluster_by, row_counts)


def append_deliveries(
    trips_df: DataFrame, table: str, timestamp_col: str, date_col: str
) -> None:
    """Append trips in a single write, with one output file per source file and date partition.

    This matches the layout from appending each source file separately. Creates the table if needed.
    """
    spark = trips_df.sparkSession
    dated_df = trips_df.withColumn(date_col, date_of(timestamp_col))
    catalog.ensure_table(spark, table, dated_df.schema, [date_col])
    filenames = sorted(
        name for (name,) in trips_df.select("filename").distinct().collect()
    )
    num_writers = max(len(filenames), get_fixed_partition_count(spark))
    file_ordinal = array_position(lit(filenames).cast("array<string>"), col("filename"))
    writer_id = pmod(F.hash(date_col) + file_ordinal, lit(num_writers)).cast("int")
    catalog.append_table(dated_df.repartitionById(num_writers, writer_id), table)


def filter_time_range(
    df: DataFrame, timestamp_col: str, date_col: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Filter to rows between `start` and `end` inclusive, pruning other date partitions.

    Spark doesn't know that `date_col` is derived from `timestamp_col`, so the range filter is
    also applied to `date_col` when that column is present.
    """
    lower_bound = time_literal(start)
    upper_bound = time_literal(end)
    if date_col in df.columns:
        df = df.filter(
            col(date_col).between(date_of(lower_bound), date_of(upper_bound))
        )
    return df.filter(col(timestamp_col).between(lower_bound, upper_bound))
