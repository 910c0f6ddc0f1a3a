"""Compact the small files that repeated appends create in a partitioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    lit,
    pmod,
)

from tripworks.session import get_fixed_partition_count
from tripworks.sources import catalog, scratch
from tripworks.sources.rewrites import WRITER, finish_rewrite, rewrite_partitions

ROWS_PER_FILE = 1_000_000


def compact_table(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each partition that exceeds its target file count to exactly that many files.

    The target is the partition's row count divided by `rows_per_file`, rounded up. Its output
    files differ by at most one row, and each is written by a separate task. Files in other
    partitions are untouched. If interrupted, rerun the compaction before any other write.

    Returns one row per partition with `files_before`, `files_after` and a `rewritten` flag.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    partition_by = catalog.get_partition_columns(spark, table)
    if not partition_by:
        raise ValueError(f"{table} is not partitioned")
    finish_rewrite(spark, table)
    before_df = after_df = _list_data_files(spark, table, partition_by)
    with scratch.held_briefly(
        _find_files_to_compact(before_df, partition_by, rows_per_file)
    ) as plan_df:
        if partitions := catalog.get_distinct_partitions(plan_df, partition_by):
            df = spark.table(table).filter(
                catalog.in_partitions(partition_by, partitions)
            )
            rewrite_partitions(
                _repartition_round_robin(df, plan_df, partition_by, rows_per_file),
                table,
                partitions,
            )
            after_df = _list_data_files(spark, table, partition_by)
    return _compare_file_listings(before_df, after_df, partition_by)


def _list_data_files(
    spark: SparkSession, table: str, partition_by: Sequence[str]
) -> DataFrame:
    """List a table's files with partition values and row counts (`_rows`), reading only footers."""
    by_file = spark.table(table).groupBy(
        *partition_by, col("_metadata.file_path").alias("_path")
    )
    return scratch.materialize(by_file.agg(count("*").alias("_rows")))


def _find_files_to_compact(
    files_df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Return the files in partitions that exceed their target file count (`_needed`).

    `_ahead` is each file's starting row offset within its partition.
    """
    window = Window.partitionBy(*partition_by)
    stats_df = files_df.withColumns(
        {
            "_files": count("*").over(window),
            "_needed": ceil(F.sum("_rows").over(window) / rows_per_file),
            "_ahead": F.sum("_rows").over(window.orderBy("_path")) - col("_rows"),
        }
    )
    return stats_df.filter("_files > _needed")


def _repartition_round_robin(
    df: DataFrame, plan_df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Distribute each partition's rows round-robin, with one writer task per target file.

    Assignment uses each row's index in its source file, which avoids sorting the partitions.
    """
    total_rows = plan_df.agg(F.sum("_rows")).first()[0]
    num_writers = max(
        get_fixed_partition_count(df.sparkSession), -(-total_rows // rows_per_file)
    )
    file_index = (col("_ahead") + col("_place")) % col("_needed")
    writer_id = pmod(F.hash(*partition_by) + file_index, lit(num_writers)).cast("int")
    return (
        df.selectExpr(
            "*", "_metadata.file_path AS _path", "_metadata.row_index AS _place"
        )
        .join(plan_df.select("_path", "_ahead", "_needed"), "_path")
        .withColumn(WRITER, writer_id)
        .drop("_path", "_place", "_ahead", "_needed")
    )


def _compare_file_listings(
    before_df: DataFrame, after_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Compare two file listings. A partition was rewritten if none of its files appears in both."""
    files_df = before_df.withColumn("_new", lit(False)).union(
        after_df.withColumn("_new", lit(True))
    )
    return (
        files_df.groupBy(*partition_by, "_path")
        .agg(bool_or(~col("_new")).alias("_was"), bool_or("_new").alias("_is"))
        .groupBy(*partition_by)
        .agg(
            count_if("_was").alias("files_before"),
            count_if("_is").alias("files_after"),
            bool_and(col("_was") != col("_is")).alias("rewritten"),
        )
    )
