"""Write DataFrames to plain Parquet directories."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from tripworks.operators.combine import union_all
from tripworks.session import configured
from tripworks.sources import filesystem, scratch
from tripworks.sources.catalog import count_rows_by_partition, repartition_for_write

MAX_STAGED_PARTITIONS = 64

# Spark would otherwise collapse a union of single-partition DataFrames into one partition.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}


@dataclass(frozen=True)
class WrittenFiles:
    """The number and mean size of the data files produced by a write."""

    count: int
    mean_bytes: float


def write_even_files(df: DataFrame, output_dir: str, num_files: int) -> WrittenFiles:
    """Write rows to a new directory as exactly `num_files` files with nearly equal row counts.

    Rows are distributed round-robin, so data skew has no effect. With very few rows, some files
    are empty. If the directory already exists, this raises without changing anything.
    """

    def get_file_stats() -> WrittenFiles:
        files_df = df.sparkSession.read.format("binaryFile").load(output_dir)
        return WrittenFiles(*files_df.agg(F.count("*"), avg("length")).first())

    if filesystem.exists(df.sparkSession, output_dir):
        raise AnalysisException(
            f"[PATH_ALREADY_EXISTS] Path {output_dir} already exists."
        )
    with _repartition_evenly(df, num_files) as repartitioned_df:
        repartitioned_df.write.mode("errorifexists").parquet(output_dir)
    while (stats := get_file_stats()).count < num_files:
        df.limit(0).write.mode("append").parquet(output_dir)
    return stats


def write_split_by_column(df: DataFrame, output_dir: str, column: str) -> None:
    """Write rows to a new directory partitioned by `column`, keeping that column in the files."""
    df = df.withColumn("part", col(column))
    row_counts = count_rows_by_partition(df, ["part"])
    repartition_for_write(df, ["part"], row_counts).write.partitionBy("part").parquet(
        output_dir
    )


@contextmanager
def _repartition_evenly(df: DataFrame, num_partitions: int) -> Iterator[DataFrame]:
    """Yield the DataFrame repartitioned round-robin into `num_partitions` partitions.

    Each file is written by one task, which must fetch its entire partition. Partitions are
    therefore staged in a compressed columnar format, a fraction of the size of shuffle data. Each
    staged partition needs its own scan, so above `MAX_STAGED_PARTITIONS`, where partitions are
    smaller anyway, a regular shuffle is used instead.
    """
    if not 0 < num_partitions <= MAX_STAGED_PARTITIONS:
        yield df.repartition(num_partitions)
        return
    partition_column = scratch.new_name("share")
    # Start each task at a different offset so that remainder rows are also evenly distributed.
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    assigned_df = df.withColumn(
        partition_column, pmod(round_robin_index, lit(num_partitions))
    )
    with (
        scratch.held_briefly(
            assigned_df, partitionBy=partition_column, compression="zstd"
        ) as staged_df,
        configured(df.sparkSession, _DISABLE_UNION_PARTITIONING),
    ):
        partition_dfs = (
            staged_df.filter(col(partition_column) == partition_id)
            for partition_id in range(num_partitions)
        )
        yield union_all(
            partition_df.drop(partition_column).coalesce(1)
            for partition_df in partition_dfs
        )
