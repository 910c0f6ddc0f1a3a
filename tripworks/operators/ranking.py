"""Ranking and top-k operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tripworks.functions.columns import ColumnOrName
from tripworks.operators.combine import join_aggregate
from tripworks.sources.scratch import materialize


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows per key, numbered from 1 in `rank_col`.

    Filtering directly on the row number lets Spark limit each key to `k` rows per task before the
    shuffle, so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. List the highest-cardinality key first for the fastest sort."""
    return top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows in order, with a leading `place` column computed after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def filter_by_rank(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the rows with rank `n` per key. Ties share a rank and leave a gap after it."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == n).drop("_rank")


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add each row's global rank by `count_col` descending, with ties sharing a rank.

    Only distinct counts are ranked. Counts that sum to n have at most about sqrt(2n) distinct
    values, so the unpartitioned window stays small even for large inputs.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("_rows").over(preceding_window), lit(0)) + 1
    ranks_df = (
        df.groupBy(count_col)
        .agg(count("*").alias("_rows"))
        .select(count_col, rank.alias(rank_col))
    )
    return join_aggregate(df, materialize(ranks_df), [count_col])
