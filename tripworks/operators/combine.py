"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from tripworks.functions.macro import quoted
from tripworks.session import get_fixed_partition_count

HOT_KEY_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per group. Null keys match, as in `groupBy`.

    Spark broadcasts the aggregate if it is small enough. Otherwise the null-safe comparison forces
    a separate shuffle of the aggregate, which adaptive query execution (AQE) needs in order to
    split skewed partitions.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        agg_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no null-safe key match in `other_df`, preserving duplicates."""
    return join_aggregate(rows, other_df.select(*keys).distinct(), keys, "left_anti")


def hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count at which a key is hot, i.e. would fill a shuffle partition by itself.

    A table therefore has no more hot keys than there are partitions.
    """
    return max(
        HOT_KEY_ROWS,
        -(-total_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def find_hot_keys(counts_df: DataFrame, key: str, count: str, total_rows: int) -> list:
    """Return the keys whose row count is at least `hot_key_threshold`."""
    hot_keys_df = counts_df.filter(
        col(count) >= hot_key_threshold(counts_df.sparkSession, total_rows)
    )
    return [row[key] for row in hot_keys_df.collect()]


def skew_join(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str, hot_keys: Sequence[object]
) -> DataFrame:
    """Run `join_aggregate` on a non-null key, broadcast joining `hot_keys` to avoid shuffling them.

    AQE detects skew by compressed size, so it misses hot keys made up of exact duplicates. The
    broadcast side has at most one row per hot key.
    """
    if not hot_keys:
        return join_aggregate(rows, agg_df, [key], how)
    is_hot = col(key).isin(*hot_keys)
    hot_joined_df = join_aggregate(
        rows.filter(is_hot), broadcast(agg_df.filter(is_hot)), [key], how
    )
    return join_aggregate(rows.filter(~is_hot), agg_df, [key], how).union(hot_joined_df)


def except_all(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Like `exceptAll`, but distribute heavily duplicated output rows across tasks."""

    def to_signed_rows(df: DataFrame, sign: int) -> DataFrame:
        row_struct = struct(*map(quoted, rows.columns))
        return df.select(row_struct.alias("row"), lit(sign).alias("n"))

    net_counts = (
        to_signed_rows(rows, 1)
        .union(to_signed_rows(other_df, -1))
        .groupBy("row")
        .agg(F.sum("n").alias("n"))
    )
    return (
        net_counts.filter("n > 0")
        .selectExpr("*", f"explode(sequence(1, n, {HOT_KEY_ROWS})) AS first")
        .repartition(get_fixed_partition_count(rows.sparkSession), "row", "first")
        .selectExpr(
            f"inline(array_repeat(row, int(least(n - first + 1, {HOT_KEY_ROWS}))))"
        )
    )
