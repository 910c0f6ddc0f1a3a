"""DataFrame helpers that avoid shuffling text and colliding with the caller's column names."""

import os
from collections.abc import Mapping
from functools import reduce
from operator import and_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from tripworks.functions.macro import quoted
from tripworks.sources import scratch

MAX_BROADCAST_ROWS = 500_000


def column(name: str) -> Column:
    """Reference a column whose name may contain dots or other special characters."""
    return col(quoted(name))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' `PYTHONPATH`.

    Remote executors still need the package installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most `MAX_BROADCAST_ROWS` rows.

    This triggers a count, so `narrow` should be cheap to compute as well as have small rows.
    Broadcasting avoids shuffling the text side of a join. Above the limit, the join shuffles.
    """
    return broadcast(narrow) if narrow.count() <= MAX_BROADCAST_ROWS else narrow


def _join_packed(
    rows: DataFrame, narrow: DataFrame, keys: Mapping[str, Column], how: str
) -> tuple[DataFrame, str]:
    """Join `narrow` as a uniquely named struct column, and return the result and that name."""
    name = scratch.new_name("joined")
    packed = broadcast_if_small(narrow.select(struct("*").alias(name)))
    conditions = (expr.eqNullSafe(col(name)[key]) for key, expr in keys.items())
    return rows.join(packed, reduce(and_, conditions), how), name


def join_lookup(
    rows: DataFrame, narrow: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `narrow` onto `rows`, replacing columns of the same name.

    `keys` maps the join keys of `narrow` to expressions over `rows`. The join is null-safe, and
    unmatched rows get nulls.
    """
    joined, name = _join_packed(rows, narrow, keys, "left")
    lookup_columns = {
        field: col(name)[field] for field in narrow.columns if field not in keys
    }
    return joined.withColumns(lookup_columns).drop(name)


def semi_join_lookup(
    rows: DataFrame, narrow: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return rows with a match in `narrow` (semi join), matching keys as in `join_lookup`."""
    return _join_packed(rows, narrow, keys, "left_semi")[0]


def unlisted(
    rows: DataFrame, narrow: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return rows with no match in `narrow` (anti join), matching keys as in `join_lookup`."""
    return _join_packed(rows, narrow, keys, "left_anti")[0]


def distinct_texts(docs: DataFrame, text_column: str) -> DataFrame:
    """Return the distinct non-null texts in a `text` column.

    Only hashes and duplicated texts are shuffled, provided the duplicate hashes can be broadcast.
    """
    texts = docs.select(column(text_column).alias("text")).dropna()
    keys = {"hash": xxhash64("text")}
    hash_counts = texts.groupBy(keys["hash"].alias("hash")).count()
    duplicate_hashes = scratch.materialize(
        hash_counts.filter(col("count") > 1).select("hash")
    )
    return unlisted(texts, duplicate_hashes, keys).union(
        semi_join_lookup(texts, duplicate_hashes, keys).distinct()
    )


def sample_texts(docs: DataFrame, text_column: str, most: int) -> DataFrame:
    """Sample up to `most` distinct texts by hash and return them in a `text` column.

    The sample is deterministic. Only hashes and sampled texts are shuffled.
    """
    texts = docs.select(column(text_column).alias("text")).dropna()
    hashes = texts.select(xxhash64("text").alias("draw")).distinct()
    cutoff = hashes.orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    return texts.filter(xxhash64("text") <= lit(cutoff)).distinct()
