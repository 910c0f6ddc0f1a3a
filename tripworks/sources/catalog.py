"""Helpers for Parquet tables and views in the Spark catalog.

Tables are Spark-managed, and Spark refuses to create one in a location that already has files.
Parquet tables are not transactional, so each should have only one writer at a time.
"""

import secrets
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from tripworks.functions.macro import Macro, literal, quoted
from tripworks.session import configured

Partition = tuple[str | None, ...]
"""The values of a table's partition columns, as strings."""

ROWS_PER_WRITER = 500_000

# A hex hash takes up over half of a stored trip, and Spark's default codec cannot compress it.
PACK_HASHES = {"spark.sql.parquet.compression.codec": "zstd"}

# Partitioned write cost scales with file count, not bytes, so even a small write needs all cores.
_SPREAD_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
_ONLY_WRITTEN_PARTITIONS = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist, by default in the session's warehouse directory."""
    location_clause = "" if location is None else f" LOCATION {literal(location)}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(name)}{location_clause}"
    )


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    descriptions: Mapping[str, str] | None = None,
) -> None:
    """Create an empty table if it doesn't exist, using `descriptions` as column comments."""
    if spark.catalog.tableExists(name):
        return
    columns_ddl = ", ".join(
        _build_column_ddl(field, descriptions or {}) for field in schema
    )
    partition_ddl = ""
    if partition_by:
        # Unlike the session config, a table option cannot be changed by another thread.
        partition_ddl = " OPTIONS (partitionOverwriteMode 'dynamic')"
        partition_ddl += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} ({columns_ddl}) USING parquet{partition_ddl}"
    )


def replace_table(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sizes: Mapping[Partition, int] | None = None,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Create or replace a table from a DataFrame and return the stored table.

    Each file is sorted by `cluster_by`, so filters on those columns can skip row groups. Rows are
    written to a staging table that is swapped in only once complete, so the DataFrame may read from
    the table it replaces. The old table is kept as a backup during the swap, and `recover_table`
    rolls back an interrupted swap.
    """
    spark = rows.sparkSession
    staging_table = f"{name}__draft"
    recover_table(spark, name)
    drop_table(spark, staging_table)
    ensure_table(spark, staging_table, rows.schema, partition_by)
    append_table(
        rows, staging_table, partition_by, cluster_by, sizes, arranged=arranged
    )
    try:
        if spark.catalog.tableExists(name):
            rename_table(spark, name, f"{name}__former")
        rename_table(spark, staging_table, name)
    finally:
        recover_table(spark, name)
    return spark.table(name).selectExpr(*map(quoted, rows.columns))


def recover_table(spark: SparkSession, name: str) -> None:
    """Restore the backup left by `replace_table`, or drop it if the new table is in place."""
    backup_table = f"{name}__former"
    if spark.catalog.tableExists(name):
        drop_table(spark, backup_table)
    elif spark.catalog.tableExists(backup_table):
        rename_table(spark, backup_table, name)


def rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table within its database."""
    spark.sql(
        f"ALTER TABLE {quote_table_name(name)} RENAME TO {quote_table_name(new_name)}"
    )


def append_table(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sizes: Mapping[Partition, int] | None = None,
    counted: Sequence[Column] = (),
    *,
    arranged: bool = False,
) -> list[int]:
    """Append rows to a table, matching columns by name.

    Partitioned writes use `repartition_for_write` with any known row counts in `sizes`. Set
    `arranged` to skip that shuffle when each task already holds only a few table partitions.
    Returns the number of written rows that match each condition in `counted`.
    """
    rows = _apply_write_layout(
        rows, name, partition_by, cluster_by, sizes, arranged=arranged
    )
    observation = Observation()
    if counted:
        rows = rows.observe(observation, array(*map(count_if, counted)).alias("counts"))
    # Writes share a temp directory by default; use a unique one to avoid committing files left by
    # a killed job.
    attempt_conf = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
    }
    with configured(
        rows.sparkSession, attempt_conf | (_SPREAD_SMALL_WRITES if partition_by else {})
    ):
        rows.write.insertInto(name)
    return observation.get["counts"] if counted else []


def overwrite_partitions(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the partitions present in the DataFrame, leaving all others unchanged.

    Without `partition_by` there is no repartitioning, and each task writes the rows it holds.
    """
    with configured(
        rows.sparkSession, {**_SPREAD_SMALL_WRITES, **_ONLY_WRITTEN_PARTITIONS}
    ):
        _apply_write_layout(rows, name, partition_by).write.insertInto(
            name, overwrite=True
        )


def repartition_for_write(
    rows: DataFrame,
    partition_by: Sequence[str],
    sizes: Mapping[Partition, int] | None = None,
) -> DataFrame:
    """Repartition so that a small table partition is written by one task and a large one by many.

    AQE splits partitions by compressed size, so it underestimates those with exact duplicates.
    Partitions known to exceed `ROWS_PER_WRITER` rows are therefore also salted by each row's
    input Spark partition ID.
    """
    partitions_by_writer_count = defaultdict(list)
    for partition, row_count in (sizes or {}).items():
        if row_count > ROWS_PER_WRITER:
            partitions_by_writer_count[
                1 << ((row_count - 1) // ROWS_PER_WRITER).bit_length()
            ].append(partition)
    writer_counts = [
        when(in_partitions(partition_by, partitions), n)
        for n, partitions in partitions_by_writer_count.items()
    ]
    salt = spark_partition_id() % coalesce(*writer_counts) if writer_counts else lit(0)
    return (
        rows.withColumn("_salt", salt)
        .hint("rebalance", *partition_by, "_salt")
        .drop("_salt")
    )


def replace_partitions(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Overwrite the given partitions with `rows`, dropping any that have no new rows.

    The DataFrame is evaluated twice, so cache it if it is expensive. Rerun if interrupted.
    """
    nonempty_partitions = get_distinct_partitions(rows, partition_by)
    if nonempty_partitions:
        overwrite_partitions(rows, name, partition_by)
    drop_partitions(
        rows.sparkSession, name, partition_by, set(partitions) - nonempty_partitions
    )


def add_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Register partitions before an append that may be retried.

    Spark registers a new partition only after its files are written. A failure in between would
    hide those files from the retry, which would then write duplicate rows.
    """
    _alter_partitions(spark, name, partition_by, partitions, drop=False)


def count_rows_by_partition(
    rows: DataFrame, partition_by: Sequence[str]
) -> dict[Partition, int]:
    """Return the row count for each table partition present in a DataFrame."""
    cast_exprs = [f"CAST({quoted(name)} AS string)" for name in partition_by]
    counts_df = rows.groupBy(*partition_by).agg(count("*").alias("_rows"))
    return {
        tuple(values): row_count
        for *values, row_count in counts_df.selectExpr(*cast_exprs, "_rows").collect()
    }


def get_distinct_partitions(
    rows: DataFrame, partition_by: Sequence[str]
) -> set[Partition]:
    """Return the distinct partition values in a DataFrame."""
    return set(count_rows_by_partition(rows, partition_by))


def get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partition columns."""
    col_names = [
        row.col_name
        for row in spark.sql(f"DESCRIBE TABLE {quote_table_name(name)}").collect()
    ]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def list_table_partitions(spark: SparkSession, name: str) -> set[Partition]:
    """List a table's partitions. Assumes the partition columns contain no nulls."""
    paths = (
        row[0]
        for row in spark.sql(f"SHOW PARTITIONS {quote_table_name(name)}").collect()
    )
    return {
        tuple(unquote(segment.partition("=")[2]) for segment in path.split("/"))
        for path in paths
    }


def drop_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Drop partitions from a table if they exist."""
    _alter_partitions(spark, name, partition_by, partitions, drop=True)


@Macro
def in_partitions(partition_by: Sequence[str], partitions: Iterable[Partition]) -> str:
    """Build a predicate that prunes a scan to the given partitions."""
    *prefix_columns, last_column = map(quoted, partition_by)
    values_by_prefix = defaultdict(set)
    for *prefix, value in partitions:
        values_by_prefix[tuple(prefix)].add(value)
    predicates = []
    for prefix, values in values_by_prefix.items():
        prefix_predicates = [
            f"{name} <=> {literal(value)}"
            for name, value in zip(prefix_columns, prefix, strict=True)
        ]
        in_predicate = f"{last_column} IN ({', '.join(sorted(map(literal, values)))})"
        last_predicate = (
            f"({in_predicate} OR {last_column} IS NULL)"
            if None in values
            else in_predicate
        )
        predicates.append(" AND ".join([*prefix_predicates, last_predicate]))
    return " OR ".join(predicates) or "false"


def get_flags(spark: SparkSession, name: str, kind: str) -> set[str]:
    """Return the flags of the given kind from a table's properties."""
    properties = spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(name)}").collect()
    return {row.key.removeprefix(f"{kind}.") for row in properties if row.value == kind}


def set_flags(
    spark: SparkSession, name: str, kind: str, items: Collection[str]
) -> None:
    """Store flags as table properties so that they persist across restarts."""
    if items:
        pairs = ", ".join(
            f"{literal(f'{kind}.{item}')} = {literal(kind)}" for item in items
        )
        spark.sql(f"ALTER TABLE {quote_table_name(name)} SET TBLPROPERTIES ({pairs})")


def clear_flags(
    spark: SparkSession, name: str, kind: str, items: Collection[str]
) -> None:
    """Remove flags from a table's properties."""
    if items:
        keys = ", ".join(literal(f"{kind}.{item}") for item in items)
        spark.sql(
            f"ALTER TABLE {quote_table_name(name)} UNSET TBLPROPERTIES IF EXISTS ({keys})"
        )


def truncate_table(spark: SparkSession, name: str) -> None:
    """Delete all rows from a table, keeping its definition."""
    spark.sql(f"TRUNCATE TABLE {quote_table_name(name)}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {quote_table_name(name)}")


def create_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a persistent view and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS {query}")
    return spark.table(name)


def register_parquet_folder(
    spark: SparkSession, name: str, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Create an external table over all Parquet files in a directory and its subdirectories."""
    return spark.catalog.createTable(
        name, folder, "parquet", schema, recursiveFileLookup="true"
    )


def quote_table_name(name: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def _apply_write_layout(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    sizes: Mapping[Partition, int] | None = None,
    *,
    arranged: bool = False,
) -> DataFrame:
    rows = rows.selectExpr(*map(quoted, rows.sparkSession.table(name).columns))
    if partition_by and not arranged:
        rows = repartition_for_write(rows, partition_by, sizes)
    return rows.sortWithinPartitions(*partition_by, *cluster_by) if cluster_by else rows


def _alter_partitions(
    spark: SparkSession,
    name: str,
    partition_by: Sequence[str],
    partitions: Iterable[Partition],
    *,
    drop: bool,
) -> None:
    specs = []
    for values in partitions:
        pairs = zip(partition_by, values, strict=True)
        specs.append(
            f"PARTITION ({', '.join(f'{quoted(c)} = {literal(v)}' for c, v in pairs)})"
        )
    if specs:
        action, separator = (
            ("DROP IF EXISTS", ", ") if drop else ("ADD IF NOT EXISTS", " ")
        )
        spark.sql(
            f"ALTER TABLE {quote_table_name(name)} {action} {separator.join(specs)}"
        )


def _build_column_ddl(field: StructField, descriptions: Mapping[str, str]) -> str:
    definition = f"{quoted(field.name)} {field.dataType.simpleString()}"
    if field.name in descriptions:
        definition += f" COMMENT {literal(descriptions[field.name])}"
    return definition
