"""Shared temporary storage for intermediate results that must survive executor loss.

Data is stored under `spark.checkpoint.dir`. This is the only module that deletes files, and it
deletes only paths that it generated in the current process.
"""

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripworks.session import configured, is_single_process
from tripworks.sources import catalog, filesystem

_COMPLETE = "_SUCCESS"
_MARK_COMPLETE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SIZE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_owned_paths: set[str] = set()
_owned_databases: dict[str, Callable[[], object]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only single-process sessions default to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        warn_if_local(spark, folder)
        return folder
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripworks-"))
    return sc.getCheckpointDir()


def warn_if_local(spark: SparkSession, folder: str) -> None:
    """Warn if a `file:` path is used on a cluster, where it must be mounted on every node."""
    if not is_single_process(spark) and filesystem.qualify_path(
        spark, folder
    ).startswith("file:"):
        warnings.warn(
            f"{folder} must be a mount that all executors share", stacklevel=2
        )


def new_name(prefix: str) -> str:
    """Generate a unique name by appending a UUID to `prefix`."""
    return f"{prefix}_{uuid.uuid4().hex}"


def generate_temp_path(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> str:
    """Return a unique path in the shared directory, or a hidden path under `inside` if given.

    Use `inside` to stage files on the filesystem where they will be published.
    """
    prefix = "_tripworks" if inside else "tripworks"
    folder = filesystem.qualify_path(spark, inside or get_shared_folder(spark))
    path = f"{folder}/{prefix}-{new_name(purpose)}"
    _owned_paths.add(path)
    return path


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty catalog database in the shared directory and return its name."""
    name = new_name("tripworks")
    catalog.ensure_database(spark, name, generate_temp_path(spark, "database"))
    register_database_cleanup(
        name, lambda: spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    )
    return name


def register_database_cleanup(name: str, drop: Callable[[], object]) -> None:
    """Register a database for `cleaned_up` to drop.

    The database must have just been created by this process, with a name from `new_name`.
    """
    _owned_databases[name] = drop


def generate_temp_table_name(spark: SparkSession, name: str) -> str:
    """Create a temporary database and return the table name qualified with it."""
    return f"{create_temp_database(spark)}.{name}"


def delete_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path returned by `generate_temp_path`."""
    if path not in _owned_paths:
        raise ValueError(f"{path} is not a scratch folder of this process")
    _delete(spark, path)
    _owned_paths.remove(path)


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete temporary data created in the block, invalidating DataFrames that read it."""
    existing_paths = set(_owned_paths)
    existing_databases = set(_owned_databases)
    try:
        yield
    finally:
        for name in _owned_databases.keys() - existing_databases:
            _owned_databases.pop(name)()
        for path in _owned_paths - existing_paths:
            delete_temp_path(spark, path)


def materialize(
    rows: DataFrame, path: str | None = None, **write_options: str
) -> DataFrame:
    """Write a DataFrame to Parquet, by default in the shared directory, and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so later joins
    broadcast the result if and only if it is small. `write_options` are passed to Spark's Parquet
    writer.
    """
    path = path or generate_temp_path(rows.sparkSession, "step")
    rows.write.option(_MARK_COMPLETE, True).parquet(path, **write_options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def held_briefly(rows: DataFrame, **write_options: str) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame and delete its files on exit, even if the block raises."""
    path = generate_temp_path(rows.sparkSession, "staged")
    try:
        yield materialize(rows, path, **write_options)
    finally:
        delete_temp_path(rows.sparkSession, path)


@contextmanager
def written_ahead(
    spark: SparkSession, path_prefix: str, rows: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield a write-ahead copy of `rows()` that is deleted on success and retained on failure.

    The copy's path starts with `path_prefix`. A retry with the same prefix reuses the retained copy
    instead of recomputing it, and does not delete it.
    """
    if success_markers := filesystem.glob(spark, f"{path_prefix}-*/{_COMPLETE}"):
        yield spark.read.parquet(success_markers[0].removesuffix(_COMPLETE))
        return
    path = f"{path_prefix}-{uuid.uuid4().hex}"
    yield materialize(rows(), path)
    _delete(spark, f"{path}/{_COMPLETE}")
    _delete(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with configured(rows.sparkSession, _SIZE_CACHED_PARTITIONS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationState:
    """Checkpointed state for an iterative job. Only the latest checkpoint is retained."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        previous_path = self._latest
        self._latest = generate_temp_path(self._spark, "iteration")
        materialized_df = materialize(state_df, self._latest)
        if previous_path is not None:
            delete_temp_path(self._spark, previous_path)
        return materialized_df


def _delete(spark: SparkSession, owned_path: str) -> None:
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, owned_path)
    fs.delete(hadoop_path, True)
