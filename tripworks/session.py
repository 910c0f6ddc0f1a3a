"""Helpers for creating a SparkSession, overriding its config and running concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripworks.schemas import Columns, to_ddl

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM doesn't JIT-compile larger methods, so Spark should split its generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs generate more classes than the default codegen cache holds. Streaming queries can
    # share cached classes with their session only if both use the same class loader.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and config key: the original value, followed by the active overrides.
_overrides: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("tripworks")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose small partitions Spark won't coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, cores)
        if is_single_process(spark)
        else shuffle_partitions
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Columns
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow to avoid Python workers."""
    column_values = list(zip(*rows, strict=True)) or [()] * len(columns)
    arrow_table = pa.table(
        [pa.array(values) for values in column_values], names=list(columns)
    )
    return spark.createDataFrame(arrow_table, to_ddl(columns))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    Contexts may overlap across threads; a setting's original value is restored when the last exits.
    """
    with _overrides_lock:
        overrides = _overrides.setdefault(spark, {})
        for key, value in settings.items():
            overrides.setdefault(key, [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                original, *active = overrides.pop(key)
                active.remove(value)
                if active:
                    overrides[key] = [original, *active]
                    spark.conf.set(key, active[-1])
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` concurrently on a few independent items so that low-parallelism stages overlap."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
