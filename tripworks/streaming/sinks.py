"""Idempotent streaming sinks. Replaying a micro-batch after a restart has no effect."""

import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha2, substring, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripworks.functions.macro import quoted
from tripworks.operators.combine import join_aggregate, anti_join
from tripworks.schemas import Columns
from tripworks.session import create_local_dataframe
from tripworks.sources import catalog
from tripworks.sources.jdbc import Database

PERIOD_COLUMN = "period"
VERSION_COLUMN = "version"
ROW_KEY_COLUMN = "row_key"

# Length of the `yyyy-MM-dd HH:mm:ss` prefix for each partition granularity.
PERIOD_WIDTHS = {"month": 7, "day": 10, "hour": 13}

# Each batch writes one tier-0 segment per period. A segment is identified by its latest version.
_SEGMENT_COLUMNS = (PERIOD_COLUMN, "tier", "segment")
_WRITER_PROPERTY = "tripworks.fed_by"


class CheckpointError(RuntimeError):
    """Raised when starting a job from a checkpoint would lose messages."""


class Sink(ABC):
    """An append-only or keyed output table. The first key must be a non-null time column."""

    @abstractmethod
    def create_for_appends(
        self, spark: SparkSession, schema: StructType, stream_id: str
    ) -> None:
        """Create the table if it does not exist, and check that the stream can append to it."""

    @abstractmethod
    def create_for_upserts(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> None:
        """Create the table for `upsert` if it does not exist."""

    @abstractmethod
    def create_for_new_keys(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table for `insert_new` if it does not exist."""

    @abstractmethod
    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that appends each row exactly once."""

    @abstractmethod
    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Update or insert rows by key, using null-safe equality."""

    @abstractmethod
    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose key is not already in the table."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows written so far."""


@dataclass(frozen=True)
class TableSink(Sink):
    """A Parquet table in the catalog. Keyed tables are partitioned by the time key's `period`.

    An upsert appends only the changed rows to `<name>__changes` with an increasing version, and
    `name` is a view of each key's latest version. Once a period has `merge_at` segments in a tier,
    they are compacted into one segment in the next tier, so each row is rewritten O(log n) times.
    """

    name: str
    period: str = "day"
    merge_at: int = 16

    def create_for_appends(
        self, spark: SparkSession, schema: StructType, stream_id: str
    ) -> None:
        # Spark skips batch IDs already committed to the table, even if another stream wrote them.
        catalog.ensure_table(spark, self.name, schema)
        if catalog.get_flags(spark, self.name, _WRITER_PROPERTY) - {stream_id}:
            raise CheckpointError(
                f"{self.name} is fed from another checkpoint; name a new table"
            )
        catalog.set_flags(spark, self.name, _WRITER_PROPERTY, [stream_id])

    def create_for_upserts(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> None:
        metadata_schema = StructType.fromDDL(
            f"{VERSION_COLUMN} bigint, {PERIOD_COLUMN} string, tier int, segment bigint"
        )
        catalog.ensure_table(
            spark,
            self.changes,
            StructType([*schema, *metadata_schema]),
            _SEGMENT_COLUMNS,
        )
        latest_sql = self._latest_sql(schema.names, keys)
        catalog.replace_view(
            spark, self.name, f"SELECT * EXCEPT ({VERSION_COLUMN}) FROM ({latest_sql})"
        )

    def create_for_new_keys(self, spark: SparkSession, schema: StructType) -> None:
        table_schema = StructType([*schema]).add(PERIOD_COLUMN, "string")
        catalog.ensure_table(spark, self.name, table_schema, [PERIOD_COLUMN])

    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.format("parquet").toTable(self.name)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        spark = changes.sparkSession
        segments = catalog.list_table_partitions(spark, self.changes)
        version = 1 + max((int(segment) for _, _, segment in segments), default=0)
        versioned_df = self._with_period(changes, keys).withColumn(
            VERSION_COLUMN, lit(version)
        )
        self._add_segment(versioned_df, 0, version)
        self._merge_segments(spark, changes.columns, keys, version)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        spark = df.sparkSession
        df = self._with_period(df, keys)
        time_col = col(keys[0])
        bound_exprs = (F.min(time_col).cast("string"), F.max(time_col).cast("string"))
        time_ranges = df.groupBy(PERIOD_COLUMN).agg(*bound_exprs).collect()
        periods = {(period,) for period, _, _ in time_ranges}
        catalog.add_partitions(spark, self.name, [PERIOD_COLUMN], periods)
        # Each file holds one batch, so a time range filter lets the scan skip nearly all files.
        timestamps = sorted(
            bound for _, *bounds in time_ranges for bound in bounds
        ) or [None]
        min_time, max_time = (
            lit(timestamps[i]).cast(df.schema[keys[0]].dataType) for i in (0, -1)
        )
        candidates_df = self._rows_in(spark, periods).filter(
            time_col.between(min_time, max_time)
        )
        existing_keys_df = join_aggregate(
            candidates_df.select(*keys), df.select(*keys), keys, "left_semi"
        )
        catalog.append_table(
            anti_join(df, existing_keys_df, keys), self.name, [PERIOD_COLUMN]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        for name in filter(spark.catalog.tableExists, (self.changes, self.name)):
            spark.catalog.refreshTable(name)
        return spark.table(self.name).drop(PERIOD_COLUMN)

    @property
    def changes(self) -> str:
        """The name of the changelog table that stores upserts."""
        return f"{self.name}__changes"

    def rows_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows from the period partitions that `df` covers."""
        periods = catalog.get_distinct_partitions(
            self._with_period(df, keys), [PERIOD_COLUMN]
        )
        return self._rows_in(df.sparkSession, periods)

    def latest_rows(self, spark: SparkSession) -> DataFrame:
        """Read the upserted rows from the latest period partition."""
        periods = sorted(
            segment[:1]
            for segment in catalog.list_table_partitions(spark, self.changes)
        )
        return self._rows_in(spark, set(periods[-1:]))

    def _latest_sql(
        self, columns: Sequence[str], keys: Sequence[str], predicate: str = "true"
    ) -> str:
        """Build SQL selecting each key's latest version among the changes matching `predicate`."""
        value_cols = ", ".join(
            quoted(name) for name in [*columns, VERSION_COLUMN] if name not in keys
        )
        group_cols = ", ".join(map(quoted, [PERIOD_COLUMN, *keys]))
        select_exprs = (
            quoted(c) if c in keys else f"latest.{quoted(c)}"
            for c in [*columns, VERSION_COLUMN]
        )
        return f"""
        SELECT {", ".join(select_exprs)}, {PERIOD_COLUMN} FROM (
            SELECT {group_cols}, max_by(struct({value_cols}), {VERSION_COLUMN}) AS latest
            FROM {catalog.quote_table_name(self.changes)} WHERE {predicate} GROUP BY {group_cols})"""

    def _add_segment(self, df: DataFrame, tier: int, version: int) -> None:
        segment_df = df.withColumns({"tier": lit(tier), "segment": lit(version)})
        catalog.append_table(segment_df, self.changes, _SEGMENT_COLUMNS)

    def _merge_segments(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        keys: Sequence[str],
        version: int,
    ) -> None:
        """Compact full tiers. Versions are preserved, so a crash leaves only harmless duplicates."""
        segments_by_period_tier = defaultdict(list)
        for segment in catalog.list_table_partitions(spark, self.changes):
            segments_by_period_tier[segment[:2]].append(segment)
        segments_to_compact = defaultdict(list)
        for (_, tier), segments in segments_by_period_tier.items():
            if len(segments) >= self.merge_at:
                segments_to_compact[int(tier)] += segments
        for tier, segments in segments_to_compact.items():
            latest_sql = self._latest_sql(
                columns, keys, catalog.in_partitions.sql(_SEGMENT_COLUMNS, segments)
            )
            self._add_segment(spark.sql(latest_sql), tier + 1, version)
            catalog.drop_partitions(spark, self.changes, _SEGMENT_COLUMNS, segments)

    def _rows_in(
        self, spark: SparkSession, periods: set[catalog.Partition]
    ) -> DataFrame:
        return (
            spark.table(self.name)
            .filter(catalog.in_partitions([PERIOD_COLUMN], periods))
            .drop(PERIOD_COLUMN)
        )

    def _with_period(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        time_col = col(keys[0]).cast("string")
        return df.withColumn(
            PERIOD_COLUMN, substring(time_col, 1, PERIOD_WIDTHS[self.period])
        )


@dataclass(frozen=True)
class DatabaseSink(Sink):
    """A table in a database that supports `MERGE`.

    Executors write each batch to a staging table in parallel, and a single transaction loads it
    into the target. Appends log their batch ID in the same transaction for exactly-once writes.

    A keyed table has a unique index on `row_key`, a hash of the key columns. Unlike the keys
    themselves, the hash is never null and never too long to index.
    """

    database: Database
    table: str
    split_reads_by: str | None = None

    def create_for_appends(
        self, spark: SparkSession, schema: StructType, stream_id: str
    ) -> None:
        self.database.write(
            create_local_dataframe(spark, [], _get_column_types(schema)),
            self.table,
            "ignore",
        )
        log_df = create_local_dataframe(
            spark, [], {"stream_id": "bigint", "batch_id": "bigint"}
        )
        self.database.write(log_df, self._log, "ignore")

    def create_for_upserts(
        self, spark: SparkSession, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.create_for_new_keys(spark, schema)

    def create_for_new_keys(self, spark: SparkSession, schema: StructType) -> None:
        columns = {**_get_column_types(schema), ROW_KEY_COLUMN: "string"}
        self.database.ensure_table(
            spark, self.table, columns, ROW_KEY_COLUMN, unique=True
        )

    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.append(batch_df, uuid.UUID(query_id).int % 2**62, batch_id)

        return writer.foreachBatch(write_batch).start()

    def append(self, df: DataFrame, stream_id: int, batch_id: int) -> None:
        """Append a micro-batch unless the stream has already committed it or a later one."""
        column_list = ", ".join(self._stage(df).values())
        stream_filter = (
            f"{self.database.quoted(df.sparkSession, 'stream_id')} = {stream_id}"
        )
        batch_filter = (
            f"{self.database.quoted(df.sparkSession, 'batch_id')} >= {batch_id}"
        )
        with self.database.transaction(df.sparkSession) as stmt:
            if not stmt.executeQuery(
                f"SELECT 1 FROM {self._log} WHERE {stream_filter} AND {batch_filter}"
            ).next():
                staging_sql = f"SELECT {column_list} FROM {self._staged}"
                stmt.execute(f"INSERT INTO {self.table} ({column_list}) {staging_sql}")
                stmt.execute(f"DELETE FROM {self._log} WHERE {stream_filter}")
                stmt.execute(
                    f"INSERT INTO {self._log} VALUES ({stream_id}, {batch_id})"
                )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        self._merge(changes, keys, update=True)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._merge(df, keys, update=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.database.read(spark, self.table, self.split_reads_by).drop(
            ROW_KEY_COLUMN
        )

    @property
    def _staged(self) -> str:
        return f"{self.table}_staged"

    @property
    def _log(self) -> str:
        return f"{self.table}_batches"

    def _stage(self, df: DataFrame, keys: Sequence[str] = ()) -> dict[str, str]:
        """Overwrite the staging table with `df` and return each column's quoted identifier."""
        self.database.replace(df, self._staged, keys)
        return {
            name: self.database.quoted(df.sparkSession, name) for name in df.columns
        }

    def _merge(self, df: DataFrame, keys: Sequence[str], *, update: bool) -> None:
        key_json = to_json(array([col(name).cast("string") for name in keys]))
        columns = self._stage(
            df.withColumn(ROW_KEY_COLUMN, sha2(key_json, 256)), [ROW_KEY_COLUMN]
        )
        merge_condition = f"t.{columns[ROW_KEY_COLUMN]} = s.{columns[ROW_KEY_COLUMN]}"
        update_cols = [
            c for name, c in columns.items() if name not in (*keys, ROW_KEY_COLUMN)
        ]
        assignments = ", ".join(f"{c} = s.{c}" for c in update_cols)
        matched_clause = (
            f"WHEN MATCHED THEN UPDATE SET {assignments}"
            if update and assignments
            else ""
        )
        column_list = ", ".join(columns.values())
        value_list = ", ".join(f"s.{c}" for c in columns.values())
        with self.database.transaction(df.sparkSession) as stmt:
            stmt.execute(
                f"MERGE INTO {self.table} t USING {self._staged} s ON {merge_condition} {matched_clause} "
                f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({value_list})"
            )


def _get_column_types(schema: StructType) -> Columns:
    return {field.name: field.dataType.simpleString() for field in schema}
