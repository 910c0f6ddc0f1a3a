"""Execution modes for streaming jobs: run continuously, or process the backlog and stop.

In both modes, a job restarted with the same checkpoint resumes where it stopped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripworks.session import configured, get_fixed_partition_count
from tripworks.sources import filesystem
from tripworks.sources.scratch import cached, new_name
from tripworks.streaming.sinks import Sink
from tripworks.streaming.topics import EARLIEST, LATEST, Topic

# Defaults that the session config can override. State is stored on disk rather than on the heap,
# and a hot key's events are merged into session windows before the shuffle.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Run(ABC):
    """Base class for running a streaming job with a checkpoint location and starting offset."""

    checkpoint: str
    starting: str = EARLIEST

    def __post_init__(self) -> None:
        if self.starting not in (EARLIEST, LATEST):
            raise ValueError(f"starting must be {EARLIEST!r} or {LATEST!r}")

    def subscribe(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Read the topic as a streaming DataFrame from this run's starting offset."""
        return topic.stream(spark, self.starting, self.checkpoint)

    def append(self, df: DataFrame, sink: Sink) -> StreamingQuery:
        """Append a stream's rows to a sink."""
        return self.append_each(main=(df, sink))[0]

    def append_each(self, **streams: tuple[DataFrame, Sink]) -> list[StreamingQuery]:
        """Append streams to their sinks concurrently, checkpointing each under its own name."""
        for name, (df, sink) in streams.items():
            spark = df.sparkSession
            sink.create_for_appends(spark, df.schema, self._stream_id(spark, name))
        queries = []
        for name, (df, sink) in streams.items():
            with _apply_stream_settings(df.sparkSession):
                queries.append(sink.start_appending(self._writer(df, "append", name)))
        return [self._follow(query) for query in queries]

    def upsert(self, df: DataFrame, sink: Sink, keys: Sequence[str]) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation on each micro-batch."""
        sink.create_for_upserts(df.sparkSession, df.schema, keys)
        return self.each_batch(
            df, lambda changes, _: sink.upsert(changes, keys), "update"
        )

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Cache each non-empty micro-batch and pass it to `handler`, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful streaming disables adaptive query execution, but the batch handler needs it.
            with configured(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                with cached(batch_df):
                    if batch_df.count():
                        handler(batch_df, batch_id)

        with _apply_stream_settings(df.sparkSession):
            query = self._writer(df, mode, "main").foreachBatch(process_batch).start()
        return self._follow(query)

    def journal(self, batch_id: int) -> str:
        """Return the path where a job can stage a micro-batch while writing it."""
        return f"{self.checkpoint}/journal/{batch_id}"

    def _stream_id(self, spark: SparkSession, name: str) -> str:
        """Get or create the stream ID in the checkpoint. A reset checkpoint gets a new ID."""
        path = f"{self.checkpoint}/{name}/stream_id"
        if not filesystem.exists(spark, path):
            filesystem.write_text(spark, path, new_name("stream"))
        return filesystem.read_text(spark, path)

    def _writer(self, df: DataFrame, mode: str, name: str) -> DataStreamWriter:
        writer = df.writeStream.outputMode(mode).trigger(**self._trigger())
        return writer.option("checkpointLocation", f"{self.checkpoint}/{name}")

    @abstractmethod
    def _trigger(self) -> dict[str, object]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""

    @abstractmethod
    def _follow(self, query: StreamingQuery) -> StreamingQuery:
        """Return a newly started query, first awaiting termination if the mode requires it."""


@dataclass(frozen=True)
class LiveRun(Run):
    """Run continuously, writing results and checkpointing once per `interval`.

    A window closes once event time passes its end by the job's allowed lateness. Messages for a
    closed window are dropped. Jobs return the running query without blocking.
    """

    interval: str = "10 seconds"

    def _trigger(self) -> dict[str, object]:
        return {"processingTime": self.interval}

    def _follow(self, query: StreamingQuery) -> StreamingQuery:
        return query


@dataclass(frozen=True)
class BacklogRun(Run):
    """Process all available messages without treating any as late, and block until done.

    A `final` run marks the end of input, so jobs that emit only closed windows flush all windows.
    Otherwise, pending windows stay open for a later live or backlog run.
    """

    final: bool = True

    def _trigger(self) -> dict[str, object]:
        return {"availableNow": True}

    def _follow(self, query: StreamingQuery) -> StreamingQuery:
        query.awaitTermination()
        return query


def _apply_stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STREAM_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(get_fixed_partition_count(spark))
    return configured(spark, settings)
