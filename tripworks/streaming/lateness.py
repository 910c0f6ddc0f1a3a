"""Per-message metrics for the late events that a streaming consumer would drop.

Spark advances its watermark only between micro-batches, so the events it drops depend on batch
boundaries. This job instead checks each message against a watermark based on all earlier messages.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripworks.operators.combine import join_aggregate
from tripworks.operators.running import id_buckets, with_running_aggregate
from tripworks.schemas import TIMESTAMP_TYPE, Columns, to_ddl
from tripworks.sources.scratch import cached, written_ahead
from tripworks.streaming.messages import EVENT_COLUMNS, decode
from tripworks.streaming.runs import Run
from tripworks.streaming.sinks import TableSink
from tripworks.streaming.topics import Topic
from tripworks.streaming.windows import EVENT_TIME, UTC_CLOCK, with_event_time

KEY_COLUMNS = ("event_hour", "test_data")
COUNT_COLUMNS = ("num_hits", "late_hits")

# The last two columns store the job's state: the maximum event time and message ID per group.
_COLUMNS: Columns = {
    "event_hour": TIMESTAMP_TYPE,
    "test_data": "int",
    "num_hits": "bigint",
    "late_hits": "bigint",
    "latest_micros": "bigint",
    "last_msg_id": "bigint",
}


def count_late_events(
    spark: SparkSession,
    topic: Topic,
    sink: TableSink,
    run: Run,
    size: str = "1 minute",
    allowed_lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Maintain on-time and late event counts per window and `test_data` value.

    An event is late if an earlier message's event time is at least `allowed_lateness` past the end
    of the event's window. The maximum event time is stored with the counts, so a single write
    updates both.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = sink.latest_rows(batch_df.sparkSession)
        prior_max_micros = existing_df.agg(F.max("latest_micros")).first()[0]
        with cached(
            _count_batch(batch_df, prior_max_micros, size, allowed_lateness)
        ) as counts_df:
            totals_df = _merge_counts(counts_df, sink.rows_near(counts_df, KEY_COLUMNS))
            # Stage the totals first: a replay after a partial write would use a later watermark.
            with written_ahead(
                batch_df.sparkSession, run.journal(batch_id), lambda: totals_df
            ) as staged_df:
                sink.upsert(staged_df, KEY_COLUMNS)

    sink.create_for_upserts(spark, StructType.fromDDL(to_ddl(_COLUMNS)), KEY_COLUMNS)
    decoded_df = decode(run.subscribe(spark, topic), EVENT_COLUMNS)
    events_df = with_event_time(decoded_df, "event_timestamp", None, run)
    return run.each_batch(
        events_df.select("msg_id", "test_data", EVENT_TIME), process_batch
    )


def compute_delay_profile(
    events_df: DataFrame, time_col: str, thresholds: Sequence[int]
) -> DataFrame:
    """Count the events that lag an earlier message by more than each threshold, in seconds.

    Use this to estimate the data loss for a given allowed lateness before running a job.
    `events_df` must have a `msg_id` column and is scanned twice.
    """
    with_prior_max_df = _add_max_prior_event_time(
        events_df.filter(isnotnull(time_col)), col(time_col)
    )
    count_exprs = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count("*").alias("messages"),
            count_if(col("latest") - col(time_col) > timedelta(seconds=seconds)).alias(
                "beyond"
            ),
        )
        for seconds in thresholds
    ]
    return with_prior_max_df.agg(array(count_exprs).alias("counts")).select(
        inline("counts")
    )


def _count_batch(
    events_df: DataFrame,
    prior_max_micros: int | None,
    size: str,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Count a batch's on-time and late events, given the maximum event time of prior batches."""
    event_micros = unix_micros(EVENT_TIME)
    watermark = greatest(
        "latest", lit(prior_max_micros)
    ) - allowed_lateness // timedelta(microseconds=1)
    is_late = coalesce(unix_micros("window.end") <= watermark, lit(False))
    return (
        _add_max_prior_event_time(events_df, event_micros)
        .withColumn("window", window(EVENT_TIME, size))
        .groupBy(UTC_CLOCK.time("window.start").alias("event_hour"), "test_data")
        .agg(
            count_if(~is_late).alias("num_hits"),
            count_if(is_late).alias("late_hits"),
            F.max(event_micros).alias("latest_micros"),
            F.max("msg_id").alias("last_msg_id"),
        )
    )


def _add_max_prior_event_time(events_df: DataFrame, event_time: Column) -> DataFrame:
    """Add a `latest` column with the maximum event time of all preceding messages."""
    buckets = id_buckets("msg_id")
    return with_running_aggregate(
        events_df, "latest", F.max, event_time, order_by="msg_id", bands=buckets
    )


def _merge_counts(counts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add a batch's counts to the existing totals, skipping groups that already include them."""
    previous_df = existing_df.select(
        *KEY_COLUMNS, struct(*COUNT_COLUMNS, "last_msg_id").alias("before")
    )
    is_new = isnull("before") | (col("last_msg_id") > col("before.last_msg_id"))
    return (
        join_aggregate(counts_df, previous_df, KEY_COLUMNS, "left")
        .filter(is_new)
        .withColumns(
            {name: col(name) + zeroifnull(f"before.{name}") for name in COUNT_COLUMNS}
        )
        .drop("before")
    )
