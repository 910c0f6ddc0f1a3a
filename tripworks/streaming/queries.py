"""Run streaming jobs over a dataset's stored messages, each writing to a temporary table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripworks.functions.amounts import cents
from tripworks.functions.times import date_of
from tripworks.ingest.trip_table import TripTable
from tripworks.models.zones import read_zones
from tripworks.operators.combine import union_all
from tripworks.operators.ranking import rank_by_count
from tripworks.schemas import GREEN, METERED_SERVICES, TIMESTAMP_TYPE, Columns
from tripworks.sources import scratch
from tripworks.sources.csv_rows import parse_strings
from tripworks.sources.dataset import TOPICS, read_table, read_trips
from tripworks.sources.jdbc import get_default_database
from tripworks.sources.trip_files import find_files, read_data_lines, restore_files
from tripworks.streaming import lateness, messages
from tripworks.streaming.arrivals import load_arriving_files
from tripworks.streaming.runs import BacklogRun
from tripworks.streaming.sinks import DatabaseSink, TableSink
from tripworks.streaming.topics import (
    FolderTopic,
    Topic,
    replay_to_topic,
    open_stored_topic,
)


def drop_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events separately for each one-minute window and value."""
    topic = replay_to_topic(spark, data_dir, "event_messages")
    counts = _run_backlog_job(spark, lateness.count_late_events, topic)
    return counts.select(*lateness.KEY_COLUMNS, *lateness.COUNT_COLUMNS)


def count_delayed_messages(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (0, 1, 5, 15, 60, 3600),
) -> DataFrame:
    """Count out-of-order messages per topic that exceed each lateness threshold, in seconds."""
    event_time_columns = {
        "event_messages": ("event_timestamp", messages.EPOCH_MILLIS),
        "green_row_messages": (GREEN.pickup, TIMESTAMP_TYPE),
        "green_trip_messages": (GREEN.dropoff, TIMESTAMP_TYPE),
    }
    profiles = []
    for topic, (time_col, data_type) in event_time_columns.items():
        events = messages.decode(
            read_table(spark, data_dir, topic), {time_col: data_type}
        )
        event_times = scratch.materialize(events.select("msg_id", time_col))
        profile = lateness.compute_delay_profile(event_times, time_col, thresholds)
        profiles.append(profile.select(lit(topic).alias("topic"), "*"))
    return union_all(profiles)


def publish_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish seven fields of each green trip, then read back and decode the messages."""
    topic = _publish_to_topic(messages.clean_trips(read_trips(spark, data_dir, GREEN)))
    return messages.decode(topic.read(spark), messages.CLEAN_TRIP_COLUMNS).drop(
        "msg_id"
    )


def publish_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green CSV rows with string fields, then read back and decode the messages."""
    files = find_files(spark, restore_files(spark, data_dir, GREEN))
    topic = _publish_to_topic(
        parse_strings(read_data_lines(spark, files).select("line"), GREEN.columns)
    )
    string_schema = dict.fromkeys(GREEN.columns, "string")
    return messages.decode(topic.read(spark), string_schema).drop("msg_id")


def count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each topic without affecting consumer offsets."""
    return union_all(
        open_stored_topic(data_dir, name)
        .read(spark)
        .agg(lit(name).alias("topic"), count("*").alias("message_count"))
        for name in TOPICS
    )


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the green and yellow CSV files into tables, then aggregate by file and pickup date."""
    database = scratch.create_temp_database(spark)
    input_dir = restore_files(spark, data_dir, *METERED_SERVICES)
    tables = [
        TripTable(f"{database}.{service.table}", service)
        for service in METERED_SERVICES
    ]
    load_arriving_files(
        spark, input_dir, tables, f"{database}.load_log", create_backlog_run(spark)
    )
    trips = union_all(
        spark.table(table.name).withColumn("pickup_date", date_of(table.service.pickup))
        for table in tables
    )
    return trips.groupBy("filename", "pickup_date").agg(
        count("*").alias("trips"), F.sum(cents("total_amount")).alias("total_amount")
    )


def create_backlog_run(spark: SparkSession) -> BacklogRun:
    """Create a backlog run with a new checkpoint in a temporary directory."""
    return BacklogRun(scratch.generate_temp_path(spark, "checkpoint"))


def _run_backlog_job(
    spark: SparkSession, job: Callable, topic: Topic, **options: object
) -> DataFrame:
    sink = TableSink(scratch.generate_temp_table_name(spark, "results"))
    job(spark, topic, sink, create_backlog_run(spark), **options)
    return sink.read(spark)


def _publish_to_topic(df: DataFrame) -> FolderTopic:
    topic = FolderTopic(scratch.generate_temp_path(df.sparkSession, "topic"))
    topic.publish(messages.encode(df))
    return topic
