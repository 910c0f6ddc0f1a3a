"""Tests for streaming jobs across batch boundaries, restarts and replays, using synthetic data."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.builders import (
    NOON,
    seconds_after_noon,
    collect_row_counts,
    csv_line,
    write_monthly_file,
    messages,
    values,
)
from tripworks.ingest.trip_table import TripTable
from tripworks.models.zones import read_zones
from tripworks.schemas import GREEN, YELLOW
from tripworks.session import configured
from tripworks.sources import catalog
from tripworks.sources.jdbc import get_default_database
from tripworks.streaming import sql
from tripworks.streaming.arrivals import load_arriving_files
from tripworks.streaming.lateness import count_late_events
from tripworks.streaming.messages import EVENT_COLUMNS
from tripworks.streaming.runs import BacklogRun
from tripworks.streaming.sinks import CheckpointError, DatabaseSink, TableSink
from tripworks.streaming.topics import FILES_PER_BATCH, LATEST, FolderTopic, KafkaTopic

NOON_MILLIS = 1_610_712_000_000


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic", files_per_batch=1)


@pytest.fixture
def backlog(tmp_path):
    return BacklogRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def table(database):
    return TableSink(f"{database}.results")


@pytest.fixture(params=["table", "database"])
def sink(request, spark, table):
    return (
        table
        if request.param == "table"
        else DatabaseSink(get_default_database(spark), "results")
    )


def event(offset_seconds, value=1):
    return {"test_data": value, "event_timestamp": NOON_MILLIS + 1000 * offset_seconds}


def dropoff(offset_seconds):
    return {
        GREEN.dropoff: seconds_after_noon(offset_seconds),
        "PULocationID": 1,
        "DOLocationID": 2,
    }


def publish_messages(spark, topic, *payloads):
    topic.publish(messages(spark, *payloads).coalesce(1))


def test_replayed_files_are_consumed_in_id_order(spark, topic, backlog):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        topic.replay(messages(spark, *["{}"] * 80))
    batches = []
    stream = backlog.subscribe(spark, topic)
    backlog.each_batch(
        stream, lambda batch_df, _: batches.append(sorted(values(batch_df)))
    )
    assert len(batches) > 1
    assert sum(batches, []) == list(range(1, 81))


def test_large_backlog_is_committed_in_multiple_batches(spark, topic, table, backlog):
    publish_messages(spark, topic, "message")
    (file,) = Path(topic.path).glob("*.parquet")
    for i in range(FILES_PER_BATCH):
        file.with_name(f"copy-{i}.parquet").write_bytes(file.read_bytes())
    backlog.append(backlog.subscribe(spark, FolderTopic(topic.path)), table)
    assert len(list(Path(backlog.checkpoint).glob("main/commits/[0-9]*"))) == 2
    assert table.read(spark).count() == FILES_PER_BATCH + 1


def test_resumed_stream_reads_new_file_with_old_mtime(spark, topic, table, backlog):
    publish_messages(spark, topic, "first")
    backlog.append(backlog.subscribe(spark, topic), table)
    publish_messages(spark, topic, "moved in later")
    backdated_file = max(Path(topic.path).glob("*.parquet"))
    os.utime(backdated_file, (0, backdated_file.stat().st_mtime - 8 * 86_400))
    backlog.append(backlog.subscribe(spark, topic), table)
    assert collect_row_counts(table.read(spark), "payload") == {
        ("first",): 1,
        ("moved in later",): 1,
    }


def test_table_sink_rejects_second_checkpoint_before_consuming(
    spark, topic, table, tmp_path
):
    first_run, second_run = (
        BacklogRun(f"{tmp_path}/{name}") for name in ("first", "second")
    )
    publish_messages(spark, topic, "message")
    first_run.append(first_run.subscribe(spark, topic), table)
    with pytest.raises(CheckpointError, match="another checkpoint"):
        second_run.append(second_run.subscribe(spark, topic), table)
    other_sink = TableSink(f"{table.name}_again")
    second_run.append(second_run.subscribe(spark, topic), other_sink)
    assert table.read(spark).count() == other_sink.read(spark).count() == 1


def test_upsert_into_large_partition_writes_only_updated_keys(spark, table):
    day_df = spark.range(5000).selectExpr(
        f"TIMESTAMP_NTZ '{NOON}' AS at", "id", "0 AS hits"
    )
    table.create_for_upserts(spark, day_df.schema, ["at", "id"])
    table.upsert(day_df, ["at", "id"])
    original_files = set(spark.table(table.changes).inputFiles())
    table.upsert(day_df.filter("id = 7").withColumn("hits", lit(1)), ["at", "id"])
    assert original_files < set(spark.table(table.changes).inputFiles())
    assert spark.table(table.changes).count() == 5001
    assert collect_row_counts(spark.newSession().table(table.name), "hits") == {
        (0,): 4999,
        (1,): 1,
    }


def test_interrupted_segment_compaction_preserves_latest_rows(
    spark, table, monkeypatch
):
    table = replace(table, merge_at=2)
    df = spark.range(4).selectExpr(f"TIMESTAMP_NTZ '{NOON}' AS at", "id", "0 AS batch")
    table.create_for_upserts(spark, df.schema, ["at", "id"])

    def upsert_batch(batch_id):
        table.upsert(
            df.filter(df.id >= batch_id).withColumn("batch", lit(batch_id)),
            ["at", "id"],
        )

    def drop_latest_partition_then_fail(*args, original_drop=catalog.drop_partitions):
        original_drop(*args[:-1], [max(args[-1])])
        raise InterruptedError

    upsert_batch(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "drop_partitions", drop_latest_partition_then_fail)
        upsert_batch(1)
    upsert_batch(2)
    upsert_batch(3)
    assert collect_row_counts(table.read(spark), "id", "batch") == {
        (i, i): 1 for i in range(4)
    }
    assert len(catalog.list_table_partitions(spark, table.changes)) == 2


def test_table_sink_ignores_uncommitted_files(spark, topic, table, backlog):
    publish_messages(spark, topic, event(0))
    backlog.append(backlog.subscribe(spark, topic), table)
    committed_file = Path(urlparse(table.read(spark).inputFiles()[0]).path)
    committed_file.with_name("part-of-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert table.read(spark).count() == 1


def test_database_sink_append_is_idempotent_for_replayed_batches(spark):
    sink = DatabaseSink(get_default_database(spark), "results")
    df = spark.range(2)
    sink.create_for_appends(spark, df.schema, "any")
    for stream_id, batch_id in [(1, 0), (1, 0), (1, 1), (1, 1), (2, 0)]:
        sink.append(df, stream_id, batch_id)
    assert collect_row_counts(sink.read(spark)) == {(0,): 3, (1,): 3}


@pytest.mark.parametrize("job", [count_late_events])
def test_interrupted_upsert_recovers_without_data_loss(
    spark, topic, table, backlog, monkeypatch, job
):
    publish_messages(spark, topic, event(0), event(0, 2))
    job(spark, topic, table, backlog)
    publish_messages(spark, topic, event(1), event(90, 3))

    def append_last_event_then_fail(df, *args, original_append=catalog.append_table):
        original_append(df.filter("test_data = 3"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(catalog, "append_table", append_last_event_then_fail)
        job(spark, topic, table, backlog)
    job(spark, topic, table, backlog)
    assert collect_row_counts(table.read(spark), "test_data", "num_hits") == {
        (1, 2): 1,
        (2, 1): 1,
        (3, 1): 1,
    }


def test_late_events_are_not_double_counted_after_restart(
    spark, topic, table, backlog, monkeypatch
):
    publish_messages(spark, topic, event(60.999), event(59), event(61), event(59))

    def upsert_then_fail(*args, original_upsert=TableSink.upsert):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSink, "upsert", upsert_then_fail)
        count_late_events(spark, topic, table, backlog)
    count_late_events(spark, topic, table, backlog)
    counts = collect_row_counts(
        table.read(spark), "event_hour", "num_hits", "late_hits"
    )
    assert counts == {(NOON, 1, 1): 1, (seconds_after_noon(60), 2, 0): 1}


def test_arriving_files_are_loaded_once_and_in_name_order(
    spark, database, tmp_path, backlog
):
    folder = tmp_path / "files"
    trip_table = TripTable(f"{database}.trips", YELLOW)
    folder.mkdir()
    write_monthly_file(folder, YELLOW, "2021-01", csv_line(YELLOW))
    write_monthly_file(folder, YELLOW, "2021-02", b"cut")
    earliest_file = write_monthly_file(folder, YELLOW, "2021-03", csv_line(YELLOW))
    os.utime(earliest_file, (0, earliest_file.stat().st_mtime - 60))
    load_arriving_files(
        spark, str(folder), [trip_table], f"{database}.log", backlog, files_per_batch=1
    )
    backdated_file = write_monthly_file(
        folder, YELLOW, "2021-04", csv_line(YELLOW, vendorid="2")
    )
    os.utime(backdated_file, (0, NOON_MILLIS / 1000))
    load_arriving_files(spark, str(folder), [trip_table], f"{database}.log", backlog)
    log_rows = sorted(spark.table(f"{database}.log").collect())
    outcomes = [(row.status, row.rows_inserted) for row in log_rows]
    assert outcomes == [("loaded", 1), ("failed", 0), ("loaded", 0), ("loaded", 1)]


def test_repaired_file_is_loaded_on_restart(spark, database, tmp_path, backlog):
    folder = tmp_path / "files"
    trip_table = TripTable(f"{database}.trips", YELLOW)
    folder.mkdir()
    for line in (b"cut", csv_line(YELLOW)):
        write_monthly_file(folder, YELLOW, "2021-01", line)
        load_arriving_files(
            spark, str(folder), [trip_table], f"{database}.log", backlog
        )
    assert collect_row_counts(spark.table(f"{database}.log"), "status") == {
        ("failed",): 1,
        ("loaded",): 1,
    }
    assert spark.table(trip_table.name).count() == 1


@pytest.mark.usefixtures("spark")
def test_kafka_stream_uses_requested_starting_offsets():
    mock_spark = MagicMock()
    KafkaTopic("broker.example:9092", "trips", 500).stream(mock_spark, LATEST, "unused")
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "trips",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
