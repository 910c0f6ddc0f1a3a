"""Topics: sequences of (`msg_id`, `payload`) messages whose IDs increase in arrival order."""

import json
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tripworks.schemas import MESSAGE_COLUMNS, to_ddl
from tripworks.sources import filesystem, scratch
from tripworks.sources.dataset import get_table_path

EARLIEST = "earliest"
LATEST = "latest"

FILES_PER_BATCH = 256

# Moved files keep their modification time, and by default Spark ignores files over a week old.
UNLIMITED_FILE_AGE = "100000d"


class Topic(ABC):
    """Interface for publishing and consuming messages."""

    @abstractmethod
    def exceeds_one_batch(self, spark: SparkSession) -> bool:
        """Return whether the available messages might span more than one micro-batch."""

    def extent(self, spark: SparkSession) -> list[int | None]:
        """Return the message count and maximum ID, which can be used to detect new messages."""
        return list(self.read(spark).agg(count("*"), F.max("msg_id")).first())

    @abstractmethod
    def publish(self, payloads: DataFrame) -> None:
        """Publish each `payload` as a message, blocking until all are delivered."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far without committing an offset."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, starting_offset: str, checkpoint: str
    ) -> DataFrame:
        """Subscribe from the `earliest` offset, or the `latest` as of the job's first start."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files instead of a broker. Supports one publisher at a time."""

    path: str
    files_per_batch: int | None = FILES_PER_BATCH

    def exceeds_one_batch(self, spark: SparkSession) -> bool:
        return len(self.read(spark).inputFiles()) > (self.files_per_batch or math.inf)

    def publish(self, payloads: DataFrame) -> None:
        filesystem.make_folder(payloads.sparkSession, self.path)
        first_id = (self._last_id(payloads.sparkSession) or 0) + 1
        msg_id = monotonically_increasing_id() + first_id
        self._deliver(payloads.select(msg_id.alias("msg_id"), "payload"))

    def replay(self, messages: DataFrame) -> None:
        """Publish stored messages with their original IDs, which must exceed all existing IDs."""
        filesystem.make_folder(messages.sparkSession, self.path)
        self._deliver(
            messages.repartitionByRange("msg_id").sortWithinPartitions("msg_id")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def stream(
        self, spark: SparkSession, starting_offset: str, checkpoint: str
    ) -> DataFrame:
        if not filesystem.exists(spark, self.path):
            raise FileNotFoundError(f"there is no topic {self.path}")
        reader = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so the path can be either a directory or a single file.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        messages = reader.parquet(f"{parent}{slash}{{{name}}}")
        if starting_offset == EARLIEST:
            return messages
        offset_path = f"{checkpoint}/start_after"
        if not filesystem.exists(spark, offset_path):
            filesystem.write_text(spark, offset_path, json.dumps(self._last_id(spark)))
        last_skipped_id = json.loads(filesystem.read_text(spark, offset_path))
        return (
            messages
            if last_skipped_id is None
            else messages.filter(col("msg_id") > last_skipped_id)
        )

    def _last_id(self, spark: SparkSession) -> int | None:
        return self.extent(spark)[1]

    def _deliver(self, messages: DataFrame) -> None:
        """Write files to a hidden staging directory, then move them into the topic in ID order.

        Spark's file source reads in modification time order, so files get increasing timestamps.
        """
        spark = messages.sparkSession
        staging_dir = scratch.generate_temp_path(spark, "delivery", inside=self.path)
        messages.write.parquet(staging_dir)
        existing_mtimes = [
            entry.modified_millis for entry in filesystem.list_folder(spark, self.path)
        ]
        base_mtime = max([time.time_ns() // 1_000_000, *existing_mtimes])
        for i, part_file in enumerate(
            filesystem.list_folder(spark, staging_dir), start=1
        ):
            filesystem.set_modification_time(spark, part_file.path, base_mtime + i)
            filesystem.rename(
                spark, part_file.path, f"{self.path}/{base_mtime + i}-{part_file.name}"
            )
        scratch.delete_temp_path(spark, staging_dir)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath.

    Offsets serve as message IDs, so jobs that depend on arrival order need a single partition.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def exceeds_one_batch(self, spark: SparkSession) -> bool:
        return self.messages_per_batch is not None

    def publish(self, payloads: DataFrame) -> None:
        values = payloads.select(col("payload").alias("value"))
        values.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _decode_kafka_records(
            spark.read.load(format="kafka", subscribe=self.name, **self._connection())
        )

    def stream(
        self, spark: SparkSession, starting_offset: str, checkpoint: str
    ) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_offset,
            **self._connection(),
        }
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return _decode_kafka_records(spark.readStream.load(format="kafka", **options))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_stored_topic(data_dir: str, name: str) -> FolderTopic:
    """Open a dataset's message table as a topic without copying it.

    The files may not be in arrival order. Use `replay_to_topic` for jobs that depend on ordering.
    """
    return FolderTopic(get_table_path(data_dir, name))


def replay_to_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Replay a dataset's message table to a temporary topic in message ID order."""
    topic = FolderTopic(scratch.generate_temp_path(spark, "topic"))
    topic.replay(open_stored_topic(data_dir, name).read(spark))
    return topic


def _decode_kafka_records(records: DataFrame) -> DataFrame:
    return records.select("offset", col("value").cast("string")).toDF(*MESSAGE_COLUMNS)
