"""Topics of keyless JSON messages, backed by Kafka or a Parquet log."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbon_strata.functions.periods import (
    to_utc_timestamp_ntz,
    timestamp_literal,
    utc_now,
)
from carbon_strata.schemas import MESSAGE
from carbon_strata.sources.folders import VersionedFolder, exists, is_file, qualify_path

_OFFSET_BITS = 47

# By default, limit each trigger to a few minutes of work so progress through a large backlog is checkpointed.
TRIGGER_BYTES_PER_CORE = 1024**3
TRIGGER_MESSAGES_PER_CORE = 20_000_000


class Topic(Protocol):
    """Interface for publishing payloads and reading them back with the ``MESSAGE`` schema."""

    def publish(self, payloads_df: DataFrame, producer: str) -> None:
        """Publish each row's ``payload`` as one message."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest."""

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Return a batch DataFrame of all messages currently in the topic."""

    def address(self, spark: SparkSession) -> str:
        """Return the topic's unique identifier."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or folder. Each publish is atomic.

    ``options`` are Spark file stream source options, such as ``maxBytesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, payloads_df: DataFrame, producer: str) -> None:
        """Append the payloads to the log with a shared timestamp and ids above the current maximum."""
        spark = payloads_df.sparkSession
        now = timestamp_literal(utc_now())
        messages = payloads_df.select(
            (F.monotonically_increasing_id() + self._last_id(spark) + 1).alias(
                "message_id"
            ),
            F.lit(producer).alias("producer"),
            now.alias("sent_at"),
            now.alias("arrived_at"),
            F.col("payload").cast("binary"),
        )
        VersionedFolder(spark, self.path).add(messages.write.parquet)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the log's files, oldest first."""
        reader = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", True)
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option(
                "maxBytesPerTrigger",
                TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        # The file stream source requires a directory or glob, so wrap a single file name in a glob pattern.
        folder, sep, name = self.path.rpartition("/")
        source_path = (
            f"{folder}{sep}{{{name}}}" if is_file(spark, self.path) else self.path
        )
        return reader.options(**self.options).parquet(source_path)

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read the whole log."""
        return _read_log(spark, self.path)

    def address(self, spark: SparkSession) -> str:
        """Return the log's fully qualified path."""
        return qualify_path(spark, self.path)

    def _last_id(self, spark: SparkSession) -> int:
        """Return the maximum message id, or 0 if none. Scan the full log only if the latest version has no ids."""
        if not exists(spark, self.path):
            return 0
        for path in [
            *VersionedFolder(spark, self.path).current_paths()[-1:],
            self.path,
        ]:
            (max_id,) = _read_log(spark, path).agg(F.max("message_id")).first()
            if max_id is not None:
                return max_id
        return 0


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE).parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through unchanged."""

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads_df: DataFrame, producer: str) -> None:
        """Publish the payloads from the executors. Delivery is at-least-once: task retries may create duplicates."""
        records_df = to_kafka_records(payloads_df, producer)
        records_df.write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest offsets."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self._read_options(spark)).load()
        )

    def backlog(self, spark: SparkSession) -> DataFrame:
        """Read the topic from its earliest to its latest offsets."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._read_options(spark)).load()
        )

    def address(self, spark: SparkSession) -> str:
        """Return an identifier based on the topic name. The broker list is excluded because it may change."""
        return f"kafka:{self.name}"

    def _read_options(self, spark: SparkSession) -> dict[str, str]:
        # Use minPartitions to read and decode with one task per core, even if the topic has few partitions.
        num_cores = spark.sparkContext.defaultParallelism
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders="true",
            minPartitions=str(num_cores),
            maxOffsetsPerTrigger=str(TRIGGER_MESSAGES_PER_CORE * num_cores),
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }


def to_kafka_records(payloads_df: DataFrame, producer: str) -> DataFrame:
    """Convert payloads to keyless Kafka records with ``producer`` and ``sent_at`` headers."""
    headers = [
        F.struct(F.lit(key).alias("key"), F.lit(value).cast("binary").alias("value"))
        for key, value in {
            "producer": producer,
            "sent_at": utc_now().isoformat(),
        }.items()
    ]
    return payloads_df.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The record timestamp becomes ``arrived_at``; missing headers become null."""

    def get_header(key: str) -> Column:
        return F.get(F.filter("headers", lambda entry: entry["key"] == key), 0)[
            "value"
        ].cast("string")

    return records_df.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        get_header("producer").alias("producer"),
        get_header("sent_at").try_cast("timestamp_ntz").alias("sent_at"),
        to_utc_timestamp_ntz(F.col("timestamp")).alias("arrived_at"),
        F.col("value").alias("payload"),
    )
