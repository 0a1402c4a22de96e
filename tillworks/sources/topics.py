"""Message topics backed by Kafka in production, or by a Parquet folder when there is no broker.

Both return messages with the columns topic, msg_partition, msg_offset, msg_ts and msg_value.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import to_utc_ntz
from tillworks.sources.extracts import SCHEMAS, extract_path, stream_parquet
from tillworks.sources.files import FileSystem

DEFAULT_TOPIC = "test"
EARLIEST = "earliest"

# Maximum number of messages per micro-batch when a stream processes a Kafka backlog.
BATCH_MESSAGES = 500_000_000

# Session configs with this prefix are forwarded to the Kafka connector with the prefix stripped.
OPTION_PREFIX = "spark.tillworks.topic."

# "earliest", or the first offset to read in each partition.
StartingOffsets = str | Mapping[int, int]


class Topic(Protocol):
    """Topic interface used by the feed jobs."""

    def publish(self, df: DataFrame) -> None:
        """Publish the `value` column as UTF-8 messages without keys; block until all are stored."""

    def subscribe(
        self, spark: SparkSession, starting_offsets: StartingOffsets = EARLIEST
    ) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a batch DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are forwarded."""

    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, df: DataFrame) -> None:
        messages = df.select(F.col("value").cast("binary"))
        options = {"topic": self.name, "kafka.acks": "all"} | self._connection(
            df.sparkSession
        )
        messages.write.format("kafka").options(**options).save()

    def subscribe(
        self, spark: SparkSession, starting_offsets: StartingOffsets = EARLIEST
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", BATCH_MESSAGES
        )
        return normalize_kafka_records(
            reader.options(**self.reader_options(spark, starting_offsets)).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.reader_options(spark))
        return normalize_kafka_records(reader.load())

    def reader_options(
        self, spark: SparkSession, starting_offsets: StartingOffsets = EARLIEST
    ) -> dict[str, str]:
        """Return the connector options for reading this topic from the given offsets."""
        if not isinstance(starting_offsets, str):
            starting_offsets = json.dumps({self.name: dict(starting_offsets)})
        options = {"subscribe": self.name, "startingOffsets": starting_offsets}
        return options | self._connection(spark)

    def _connection(self, spark: SparkSession) -> dict[str, str]:
        session_options = {
            key.removeprefix(OPTION_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(OPTION_PREFIX)
        }
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **session_options,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored in a Parquet file or folder, such as an export of a broker's log.

    Each publishing task writes to one topic partition, continuing from its last offset.
    """

    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None

    def publish(self, df: DataFrame) -> None:
        spark, partition, end_offsets = df.sparkSession, F.col("msg_partition"), {}
        if FileSystem(spark, self.path).exists(self.path):
            end_offsets = dict(
                self.read(spark)
                .groupBy(partition)
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
        # The generated ID holds the partition ID in its upper bits and the row index in the lower 33.
        row_index = F.monotonically_increasing_id() % 2**33
        indexed_df = df.select("value", F.spark_partition_id(), row_index)
        n_partitions = max(filter(None, end_offsets), default=0) + 1
        base_offsets = F.lit(
            [end_offsets.get(i) or 0 for i in range(n_partitions)]
        ).cast("array<long>")
        messages = indexed_df.toDF("value", "msg_partition", "position").select(
            F.lit(self.name).alias("topic"),
            partition,
            (F.zeroifnull(F.get(base_offsets, partition)) + F.col("position")).alias(
                "msg_offset"
            ),
            to_utc_ntz(F.current_timestamp()).alias("msg_ts"),
            F.col("value").cast("binary").alias("msg_value"),
        )
        messages.write.mode("append").parquet(self.path)

    def subscribe(
        self, spark: SparkSession, starting_offsets: StartingOffsets = EARLIEST
    ) -> DataFrame:
        log_df = stream_parquet(
            spark, self.path, SCHEMAS["topic_messages"], self.files_per_batch
        )
        messages = log_df.filter(F.col("topic") == self.name)
        if starting_offsets == EARLIEST:
            return messages
        if isinstance(starting_offsets, str):
            raise ValueError(f"a folder cannot be read from {starting_offsets!r}")
        for partition, offset in starting_offsets.items():
            in_partition = F.col("msg_partition").eqNullSafe(int(partition))
            messages = messages.filter(~in_partition | (F.col("msg_offset") >= offset))
        return messages

    def read(self, spark: SparkSession) -> DataFrame:
        log_df = spark.read.schema(SCHEMAS["topic_messages"]).parquet(self.path)
        return log_df.filter(F.col("topic") == self.name)


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema used by the jobs."""
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("msg_ts"),
        F.col("value").alias("msg_value"),
    )


def open_topic(log_dir: str | None, name: str, brokers: str | None = None) -> Topic:
    """Return a Kafka topic if `brokers` is set, otherwise a folder-backed topic in `log_dir`."""
    if brokers:
        return KafkaTopic(brokers, name)
    if not log_dir:
        raise ValueError("a topic needs brokers or a folder")
    return FolderTopic(extract_path(log_dir, "topic_messages"), name)
