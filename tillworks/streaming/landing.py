"""Exactly-once ingestion of the city feed from a topic into Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.producer import crawl, create_endpoint, publish_results, read_urls
from tillworks.feed.records import (
    CITY_FIELDS,
    CITY_RECORD_SCHEMA,
    message_text,
    parse_record,
)
from tillworks.functions.json_text import read_record, get_field_types
from tillworks.functions.money import total
from tillworks.sources.extracts import Extracts
from tillworks.sources.rest import Endpoint
from tillworks.sources.tables import TableSpec
from tillworks.sources.topics import (
    DEFAULT_TOPIC,
    EARLIEST,
    StartingOffsets,
    Topic,
    open_topic,
)
from tillworks.streaming.target import StreamTarget

PARTITION_PROGRESS = TableSpec(
    "partition_progress",
    """msg_partition INT, n_messages BIGINT, first_offset BIGINT, last_offset BIGINT,
       n_missing BIGINT, n_bytes BIGINT, last_ts TIMESTAMP_NTZ""",
    key=("msg_partition",),
)


def land_records(topic: Topic, target: StreamTarget) -> DataFrame:
    """Append every message, valid or not, as one struct column `data` and return the table."""
    messages = topic.subscribe(target.spark)
    return target.append(messages.select(parse_record(message_text()).alias("data")))


def fetch_and_land(
    urls: DataFrame, endpoint: Endpoint, topic: Topic, target: StreamTarget
) -> DataFrame:
    """Crawl the URLs, publish to the topic, ingest new messages and return the landing table."""
    crawl(urls, endpoint, topic, target.folder)
    return land_records(topic, target)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed record as `data` and the first validation error, or 'ok', as `outcome`."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    data, field_types = F.col("data"), F.col("types")
    outcome = (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(data.isNull(), "malformed")
        .when(F.array_contains(field_types, "null"), "missing_field")
        .when(field_types != F.lit(list(CITY_FIELDS.values())), "wrong_type")
        .when((data["locations"] < 0) | (data["count"] < 0), "negative")
        .otherwise("ok")
    )
    parsed_columns = {
        "data": read_record(text, CITY_RECORD_SCHEMA),
        "types": get_field_types(text, [*CITY_FIELDS]),
    }
    return (
        messages.withColumns(parsed_columns)
        .withColumn("outcome", outcome)
        .drop("types")
    )


def summarize_partition_progress(messages: DataFrame) -> DataFrame:
    """Summarize the messages in each partition; `n_missing` counts skipped offsets."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return messages.groupBy("msg_partition").agg(
        F.count("*").alias("n_messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count("*")).alias("n_missing"),
        total(F.length("msg_value")).alias("n_bytes"),
        F.max("msg_ts").alias("last_ts"),
    )


def crawl_and_land(
    spark: SparkSession,
    url_list: str,
    token_file: str,
    target_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Run the feed end to end: fetch the URLs in a text file, then publish and ingest the records.

    `target_dir` stores the output, the checkpoint that later runs resume from, and every response
    or failure. Without `brokers`, it also stores the topic. Returns all records landed so far.
    """
    urls = read_urls(spark, url_list)
    endpoint = create_endpoint(spark, token_file, headers)
    feed_topic = open_topic(target_dir, topic, brokers)
    target = StreamTarget(spark, target_dir)
    return fetch_and_land(urls, endpoint, feed_topic, target).select("data.*")


def stream_json_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Publish stored API responses to the topic and ingest them into Parquet in one run.

    Without `brokers`, a folder in `target_dir` serves as the topic. Each run republishes all
    responses. Returns all records landed so far.
    """
    target = StreamTarget(spark, target_dir, every_seconds)
    feed_topic = open_topic(target.folder, topic, brokers)
    publish_results(Extracts(spark, source_dir)["api_responses"], feed_topic)
    return land_records(feed_topic, target).select("data.*")


def parquet_stream_sink(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append every message in a topic to Parquet as a city record, exactly once.

    Malformed and duplicate messages are also written, so the table has one row per topic
    message. Returns all records landed so far.
    """
    target = StreamTarget(spark, target_dir, every_seconds)
    landed_df = land_records(open_topic(source_dir, topic, brokers), target)
    return landed_df.select("data.*", F.col("data").isNull().alias("data_is_null"))


def stream_dead_letter(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Split a topic into valid city records and dead-letter records that keep their raw bytes.

    `outcome` holds the first validation error. The `route=valid` and `route=dead_letter` partitions
    share a sink and commit atomically, so each message is in exactly one, even across restarts.
    """
    is_valid = F.col("outcome") == "ok"
    routed_df = validate_messages(
        open_topic(source_dir, topic, brokers).subscribe(spark)
    ).withColumns(
        {
            "data": F.when(is_valid, F.col("data")),
            "msg_value": F.when(~is_valid, F.col("msg_value")),
            "route": F.when(is_valid, "valid").otherwise("dead_letter"),
        }
    )
    landed_df = StreamTarget(spark, target_dir, every_seconds).append(
        routed_df, partition_by=["route"]
    )
    return landed_df.select(
        "msg_partition", "msg_offset", "outcome", "data.city", "data.country"
    )


def topic_stream_source(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
    starting_offsets: StartingOffsets = EARLIEST,
) -> DataFrame:
    """Track the message count, byte count and offset range of each topic partition.

    A positive `n_missing` means that offsets were skipped; use `topic_offset_gaps` to locate them.
    """
    messages = open_topic(source_dir, topic, brokers).subscribe(spark, starting_offsets)
    target = StreamTarget(spark, target_dir, every_seconds)
    return target.upsert(summarize_partition_progress(messages), PARTITION_PROGRESS)
