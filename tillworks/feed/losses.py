"""Detect data loss between the endpoint and the broker, and republish missing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.records import (
    CITY_FIELDS,
    RESULTS_FIELD,
    parse_message_records,
    explode_results,
    with_record_fields,
)
from tillworks.functions.dates import week_start
from tillworks.functions.json_text import array_length
from tillworks.functions.money import total
from tillworks.operators.joins import anti_join
from tillworks.operators.ordered import forward_fill
from tillworks.sources.extracts import Extracts, extract_path
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import materialize, create_scratch_folder
from tillworks.sources.topics import DEFAULT_TOPIC, open_topic

_FAILURE_COLUMNS = ("n_timeouts", "n_refused", "n_unreadable")


def summarize_weekly_crawls(responses: DataFrame) -> DataFrame:
    """Count each week's failed requests by failure type, and the pages never fetched successfully.

    `n_records` counts each page once, using its successful response with the most records.
    """
    status = F.col("http_status")
    n_results = F.col("n_results")
    is_success = status.between(200, 299)
    failure_conditions = [status.isNull(), ~is_success, is_success & n_results.isNull()]
    return (
        responses.withColumn("n_results", array_length(F.col("body"), RESULTS_FIELD))
        .groupBy(week_start("fetched_at").alias("week_start"), "url")
        .agg(
            F.count("*").alias("n_calls"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in zip(_FAILURE_COLUMNS, failure_conditions)
            ],
            F.max(F.when(is_success, n_results)).alias("n_results"),
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_pages"),
            *[F.sum(name).alias(name) for name in ("n_calls", *_FAILURE_COLUMNS)],
            F.count_if(n_results.isNull()).alias("n_pages_missed"),
            total(n_results).alias("n_records"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the producer timestamps on either side."""
    offset = F.col("msg_offset")
    previous = F.col("previous")
    message_offsets = messages.select("msg_partition", offset, "msg_ts")
    return (
        forward_fill(
            message_offsets,
            ["msg_partition"],
            ["msg_offset"],
            F.struct(offset, "msg_ts"),
            "previous",
        )
        .select(
            "msg_partition",
            (previous["msg_offset"] + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous["msg_offset"] - 1).alias("n_missing"),
            previous["msg_ts"].alias("ts_before"),
            F.col("msg_ts").alias("ts_after"),
        )
        .filter(F.col("n_missing") > 0)
    )


def find_undelivered_records(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the fetched records missing from the topic, deduplicated, with their JSON `value`."""
    fields = list(CITY_FIELDS)
    fetched = with_record_fields(explode_results(responses), F.col("value"))
    parseable = fetched.dropna("all", subset=fields)
    records = parseable.groupBy(*fields).agg(F.max("value").alias("value"))
    return anti_join(
        records, parse_message_records(messages).select(*fields).distinct(), fields
    )


def crawl_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report request failures and missed pages for each weekly crawl."""
    return summarize_weekly_crawls(Extracts(spark, source_dir)["api_responses"])


def topic_offset_gaps(
    spark: SparkSession,
    source_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """List the offset gaps in a topic and when they occurred."""
    return find_offset_gaps(open_topic(source_dir, topic, brokers).read(spark))


def feed_gap_repair(
    spark: SparkSession,
    source_dir: str,
    log_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Republish the fetched records that never reached the topic, and return them.

    Records are sent to the brokers or to the log in `log_dir`. If neither is given, this is a dry
    run. Records that an earlier repair sent to the same destination count as delivered.
    """
    responses = Extracts(spark, source_dir)["api_responses"]
    delivered = open_topic(source_dir, topic, brokers).read(spark)
    log_dir = log_dir or create_scratch_folder(spark)
    log_path = extract_path(log_dir, "topic_messages")
    destination = open_topic(log_dir, topic, brokers)
    if not brokers and FileSystem(spark, log_path).exists(log_path):
        delivered = delivered.unionByName(destination.read(spark))
    undelivered = materialize(find_undelivered_records(responses, delivered))
    destination.publish(undelivered)
    return undelivered.drop("value")
