"""Stateful streaming views of the city feed. They never drop late data and survive restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.records import (
    CITY_FIELDS,
    CITY_RECORD_SCHEMA,
    MESSAGE_ORDER,
    parse_message_records,
)
from tillworks.functions.dates import month_start
from tillworks.functions.money import total
from tillworks.sources.tables import TableSpec
from tillworks.sources.topics import DEFAULT_TOPIC, open_topic
from tillworks.streaming.target import StreamTarget, TableUpdate

WINDOW_DAYS = 7

# Each batch rewrites only the hash buckets that contain its cities.
CITY_BUCKETS = 32

DISTINCT_RECORDS = TableSpec("distinct_records", CITY_RECORD_SCHEMA)

LATEST_CITIES = TableSpec(
    "latest_cities",
    """country STRING, city STRING, locations INT, count INT, last_ts TIMESTAMP_NTZ,
       n_messages BIGINT, bucket INT""",
    key=("country", "city"),
    partition_by=("bucket",),
)

COUNTRY_WINDOWS = TableSpec(
    "country_windows",
    """country STRING, window_start DATE, n_records BIGINT, total_locations BIGINT, max_count INT,
       month DATE""",
    key=("country", "window_start"),
    partition_by=("month",),
)


def get_latest_per_city(messages: DataFrame) -> DataFrame:
    """Return each city's latest record by producer timestamp, along with its message count."""
    latest_record = F.max(F.struct(*MESSAGE_ORDER, "locations", "count"))
    return (
        parse_message_records(messages)
        .dropna(subset=["country", "city"])
        .groupBy("country", "city")
        .agg(
            latest_record["locations"].alias("locations"),
            latest_record["count"].alias("count"),
            latest_record["msg_ts"].alias("last_ts"),
            F.count("*").alias("n_messages"),
        )
    )


def aggregate_country_windows(
    messages: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Aggregate by country over sliding windows of `days` days, one starting each midnight."""
    msg_date = F.to_date("msg_ts")
    return (
        parse_message_records(messages)
        .dropna(subset="country")
        .withColumn(
            "window_start", F.explode(F.array(*[msg_date - i for i in range(days)]))
        )
        .groupBy("country", "window_start")
        .agg(
            F.count("*").alias("n_records"),
            total("locations").alias("total_locations"),
            F.max("count").alias("max_count"),
        )
    )


def stream_city_dedup(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate the topic's city records, appending only those not seen before.

    Every crawl republishes unchanged records. Duplicates are matched on the four schema fields,
    regardless of how long ago they were first seen.
    """
    messages = open_topic(source_dir, topic, brokers).subscribe(spark)
    records = parse_message_records(messages).select(*CITY_FIELDS).dropna("all")
    target = StreamTarget(spark, target_dir, every_seconds)
    return target.accumulate(
        records, DISTINCT_RECORDS, lambda _table, new_df: TableUpdate(new_df)
    )


def stream_city_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert one row per city, keeping the record with the latest producer timestamp.

    A late-arriving message is counted but does not overwrite a newer record.
    """
    cities = get_latest_per_city(
        open_topic(source_dir, topic, brokers).subscribe(spark)
    )
    cities = cities.withColumn(
        "bucket", F.pmod(F.hash("city", "country"), F.lit(CITY_BUCKETS))
    )
    target = StreamTarget(spark, target_dir, every_seconds)
    return target.upsert(cities, LATEST_CITIES).drop("bucket")


def stream_country_windows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each country's record count and totals over seven-day sliding windows.

    A window starts each midnight, so a drop in a country's weekly volume is visible within a day.
    """
    windows = aggregate_country_windows(
        open_topic(source_dir, topic, brokers).subscribe(spark)
    )
    windows = windows.withColumn("month", month_start("window_start"))
    target = StreamTarget(spark, target_dir, every_seconds)
    return target.upsert(windows, COUNTRY_WINDOWS).drop("month")
