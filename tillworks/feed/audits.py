"""Audit reports for the feed: delivery counts, schema drift, spelling variants and counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.records import (
    CITY_FIELDS,
    MESSAGE_ORDER,
    parse_message_records,
    parse_response_records,
)
from tillworks.functions.dates import month_start
from tillworks.functions.json_text import field_types
from tillworks.functions.money import total
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import forward_fill
from tillworks.sources.extracts import Extracts
from tillworks.sources.topics import DEFAULT_TOPIC, open_topic


def reconcile_deliveries(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the records whose fetched and delivered counts differ."""
    fetched = parse_response_records(responses).select(
        *CITY_FIELDS, F.lit(True).alias("fetched")
    )
    delivered = parse_message_records(messages).select(
        *CITY_FIELDS, F.lit(False).alias("fetched")
    )
    n_fetched = F.col("n_fetched")
    n_delivered = F.col("n_delivered")
    return (
        fetched.unionByName(delivered)
        .dropna("all", subset=list(CITY_FIELDS))
        .groupBy(*CITY_FIELDS)
        .agg(
            F.count_if("fetched").alias("n_fetched"),
            F.count_if(~F.col("fetched")).alias("n_delivered"),
        )
        .filter(n_fetched != n_delivered)
        .withColumn(
            "verdict", F.when(n_delivered < n_fetched, "lost").otherwise("extra")
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count messages per field name and JSON type, with first and last seen timestamps.

    Only well-formed JSON objects are included.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    is_declared = F.col("field_name").isin(*CITY_FIELDS).alias("declared")
    return (
        messages.select("msg_ts", F.inline(field_types(text)))
        .groupBy("field_name", "json_type", is_declared)
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )


def compute_monthly_increments(messages: DataFrame) -> DataFrame:
    """Compute the number of new measurements per city and month.

    A record's increment is its count minus the city's previous count. A decrease is treated as a
    counter reset, in which case the increment is the full count.
    """
    city_key = ["country", "city"]
    count = F.col("count")
    previous = F.col("previous")
    readings = (
        parse_message_records(messages).dropna(subset=city_key).filter(count >= 0)
    )
    readings = readings.select(*city_key, *MESSAGE_ORDER, "count")
    is_reset = count < previous
    return (
        forward_fill(readings, city_key, MESSAGE_ORDER, count, "previous")
        .groupBy(*city_key, month_start("msg_ts").alias("month"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_reset).alias("n_resets"),
            total(F.when(is_reset, count).otherwise(count - previous)).alias("gained"),
        )
    )


def find_spelling_variants(messages: DataFrame) -> DataFrame:
    """Find case, accent and whitespace variants of each city's most common spelling."""
    normalized_city = F.trim(F.regexp_replace("city", r"[\s\p{Z}]+", " "))
    join_keys = ["country", "folded"]
    spellings = (
        parse_message_records(messages)
        .dropna(subset=["country", "city"])
        .groupBy("country", "city")
        .agg(F.count("*").alias("n_records"))
        .withColumn("folded", F.collate(normalized_city, "UNICODE_CI_AI"))
    )
    most_common = F.min_by("city", F.struct(-F.col("n_records"), "city"))
    canonical = spellings.groupBy(*join_keys).agg(most_common.alias("usual_name"))
    variants = lookup(spellings, canonical, join_keys).filter(
        F.col("city") != F.col("usual_name")
    )
    return variants.select("country", "city", "usual_name", "n_records")


def feed_delivery_audit(
    spark: SparkSession,
    source_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Reconcile fetched records against the topic and report count mismatches.

    Messages have no key, so records are compared by their four declared fields. The `verdict` is
    'lost' for too few deliveries and 'extra' for too many.
    """
    responses = Extracts(spark, source_dir)["api_responses"]
    return reconcile_deliveries(
        responses, open_topic(source_dir, topic, brokers).read(spark)
    )


def feed_schema_drift(
    spark: SparkSession,
    source_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Count every field name and JSON type in the topic, with first and last seen timestamps.

    Ingestion silently drops undeclared fields and nulls mistyped ones. This report shows how often
    that happens and when the producer's schema changed.
    """
    return profile_fields(open_topic(source_dir, topic, brokers).read(spark))


def city_count_growth(
    spark: SparkSession,
    source_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Compute how many measurements each city added per month.

    The feed only sends a running total, which occasionally resets to zero. `n_resets` counts
    those resets.
    """
    return compute_monthly_increments(
        open_topic(source_dir, topic, brokers).read(spark)
    )


def city_name_variants(
    spark: SparkSession,
    source_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Map each spelling variant of a city to its canonical name so its records can be merged."""
    return find_spelling_variants(open_topic(source_dir, topic, brokers).read(spark))
