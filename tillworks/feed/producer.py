"""Feed producer: convert API responses and typed rows to JSON messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.records import RESULTS_FIELD, message_text, explode_results
from tillworks.functions.json_text import array_length, serialize_json
from tillworks.functions.money import cast_decimals_to_double
from tillworks.operators.versions import drop_exact_duplicates
from tillworks.sources.extracts import Extracts, extract_path
from tillworks.sources.files import FileSystem
from tillworks.sources.rest import Endpoint, fetch_pages
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.topics import DEFAULT_TOPIC, Topic, open_topic

_log = logging.getLogger(__name__)


def publish_results(responses: DataFrame, topic: Topic) -> None:
    """Publish each record in the responses as one message, preserving all fields and types."""
    topic.publish(explode_results(responses))


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Append fetched pages to `api_responses` in `folder`, with IDs above the current maximum."""
    spark = pages.sparkSession
    path = extract_path(folder, "api_responses")
    max_id = 0
    if FileSystem(spark, path).exists(path):
        max_id = (
            Extracts(spark, folder)["api_responses"]
            .agg(F.max("response_id"))
            .first()[0]
            or 0
        )
    response_id = (F.monotonically_increasing_id() + max_id + 1).alias("response_id")
    pages.select(response_id, "*").write.mode("append").parquet(path)


def describe_pages(pages: DataFrame) -> DataFrame:
    """Return the HTTP status, body size and record count for each fetched URL."""
    return pages.select(
        "url",
        "http_status",
        F.octet_length("body").cast("long").alias("body_bytes"),
        array_length(F.col("body"), RESULTS_FIELD).cast("long").alias("n_results"),
    )


def crawl(urls: DataFrame, endpoint: Endpoint, topic: Topic, log_dir: str) -> DataFrame:
    """Fetch the URLs, archive the responses in `log_dir` and publish their records.

    Returns a summary row per request. A failed request does not stop the others.
    """
    pages = fetch_pages(urls, endpoint)
    archive_pages(pages, log_dir)
    publish_results(pages, topic)
    if n_failed := pages.filter(~F.zeroifnull("http_status").between(200, 299)).count():
        _log.warning(
            "%d calls failed; api_responses in %s lists them", n_failed, log_dir
        )
    return describe_pages(pages)


def read_urls(spark: SparkSession, url_list: str) -> DataFrame:
    """Read URLs from a text file or directory, one per line."""
    return (
        spark.read.text(url_list)
        .select(F.trim("value").alias("url"))
        .filter("url != ''")
    )


def create_endpoint(
    spark: SparkSession, token_file: str, headers: Sequence[str] = ()
) -> Endpoint:
    """Create an endpoint with optional extra headers, each formatted as `Name: value`.

    The bearer token is read from a file to avoid exposing it on the command line.
    """
    token = FileSystem(spark, token_file).read_text(token_file).strip()
    return Endpoint(
        token, dict(map(str.strip, header.split(":", 1)) for header in headers)
    )


def serialize_rows(df: DataFrame) -> DataFrame:
    """Serialize rows to a JSON `value`, preserving nulls, numeric precision and microseconds."""
    return df.select(serialize_json(F.struct("*")).alias("value"))


def crawl_endpoint(
    spark: SparkSession,
    url_list: str,
    token_file: str,
    log_dir: str,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Fetch the URLs in a text file, publish the response records and summarize each request.

    Responses are archived in `log_dir` for audits and backfills.
    """
    urls = read_urls(spark, url_list)
    endpoint = create_endpoint(spark, token_file, headers)
    return crawl(urls, endpoint, open_topic(log_dir, topic, brokers), log_dir)


def topic_publish(
    spark: SparkSession,
    source_dir: str,
    log_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Publish each record in the stored API responses to the topic, unmodified.

    Undeclared and mistyped fields are passed through so consumers can decide how to handle them.
    Returns the topic's messages with their field names.
    """
    destination = open_topic(log_dir or create_scratch_folder(spark), topic, brokers)
    publish_results(Extracts(spark, source_dir)["api_responses"], destination)
    messages = destination.read(spark).select("topic", message_text().alias("value"))
    field_names = F.sort_array(F.array_distinct(F.json_object_keys("value")))
    return messages.withColumn("field_names", F.array_join(field_names, ","))


def json_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip each transaction header through JSON to show that serialization is lossless.

    Spark's defaults would omit null fields and truncate timestamps to milliseconds.
    """
    headers = drop_exact_duplicates(
        Extracts(spark, source_dir)["pos_transactions"], ["transaction_id"]
    )
    parsed = F.inline(F.array(F.from_json("value", headers.schema)))
    messages = cast_decimals_to_double(serialize_rows(headers).select("value", parsed))
    return messages.select(
        "transaction_id",
        "value",
        F.size(F.json_object_keys("value")).alias("n_fields"),
        *("customer_id", "sold_at", "status", "total_amount", "posted_at"),
    )
