"""City record schema and parsers for topic messages and API responses.

Parsing is permissive: missing or mistyped fields become null, anything other than a JSON object
yields four nulls, and no rows are dropped. The same functions work in batch and streaming queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.json_text import (
    array_elements,
    array_records,
    decode_utf8,
    is_blank,
    read_record,
)
from tillworks.sources.extracts import Extracts

# Declared fields. `locations` counts measuring sites; `count` is the running total of measurements.
CITY_FIELDS = {
    "city": "string",
    "country": "string",
    "locations": "int",
    "count": "int",
}
CITY_RECORD_SCHEMA = (
    f"STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in CITY_FIELDS.items())}>"
)

RESULTS_FIELD = "results"
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_ts", "msg_partition", "msg_offset")


def message_text() -> Column:
    """Decode the message value as UTF-8 text."""
    return decode_utf8(F.col("msg_value"))


def parse_record(text: Column) -> Column:
    """Parse JSON text into a city record. The struct itself is null only for blank text."""
    empty_record = F.struct(*[F.lit(None) for _ in CITY_FIELDS]).cast(
        CITY_RECORD_SCHEMA
    )
    return F.when(
        ~is_blank(text), F.coalesce(read_record(text, CITY_RECORD_SCHEMA), empty_record)
    )


def with_record_fields(df: DataFrame, text: Column) -> DataFrame:
    """Parse `text` and add the four city record fields as columns."""
    # Using a generator prevents downstream filters from re-parsing the text for each field.
    return df.select("*", F.inline(F.array(read_record(text, CITY_RECORD_SCHEMA))))


def parse_message_records(messages: DataFrame) -> DataFrame:
    """Replace each message's raw value with its parsed record fields."""
    return with_record_fields(messages, message_text()).drop("msg_value")


def explode_results(responses: DataFrame) -> DataFrame:
    """Explode each response body's results array into rows with a `position` and JSON `value`.

    Bodies that are null, malformed or missing the array produce no rows.
    """
    elements = F.posexplode(array_elements(F.col("body"), RESULTS_FIELD))
    return responses.select("*", elements.alias("position", "value")).drop("body")


def parse_response_records(responses: DataFrame) -> DataFrame:
    """Parse city records from API responses, keeping the response columns and array position."""
    records = F.posexplode(
        array_records(F.col("body"), RESULTS_FIELD, CITY_RECORD_SCHEMA)
    )
    exploded = responses.select("*", records.alias("position", "record"))
    return exploded.select("*", "record.*").drop("body", "record")


def payload_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode every message in the broker log as text, flagging invalid UTF-8."""
    return Extracts(spark, source_dir)["topic_messages"].select(
        *MESSAGE_KEY,
        message_text().alias("json"),
        F.is_valid_utf8(F.col("msg_value").cast("string")).alias("valid_utf8"),
    )


def json_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how the landing stream parses each logged message, for debugging the feed.

    All topics are included. `data_is_null` distinguishes blank messages from unparseable ones.
    """
    messages = Extracts(spark, source_dir)["topic_messages"]
    decoded = messages.select(*MESSAGE_KEY, message_text().alias("json"))
    parsed = with_record_fields(decoded, F.col("json"))
    return parsed.withColumn("data_is_null", is_blank(F.col("json")))


def json_results_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read city records directly from stored API responses, bypassing the topic.

    `response_id` and `position` identify each record's source. Duplicates are kept.
    """
    records = parse_response_records(Extracts(spark, source_dir)["api_responses"])
    return records.select("response_id", "position", "fetched_at", *CITY_FIELDS)
