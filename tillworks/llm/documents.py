"""Helpers for document tables and their row keys.

A document table has `doc_id` and `text`, plus any other columns. Ids may be null or duplicated:
each row is identified by a composite key of its id and text hash, so rows with the same key get
the same result. Null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import broadcast_if_small
from tillworks.sources.extracts import extract_path

ASCII_SPACE = r"[\x20\x09-\x0D]"
KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(extract_path(corpus_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 and replace nulls with empty strings, keeping its name."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build the composite row key. It is a struct, so joins match even when the id is null."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only `key` and `text` to avoid name collisions with an operator's internal columns."""
    return docs.select(row_key(), text_or_empty())


def anti_join_rejected(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """Drop documents whose `key` is in the materialized `rejected` table, preserving all columns."""
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    rejected_keys = broadcast_if_small(rejected.select("key"))
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")


def split_on(text: Column, separator: str) -> Column:
    """Split text on a regex character class and drop empty tokens."""
    return F.array_remove(F.split(text, f"{separator}+"), "")
