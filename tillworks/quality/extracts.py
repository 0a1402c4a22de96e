"""Constraint checks and column profiling on the raw extracts, without deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.operators.constraints import (
    Check,
    ForeignKey,
    Rule,
    Unique,
    count_violations,
    not_null,
)
from tillworks.operators.joins import union_all
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import TableSpec, store

EXTRACT_RULES = (
    Unique("transaction_pk", "pos_transactions", ("transaction_id",)),
    ForeignKey("transaction_retailer_fk", "pos_transactions", "retail_id", "retailers"),
    ForeignKey(
        "transaction_outlet_fk", "pos_transactions", "outlet_id", "outlet_records"
    ),
    not_null("sold_at_not_null", "pos_transactions", "sold_at"),
    Check("posted_after_sold", "pos_transactions", "posted_at >= sold_at"),
    Unique("line_pk", "pos_lines", ("transaction_id", "line_number")),
    ForeignKey(
        "line_transaction_fk", "pos_lines", "transaction_id", "pos_transactions"
    ),
    ForeignKey("line_item_fk", "pos_lines", "item_id", "item_records"),
    Check("price_not_negative", "pos_lines", "unit_price >= 0"),
    ForeignKey(
        "item_manufacturer_fk",
        "item_records",
        "manufacturer_id",
        "manufacturer_records",
    ),
)

CONSTRAINT_REPORT = TableSpec(
    "constraint_report", "rule_name STRING, n_checked BIGINT, n_violations BIGINT"
)

PROFILED_EXTRACTS = ("pos_transactions", "pos_lines", "item_records")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for each column.

    Each column is scanned separately in its native type. With a columnar format this amounts to one
    full table scan, and partial aggregation counts most values before the shuffle.
    """

    def profile_column(column_name: str) -> DataFrame:
        is_not_null = F.col("value").isNotNull()
        count = F.col("count")
        frequencies = df.groupBy(F.col(column_name).alias("value")).count()
        return frequencies.agg(
            F.lit(column_name).alias("column_name"),
            total(count).alias("n_rows"),
            total(F.when(~is_not_null, count)).alias("n_nulls"),
            F.count_if(is_not_null).alias("n_distinct"),
            F.zeroifnull(F.max(F.when(is_not_null, count))).alias("top_count"),
        )

    return union_all(map(profile_column, df.columns))


def constraint_check(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    rules: Sequence[Rule] = EXTRACT_RULES,
) -> DataFrame:
    """Validate a delivery against unique, foreign key and check constraints before loading.

    The stored report has one row per rule, with counts of checked rows and violations. Violations
    do not raise an exception.
    """
    report = count_violations(Extracts(spark, source_dir), rules)
    return store(report, CONSTRAINT_REPORT, schema_dir)


def source_profile(
    spark: SparkSession, source_dir: str, extracts: Sequence[str] = PROFILED_EXTRACTS
) -> DataFrame:
    """Profile each column of a delivery with null, distinct and most-frequent-value counts.

    A `top_count` close to `n_rows` reveals a hot key before it causes skew in a job.
    """
    source = Extracts(spark, source_dir)
    return union_all(
        profile_columns(source[name]).select(F.lit(name).alias("table_name"), "*")
        for name in extracts
    )
