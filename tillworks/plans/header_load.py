"""Standalone transaction header archive: full load, incremental append and monthly backfill."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import local_time
from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.operators.joins import union_all
from tillworks.operators.merge import insert_missing
from tillworks.plans.marks import highest_per_retailer, since_marks
from tillworks.plans.receipts import deduplicate_headers
from tillworks.plans.schemas import trade_table_spec
from tillworks.sources.extracts import SCHEMAS, Extracts
from tillworks.sources.scratch import materialized
from tillworks.sources.tables import Table, TableSpec

LOOKBACK_HOURS = 72

LOADED_HEADERS = trade_table_spec(
    "loaded_headers",
    f"{SCHEMAS['pos_transactions']}, business_date DATE, loaded_in_run INT",
    key=("transaction_id",),
)
HIGH_WATER_MARKS = TableSpec(
    "high_water_marks", "retail_id BIGINT, high_water_mark TIMESTAMP_NTZ"
)


class HeaderArchive:
    """Archived headers in `schema_dir`, with a `sold_at` high-water mark per retailer."""

    def __init__(self, spark: SparkSession, schema_dir: str | None = None):
        self.headers = Table(spark, LOADED_HEADERS, schema_dir)
        self.marks = Table(spark, HIGH_WATER_MARKS, schema_dir)

    def load(
        self,
        pos_transactions: DataFrame,
        run_number: int | None = None,
        lookback: timedelta = timedelta(hours=LOOKBACK_HOURS),
    ) -> None:
        """Run a full load if no high-water marks exist; otherwise append new headers.

        A full load overwrites any output from an aborted run. An append considers headers with
        `sold_at` at or after the retailer's high-water mark minus `lookback`; use `backfill` for
        older ones. The marks are updated last, so a failed run can be retried without data loss
        or duplicates.
        """
        if self.marks.exists():
            watermarks = highest_per_retailer(self.marks.read(), "high_water_mark")
            recent = since_marks(pos_transactions, "sold_at", watermarks, lookback)
            with materialized(
                self.headers.spark, _with_run_number(recent, run_number)
            ) as delta:
                insert_missing(self.headers, delta)
                self.advance_marks(delta)
        else:
            self.headers.replace(_with_run_number(pos_transactions, run_number))
            self.advance_marks(pos_transactions)

    def advance_marks(self, headers: DataFrame) -> None:
        """Advance each retailer's high-water mark to the latest `sold_at` in the loaded headers."""
        sale_times = headers.select(
            "retail_id", F.col("sold_at").alias("high_water_mark")
        )
        by_retailer = self.marks.read().unionByName(sale_times).groupBy("retail_id")
        self.marks.replace(
            by_retailer.agg(F.max("high_water_mark").alias("high_water_mark"))
        )

    def backfill(
        self, pos_transactions: DataFrame, month: date, run_number: int | None = None
    ) -> DataFrame:
        """Overwrite one month's partitions and return every month's row counts before and after."""
        first_day = month.replace(day=1)
        next_month = (first_day + timedelta(days=31)).replace(day=1)
        sold_at = F.col("sold_at")
        in_month = (sold_at >= local_time(first_day)) & (
            sold_at < local_time(next_month)
        )
        before = self.headers.read().select(
            "retail_id", "month", F.lit(False).alias("is_after")
        )
        month_headers = _with_run_number(pos_transactions.filter(in_month), run_number)
        after = self.headers.replace(month_headers, [{"month": first_day}]).read()
        return (
            union_all([before, after.withColumn("is_after", F.lit(True))])
            .groupBy("retail_id", "month")
            .agg(
                F.count_if(~F.col("is_after")).alias("rows_before"),
                F.count_if("is_after").alias("rows_after"),
                total("total_amount").alias("total_amount"),
            )
        )

    def summary(self) -> DataFrame:
        """Return row counts and total amounts per retailer and month, with the high-water mark."""
        return (
            self.headers.read()
            .groupBy("retail_id", "month")
            .agg(
                F.count("*").alias("n_rows"),
                total("total_amount").alias("total_amount"),
            )
            .join(self.marks.read(), "retail_id", "left")
        )


def load_headers(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str,
    run_number: int | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Append a source batch's new headers to the archive, creating the archive if needed.

    Returns the stored row count and total amount per retailer and month, with the retailer's
    high-water mark.
    """
    archive = HeaderArchive(spark, schema_dir)
    pos_transactions = Extracts(spark, source_dir)["pos_transactions"]
    archive.load(pos_transactions, run_number, timedelta(hours=lookback_hours))
    return cast_decimals_to_double(archive.summary())


def backfill_month(
    spark: SparkSession, source_dir: str, schema_dir: str, month: date
) -> DataFrame:
    """Rebuild one month of the archive to capture late-arriving rows outside the lookback window.

    Returns the row counts before and after the backfill for every stored month.
    """
    pos_transactions = Extracts(spark, source_dir)["pos_transactions"]
    return cast_decimals_to_double(
        HeaderArchive(spark, schema_dir).backfill(pos_transactions, month)
    )


def _with_run_number(pos_transactions: DataFrame, run_number: int | None) -> DataFrame:
    return deduplicate_headers(pos_transactions).withColumn(
        "loaded_in_run", F.lit(run_number)
    )
