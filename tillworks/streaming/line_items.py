"""Join the line and header streams regardless of arrival order.

Spark's stream-stream join must either evict rows behind a watermark, losing matches for late
data, or keep every line in its state store indefinitely. This module buffers rows in Parquet
instead, partitioned by posting week. Each batch reads only the weeks and ID range relevant to its
rows, however late they are, and uses regular batch joins that Spark can rebalance.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import week_start
from tillworks.functions.money import line_net, cast_decimals_to_double
from tillworks.operators.joins import anti_join, union_all, build_range_filter
from tillworks.operators.merge import insert_missing
from tillworks.operators.versions import drop_exact_duplicates
from tillworks.plans.receipts import LINE_KEY, deduplicate_and_join_headers
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import Table, TableSpec
from tillworks.streaming.target import StreamTarget

JOIN_WINDOW = timedelta(hours=24)

_HEADER_COLUMNS = ("retail_id", "outlet_id", "business_date")
_LINE_COLUMNS = (*LINE_KEY, "item_id", "net_sales", "posted_at", "week")

SEEN_HEADERS = TableSpec(
    "seen_headers",
    """transaction_id BIGINT, retail_id BIGINT, outlet_id BIGINT, business_date DATE,
       posted_at TIMESTAMP_NTZ, week DATE""",
    key=("transaction_id",),
    partition_by=("week",),
)

# Joined lines are append-only. One commit adds them and removes them from the waiting partitions.
STREAMED_LINES = TableSpec(
    "line_items",
    """transaction_id BIGINT, line_number INT, retail_id BIGINT, outlet_id BIGINT,
       business_date DATE, item_id BIGINT, net_sales DECIMAL(22,2), posted_at TIMESTAMP_NTZ,
       waiting BOOLEAN, week DATE""",
    key=LINE_KEY,
    partition_by=("waiting", "week"),
)


def union_headers_and_lines(
    pos_transactions: DataFrame, pos_lines: DataFrame
) -> DataFrame:
    """Union headers and lines into one stream. Header rows have a null `line_number`."""
    headers = pos_transactions.withColumn("business_date", F.to_date("sold_at"))
    streams = [
        headers.select("transaction_id", *_HEADER_COLUMNS, "posted_at"),
        pos_lines.select(
            *LINE_KEY, "item_id", line_net().alias("net_sales"), "posted_at"
        ),
    ]
    return union_all(streams).withColumn("week", week_start("posted_at"))


class LineItemJoin:
    """Joins each line to its header if they were posted within `JOIN_WINDOW` of each other."""

    def __init__(self, spark: SparkSession, folder: str):
        self._headers = Table(spark, SEEN_HEADERS, folder)
        self._lines = Table(spark, STREAMED_LINES, folder)

    def add(self, batch_df: DataFrame) -> None:
        """Process a batch from `union_headers_and_lines`. Duplicates and replays have no effect."""
        posted_at = F.col("posted_at")
        join_window = F.lit(JOIN_WINDOW)
        posted_dates = batch_df.select(F.to_date(posted_at).alias("day")).distinct()
        candidate_weeks = F.array(
            *[week_start(F.col("day") + n * JOIN_WINDOW.days) for n in (-1, 1)]
        )
        weeks = self._headers.partitions_of(
            posted_dates.select(F.explode(candidate_weeks).alias("week"))
        )
        waiting_partitions, joined_partitions = (
            [week | {"waiting": flag} for week in weeks] for flag in (True, False)
        )
        in_id_range = build_range_filter(batch_df, "transaction_id")
        is_header = F.col("line_number").isNull()

        new_headers = drop_exact_duplicates(
            batch_df.filter(is_header), ["transaction_id"]
        )
        insert_missing(self._headers, new_headers, weeks)
        headers = self._headers.read(weeks).filter(in_id_range)
        headers = headers.select(
            "transaction_id", *_HEADER_COLUMNS, posted_at.alias("header_posted")
        )

        lines = union_all(
            [batch_df.filter(~is_header), self._lines.read(waiting_partitions)]
        ).select(*_LINE_COLUMNS)
        emitted_lines = self._lines.read(joined_partitions).filter(in_id_range)
        joined_df = anti_join(
            deduplicate_and_join_headers(lines, headers, "left"),
            emitted_lines,
            LINE_KEY,
        )
        joined_df = joined_df.withColumn("waiting", F.col("header_posted").isNull())
        in_window = F.col("header_posted").between(
            posted_at - join_window, posted_at + join_window
        )
        self._lines.replace(
            joined_df.filter(F.col("waiting") | in_window), waiting_partitions
        )

    def line_items(self) -> DataFrame:
        """Return all lines joined so far."""
        joined_df = self._lines.read([{"waiting": False}])
        return joined_df.select(*LINE_KEY, *_HEADER_COLUMNS, "item_id", "net_sales")


def stream_line_items(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append each streamed line as soon as both it and its header have arrived.

    The two must have been posted within a day of each other. Lines outside this window are left to
    the warehouse load.
    """
    source = Extracts(spark, source_dir)
    target = StreamTarget(spark, target_dir, every_seconds)
    line_item_join = LineItemJoin(spark, target.folder)
    combined_df = union_headers_and_lines(
        source.stream("pos_transactions"), source.stream("pos_lines")
    )
    target.for_each_batch(combined_df, line_item_join.add)
    return cast_decimals_to_double(line_item_join.line_items())
