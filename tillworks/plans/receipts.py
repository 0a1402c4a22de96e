"""Shared POS receipt transformations: deduplicate headers and lines, and add dates and amounts.

These functions take raw extracts. Filter an extract before passing it in, so that the predicate is
pushed down to the scan.

Lines are by far the largest extract. They are normally shuffled once, by `transaction_id`, and that
partitioning is reused for deduplication, the header join and basket aggregation. If sampling finds
a hot key, they are first partitioned by line key instead to avoid skew. The same sample determines
the partition count for the shuffle by `transaction_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start
from tillworks.functions.money import line_gross, line_net
from tillworks.operators.joins import lookup, probably_among
from tillworks.operators.skew import (
    repartition_by_size,
    estimate_row_count,
    has_hot_key,
)
from tillworks.operators.versions import drop_exact_duplicates, drop_copies_by_group

LINE_KEY = ("transaction_id", "line_number")


def with_business_date(headers: DataFrame) -> DataFrame:
    """Add `business_date` and `month`, derived from the POS sale time, never the posting time."""
    return headers.withColumns(
        {"business_date": F.to_date("sold_at"), "month": month_start("sold_at")}
    )


def deduplicate_headers(pos_transactions: DataFrame) -> DataFrame:
    """Deduplicate headers and add `business_date` and `month`."""
    return with_business_date(
        drop_exact_duplicates(pos_transactions, ["transaction_id"])
    )


def filter_card_visits(pos_transactions: DataFrame) -> DataFrame:
    """Return the raw headers with non-null `customer_id` and `sold_at`."""
    return pos_transactions.dropna(subset=["customer_id", "sold_at"])


def count_daily_traffic(pos_transactions: DataFrame) -> DataFrame:
    """Count transactions per outlet and day, omitting days with no transactions."""
    return (
        deduplicate_headers(pos_transactions.dropna(subset=["outlet_id", "sold_at"]))
        .groupBy("outlet_id", "business_date")
        .agg(F.count("*").alias("n_transactions"))
    )


def prefilter_by_receipts(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """Drop nearly all rows whose `transaction_id` is not in `receipts`, before any shuffle.

    A job for one retailer or a few days still scans the other lines but avoids shuffling them.
    """
    return probably_among(df, receipts, "transaction_id")


def deduplicate_lines(pos_lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add `units`, `gross_sales` and `net_sales`."""
    if has_hot_key(pos_lines, "transaction_id"):
        return _with_amounts(drop_exact_duplicates(pos_lines, LINE_KEY))
    return _with_amounts(_deduplicate_by_receipt(pos_lines))


def join_headers(
    pos_lines: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Prepare lines as in `deduplicate_lines` and join them to already deduplicated headers."""
    return _with_amounts(deduplicate_and_join_headers(pos_lines, headers, how))


def deduplicate_and_join_headers(
    lines: DataFrame, headers: DataFrame, how: str
) -> DataFrame:
    """Deduplicate lines with arbitrary non-key columns and join them to deduplicated headers."""
    if has_hot_key(lines, "transaction_id"):
        return lookup(
            drop_exact_duplicates(lines, LINE_KEY), headers, "transaction_id", how
        )
    return _deduplicate_by_receipt(lines).join(headers, "transaction_id", how)


def get_sold_lines(pos_transactions: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Return deduplicated lines inner-joined to their headers."""
    headers = deduplicate_headers(pos_transactions).drop("posted_at")
    return join_headers(pos_lines.drop("posted_at"), headers)


def bought(pos_lines: DataFrame) -> DataFrame:
    """Filter to purchase lines: positive quantity (no returns) and non-null `item_id`."""
    return pos_lines.filter((F.col("quantity") > 0) & F.col("item_id").isNotNull())


def get_purchases(
    pos_transactions: DataFrame, pos_lines: DataFrame, *required: str
) -> DataFrame:
    """Return purchase lines joined to headers with non-null `sold_at` and `required` columns."""
    return get_sold_lines(
        pos_transactions.dropna(subset=["sold_at", *required]), bought(pos_lines)
    )


def _deduplicate_by_receipt(lines: DataFrame) -> DataFrame:
    repartitioned = repartition_by_size(
        lines, estimate_row_count(lines, "transaction_id"), "transaction_id"
    )
    return drop_copies_by_group(repartitioned, *LINE_KEY)


def _with_amounts(lines: DataFrame) -> DataFrame:
    units = F.col("quantity").cast("long")
    return lines.withColumns(
        {"units": units, "gross_sales": line_gross(), "net_sales": line_net()}
    )
