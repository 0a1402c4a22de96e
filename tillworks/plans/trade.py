"""Transactional tables: headers, baskets, line items and their daily aggregates.

Each job writes its table to `schema_dir`, then reads it back and returns it. With a `retail_id` it
overwrites only that retailer's partitions; otherwise it overwrites the whole table. All statuses
are included, and returns contribute negative values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.functions.text import join_with_commas, trim_to_null
from tillworks.plans import schemas
from tillworks.plans.labels import Labels
from tillworks.plans.receipts import (
    deduplicate_headers,
    deduplicate_lines,
    join_headers,
    prefilter_by_receipts,
    get_sold_lines,
    with_business_date,
)
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import Table, TableSpec

DAY_KEY = ("retail_id", "month", "business_date")
RECEIPT_KEY = ("transaction_id", "outlet_id", *DAY_KEY)


def build_transactions(pos_transactions: DataFrame) -> DataFrame:
    """Deduplicate headers, add the business date and normalize the status.

    All columns are needed here, so a full-row distinct adds no cost and avoids two sorts.
    """
    headers = with_business_date(pos_transactions.drop("posted_at").distinct())
    return headers.withColumn("status", F.lower(trim_to_null("status")))


def build_line_items(
    headers: DataFrame, pos_lines: DataFrame, labels: Labels
) -> DataFrame:
    """Deduplicate lines, join to deduplicated headers and add manufacturer and outlet names."""
    return labels.name_items(
        join_headers(pos_lines, labels.name_outlets(headers.select(*RECEIPT_KEY)))
    )


def build_baskets(headers: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Aggregate the item set and totals for each deduplicated header that has lines."""
    baskets = (
        deduplicate_lines(pos_lines).groupBy("transaction_id").agg(*_basket_contents())
    )
    return baskets.join(headers.select(*RECEIPT_KEY), "transaction_id")


def build_baskets_from_line_items(line_items: DataFrame) -> DataFrame:
    """Build the same result as `build_baskets` from lines already joined to their headers."""
    return line_items.groupBy(*RECEIPT_KEY).agg(*_basket_contents())


def build_daily_outlet_sales(baskets: DataFrame) -> DataFrame:
    """Aggregate daily sales per outlet. Using baskets avoids a distinct count over the lines."""
    return baskets.groupBy(*DAY_KEY, "outlet_id").agg(*_daily_totals())


def build_daily_line_sales(line_items: DataFrame, group_col: str) -> DataFrame:
    """Aggregate daily sales by retailer and `group_col`, counting each basket once per group."""
    basket_totals = line_items.groupBy(*DAY_KEY, group_col, "transaction_id").agg(
        *_line_totals()
    )
    return basket_totals.groupBy(*DAY_KEY, group_col).agg(*_daily_totals())


def build_daily_transactions(headers: DataFrame) -> DataFrame:
    """Roll up deduplicated headers to daily transactions, customers and POS totals per retailer."""
    return headers.groupBy("retail_id", "business_date").agg(
        F.count("*").alias("n_transactions"),
        F.count_distinct("customer_id").alias("n_customers"),
        total("total_amount").alias("total_amount"),
    )


def transaction_master(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    retail_id: int | None = None,
) -> DataFrame:
    """Rebuild the receipt header table, removing duplicates found in the extracts.

    The business date is derived from the POS sale time, and the status is trimmed and lowercased.
    """
    headers = build_transactions(
        _read_raw_headers(Extracts(spark, source_dir), retail_id)
    )
    return _load(headers, schemas.TRANSACTION_MASTER, schema_dir, retail_id)


def market_basket(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    retail_id: int | None = None,
) -> DataFrame:
    """Rebuild the basket table: one row per receipt, with its items and totals.

    Only receipts with a header and at least one line are included. Items are stored as a sorted
    array and returned as a comma-separated string.
    """
    headers, lines = _read_raw_receipts(Extracts(spark, source_dir), retail_id)
    baskets = build_baskets(deduplicate_headers(headers), lines)
    stored = _load(baskets, schemas.MARKET_BASKET, schema_dir, retail_id)
    return stored.drop("outlet_id").withColumn("items", join_with_commas("items"))


def transaction_line_item(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    retail_id: int | None = None,
) -> DataFrame:
    """Rebuild the line item table, denormalized so that reports need no joins.

    Each line includes its header's retailer, outlet and date, the current manufacturer and outlet
    names, and its amount before and after discount. Lines without a header are dropped.
    """
    source = Extracts(spark, source_dir)
    headers, lines = _read_raw_receipts(source, retail_id)
    line_items = build_line_items(
        deduplicate_headers(headers), lines, Labels.current(source)
    )
    return _load(line_items, schemas.TRANSACTION_LINE_ITEM, schema_dir, retail_id)


def outlets_by_date(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    retail_id: int | None = None,
) -> DataFrame:
    """Rebuild the daily aggregate of transactions, lines, units and sales per outlet.

    Sales with no outlet or date are grouped under a null key, so the totals reconcile with the
    line items.
    """
    headers, lines = _read_raw_receipts(Extracts(spark, source_dir), retail_id)
    baskets = build_baskets(deduplicate_headers(headers), lines)
    return _load(
        build_daily_outlet_sales(baskets),
        schemas.OUTLETS_BY_DATE,
        schema_dir,
        retail_id,
    )


def items_by_date(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    retail_id: int | None = None,
) -> DataFrame:
    """Rebuild the daily aggregate of transactions, lines, units and sales per retailer and item.

    Sales with no item or date are grouped under a null key, so the totals reconcile with the
    line items.
    """
    lines = get_sold_lines(*_read_raw_receipts(Extracts(spark, source_dir), retail_id))
    return _load(
        build_daily_line_sales(lines, "item_id"),
        schemas.ITEMS_BY_DATE,
        schema_dir,
        retail_id,
    )


def transactions_by_date(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    retail_id: int | None = None,
) -> DataFrame:
    """Rebuild the daily aggregate of transactions, distinct customers and revenue per retailer.

    Uses the POS header totals, so receipts with missing lines are included.
    """
    headers = deduplicate_headers(
        _read_raw_headers(Extracts(spark, source_dir), retail_id)
    )
    daily_transactions = build_daily_transactions(headers)
    return _load(
        daily_transactions, schemas.TRANSACTIONS_BY_DATE, schema_dir, retail_id
    )


def _line_totals() -> list[Column]:
    return [
        F.count("*").alias("n_lines"),
        total("units").alias("units"),
        total("net_sales").alias("net_sales"),
    ]


def _basket_contents() -> list[Column]:
    items = F.collect_set("item_id")
    return [
        F.sort_array(items).alias("items"),
        F.size(items).alias("n_items"),
        *_line_totals(),
    ]


def _daily_totals() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_lines", "units", "net_sales")]
    return [F.count("*").alias("n_transactions"), *sums]


def _read_raw_headers(source: Extracts, retail_id: int | None) -> DataFrame:
    headers = source["pos_transactions"]
    return (
        headers
        if retail_id is None
        else headers.filter(F.col("retail_id") == retail_id)
    )


def _read_raw_receipts(
    source: Extracts, retail_id: int | None
) -> tuple[DataFrame, DataFrame]:
    headers = _read_raw_headers(source, retail_id)
    lines = source["pos_lines"]
    return headers, (
        lines if retail_id is None else prefilter_by_receipts(lines, headers)
    )


def _load(
    df: DataFrame, spec: TableSpec, schema_dir: str | None, retail_id: int | None
) -> DataFrame:
    partitions = None if retail_id is None else [{"retail_id": retail_id}]
    table = Table(df.sparkSession, spec, schema_dir).replace(df, partitions)
    return cast_decimals_to_double(table.read(partitions).drop("month"))
