"""Receipt-level checks: invalid lines, mismatched totals and double-posted baskets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.hashing import fingerprint
from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import forward_fill
from tillworks.plans.receipts import (
    LINE_KEY,
    deduplicate_headers,
    deduplicate_lines,
    join_headers,
)
from tillworks.sources.extracts import SCHEMAS, Extracts
from tillworks.sources.tables import Table, TableSpec

DOUBLE_POSTING_SECONDS = 120

# Both partitions are written in a single atomic commit, so each line lands in exactly one.
SCREENED_LINES = TableSpec(
    "screened_lines",
    f"{SCHEMAS['pos_lines']}, reasons STRING, quarantined BOOLEAN",
    key=LINE_KEY,
    partition_by=("quarantined",),
)


def validate_lines(
    pos_lines: DataFrame, pos_transactions: DataFrame, item_records: DataFrame
) -> DataFrame:
    """Tag each deduplicated line with all failure `reasons`. Returns and free items are valid."""
    headers = deduplicate_headers(pos_transactions).select(
        "transaction_id", F.col("sold_at").isNotNull().alias("dated")
    )
    items = item_records.select("item_id").distinct().withColumn("listed", F.lit(True))
    failure_conditions = {
        "no_header": F.col("dated").isNull(),
        "no_date": ~F.col("dated"),
        "no_item": F.col("item_id").isNull(),
        "unknown_item": F.col("item_id").isNotNull() & F.col("listed").isNull(),
        "bad_quantity": F.zeroifnull("quantity") == 0,
        "bad_price": F.col("unit_price").isNull() | (F.col("unit_price") < 0),
    }
    reasons = F.concat_ws(
        ",", *[F.when(cond, name) for name, cond in failure_conditions.items()]
    )
    return (
        lookup(join_headers(pos_lines, headers, "left"), items, "item_id")
        .select(*pos_lines.columns, F.nullif(reasons, F.lit("")).alias("reasons"))
        .withColumn("quarantined", F.col("reasons").isNotNull())
    )


def find_unbalanced_receipts(
    pos_transactions: DataFrame, pos_lines: DataFrame
) -> DataFrame:
    """Find transactions with no header, lines or total, or whose header and line totals differ."""
    headers = deduplicate_headers(pos_transactions).withColumnRenamed(
        "total_amount", "header_amount"
    )
    lines = deduplicate_lines(pos_lines).groupBy("transaction_id")
    lines = lines.agg(
        F.count("*").alias("n_lines"), total("net_sales").alias("line_amount")
    )
    header_amount = F.col("header_amount")
    line_amount = F.zeroifnull("line_amount")
    problem = (
        F.when(F.col("retail_id").isNull(), "no_header")
        .when(F.col("n_lines").isNull(), "no_lines")
        .when(header_amount.isNull(), "no_total")
        .when(header_amount != line_amount, "mismatch")
    )
    return (
        headers.join(lines, "transaction_id", "full")
        .filter(problem.isNotNull())
        .select(
            "transaction_id",
            "retail_id",
            problem.alias("problem"),
            F.zeroifnull("n_lines").alias("n_lines"),
            "header_amount",
            line_amount.alias("line_amount"),
            (header_amount - line_amount).alias("difference"),
        )
    )


def fingerprint_baskets(pos_lines: DataFrame) -> DataFrame:
    """Compute `n_lines` and a `fingerprint` of (item, quantity, price) tuples per transaction."""
    basket_hash = fingerprint("item_id", "quantity", "unit_price").alias("fingerprint")
    lines_by_receipt = deduplicate_lines(pos_lines).groupBy("transaction_id")
    return lines_by_receipt.agg(F.count("*").alias("n_lines"), basket_hash)


def find_duplicate_baskets(
    pos_transactions: DataFrame, pos_lines: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Find transactions at most `tolerance` after one with the same outlet, customer and basket."""
    match_cols = ["fingerprint", "n_lines", "retail_id", "outlet_id", "customer_id"]
    order_cols = ["sold_at", "transaction_id"]
    headers = deduplicate_headers(
        pos_transactions.dropna(subset=["outlet_id", "sold_at"])
    )
    baskets = headers.join(fingerprint_baskets(pos_lines), "transaction_id").select(
        match_cols + order_cols
    )
    return (
        forward_fill(baskets, match_cols, order_cols, F.struct(*order_cols), "previous")
        .filter(F.col("sold_at") - F.col("previous.sold_at") <= F.lit(tolerance))
        .withColumn("previous_id", F.col("previous.transaction_id"))
        .select("transaction_id", "previous_id", "outlet_id", "sold_at", "n_lines")
    )


def line_quarantine(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Validate receipt lines and return the quarantined ones.

    Valid and invalid lines are both stored with their raw columns. `reasons` lists every check a
    line failed, so all of its errors can be fixed at once.
    """
    source = Extracts(spark, source_dir)
    lines = validate_lines(
        source["pos_lines"], source["pos_transactions"], source["item_records"]
    )
    table = Table(spark, SCREENED_LINES, schema_dir).replace(lines)
    quarantined_lines = cast_decimals_to_double(table.read([{"quarantined": True}]))
    return quarantined_lines.select(
        *LINE_KEY, "item_id", "quantity", "unit_price", "reasons"
    )


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the receipts whose header and lines do not reconcile.

    `problem` indicates a missing header, missing lines, a missing total or an amount mismatch.
    This check surfaces dropped and late-arriving lines.
    """
    source = Extracts(spark, source_dir)
    return cast_decimals_to_double(
        find_unbalanced_receipts(source["pos_transactions"], source["pos_lines"])
    )


def double_posted_baskets(
    spark: SparkSession, source_dir: str, within_seconds: int = DOUBLE_POSTING_SECONDS
) -> DataFrame:
    """List receipts with the same outlet, customer and basket as one sold shortly before.

    They have distinct transaction IDs, so deduplication misses them and they overstate sales.
    """
    source = Extracts(spark, source_dir)
    tolerance = timedelta(seconds=within_seconds)
    return find_duplicate_baskets(
        source["pos_transactions"], source["pos_lines"], tolerance
    )
