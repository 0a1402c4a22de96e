"""Sales reports by retailer, category, manufacturer, outlet and organization unit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import cast_decimals_to_double, safe_ratio, total
from tillworks.operators.asof import asof_join
from tillworks.operators.graph import find_ancestors
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import top_n_per_group
from tillworks.operators.skew import (
    repartition_by_size,
    estimate_row_count,
    has_hot_key,
    salted_lookup,
)
from tillworks.plans.masters import (
    get_current_items,
    get_current_outlets,
    build_org_links,
)
from tillworks.plans.receipts import deduplicate_headers, get_sold_lines
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import TableSpec, store

SALES_CUBE = TableSpec(
    "sales_cube",
    """total_level INT, retail_id BIGINT, category STRING, month DATE, n_transactions BIGINT,
       units BIGINT, net_sales DECIMAL(38,2)""",
    key=("total_level", "retail_id", "category", "month"),
)


def build_sales_cube(
    sales: DataFrame, items: DataFrame, pos_lines: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales over all eight grouping sets of retailer, category and month.

    `total_level` is a bitmask of rolled-up dimensions: 4 for retailer, 2 for category, 1 for month.

    A transaction has one retailer and one month, so transaction counts are additive across both.
    Counting it only in its first category makes them additive across categories too, so every
    subtotal can be computed from a small pre-aggregated table.

    Partitions are sized from a sample of the sales. Pass the raw `pos_lines` for cheaper sampling.
    """
    lines = sales if pos_lines is None else pos_lines
    categories = items.select("item_id", "category")
    if has_hot_key(lines, "transaction_id"):
        categorized = lookup(sales, categories, "item_id")
    else:
        categorized = salted_lookup(
            sales, categories, "item_id", "transaction_id", lines
        )
        categorized = repartition_by_size(
            categorized, estimate_row_count(lines, "transaction_id"), "transaction_id"
        )
    dimensions = ["retail_id", "category", "month"]
    sums = [total(name).alias(name) for name in ("units", "net_sales")]
    category_rank = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy("category")
    )
    n_transactions = F.when(F.grouping("category") == 1, F.sum("n_first")).otherwise(
        F.sum("n")
    )
    return (
        categorized.groupBy("transaction_id", *dimensions)
        .agg(*sums)
        .withColumn("is_first", category_rank == 1)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_first"), *sums)
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("total_level"),
            n_transactions.alias("n_transactions"),
            *sums
        )
    )


def compute_category_shares(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Compute manufacturer sales, share and rank per category and month. Ties share a rank."""
    net_sales = F.col("net_sales")
    market_window = Window.partitionBy("category", "month")
    return (
        sales.groupBy("item_id", "month")
        .agg(total(net_sales).alias("net_sales"))
        .join(items.dropna(subset="category"), "item_id")
        .groupBy("category", "month", "manufacturer_id")
        .agg(F.sum(net_sales).alias("net_sales"))
        .withColumn(
            "share", safe_ratio(net_sales, F.sum(net_sales).over(market_window))
        )
        .withColumn(
            "sales_rank", F.rank().over(market_window.orderBy(net_sales.desc()))
        )
    )


def find_best_sellers(sales: DataFrame, n: int) -> DataFrame:
    """Return the top `n` items by net sales per outlet and month."""
    group_cols = ["outlet_id", "month"]
    totals = sales.groupBy(*group_cols, "item_id").agg(
        total("units").alias("units"), total("net_sales").alias("net_sales")
    )
    top_items = top_n_per_group(
        totals, group_cols, [F.desc("net_sales"), "item_id"], n, "item_rank"
    )
    return top_items.select(*group_cols, "item_rank", "item_id", "units", "net_sales")


def compute_comparable_growth(headers: DataFrame) -> DataFrame:
    """Compute month-over-month growth per retailer for outlets with sales in both months."""
    outlet_window = Window.partitionBy("retail_id", "outlet_id").orderBy("month")
    amount = F.col("amount")
    previous_amount = F.col("previous_amount")
    return (
        headers.groupBy("retail_id", "outlet_id", "month")
        .agg(total("total_amount").alias("amount"))
        .withColumn("previous_amount", F.lag(amount).over(outlet_window))
        .withColumn("previous_month", F.lag("month").over(outlet_window))
        .filter(F.col("month") == F.add_months("previous_month", 1))
        .groupBy("retail_id", "month")
        .agg(
            F.count("*").alias("n_outlets"),
            F.sum(amount).alias("amount"),
            F.sum(previous_amount).alias("previous_amount"),
        )
        .withColumn("growth", safe_ratio(amount - previous_amount, previous_amount))
    )


def roll_up_org_units(
    headers: DataFrame, outlets: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Roll up monthly totals for each organization unit over all outlets in its subtree.

    Additive measures are pre-aggregated per outlet and month before joining to the hierarchy.
    Only the distinct customer count needs a join at customer grain.
    """
    ancestors = find_ancestors(build_org_links(org_units)).toDF("home_id", "org_id")
    outlet_orgs = outlets.select("outlet_id", F.col("org_id").alias("home_id")).join(
        ancestors, "home_id"
    )
    outlet_orgs = materialize(outlet_orgs)
    group_cols = ["org_id", "month"]
    outlet_totals = headers.groupBy("outlet_id", "month").agg(
        F.count("*").alias("n_transactions"),
        total("total_amount").alias("total_amount"),
    )
    org_totals = (
        outlet_totals.join(outlet_orgs, "outlet_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_outlets"),
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    outlet_customers = headers.select("outlet_id", "month", "customer_id").distinct()
    customer_counts = lookup(
        outlet_customers, outlet_orgs, "outlet_id", "inner"
    ).groupBy(*group_cols)
    customer_counts = customer_counts.agg(
        F.count_distinct("customer_id").alias("n_customers")
    )
    measures = ["n_outlets", "n_transactions", "n_customers", "total_amount"]
    return org_totals.join(customer_counts, group_cols).select(*group_cols, *measures)


def summarize_reassigned_sales(
    headers: DataFrame, outlet_records: DataFrame
) -> DataFrame:
    """Aggregate monthly sales of outlets reassigned from `org_then` (at sale time) to `org_now`."""
    headers_with_org = asof_join(
        headers.select(
            "transaction_id", "outlet_id", "sold_at", "month", "total_amount"
        ),
        outlet_records.select("outlet_id", "updated_at", "row_version", "org_id"),
        key=["outlet_id"],
        event_order=["sold_at", "transaction_id"],
        state_order=["updated_at", "row_version"],
    )
    current_orgs = get_current_outlets(outlet_records).select(
        "outlet_id", F.col("org_id").alias("org_now")
    )
    return (
        headers_with_org.filter(F.col("state").isNotNull())
        .groupBy("outlet_id", "month", F.col("state.org_id").alias("org_then"))
        .agg(
            F.count("*").alias("n_transactions"),
            total("total_amount").alias("total_amount"),
        )
        .join(current_orgs, "outlet_id")
        .filter(~F.col("org_then").eqNullSafe(F.col("org_now")))
        .groupBy("month", "org_then", "org_now")
        .agg(
            F.count("*").alias("n_outlets"),
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def sales_cube(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales cube table over retailer, category and month.

    Rolled-up dimensions are null. Use `total_level` to distinguish these subtotals from sales with
    an unknown category or month.
    """
    extracts = Extracts(spark, source_dir)
    lines = extracts["pos_lines"].drop("posted_at")
    sales = get_sold_lines(extracts["pos_transactions"], lines)
    cube = build_sales_cube(sales, get_current_items(extracts["item_records"]), lines)
    return cast_decimals_to_double(store(cube, SALES_CUBE, schema_dir))


def manufacturer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute manufacturer market share per category and month across all retailers.

    Items with a null manufacturer are grouped as one additional competitor. `share` is null where
    returns exceed a category's sales.
    """
    extracts = Extracts(spark, source_dir)
    sales = get_sold_lines(
        extracts["pos_transactions"].dropna(subset="sold_at"), extracts["pos_lines"]
    )
    return cast_decimals_to_double(
        compute_category_shares(sales, get_current_items(extracts["item_records"]))
    )


def top_items_per_outlet(
    spark: SparkSession, source_dir: str, n: int = 10
) -> DataFrame:
    """Rank the top `n` items by net sales in each outlet and month.

    Returns are deducted from an item's sales, and ties are broken by ascending item ID.
    """
    extracts = Extracts(spark, source_dir)
    sales = get_sold_lines(
        extracts["pos_transactions"].dropna(subset=["outlet_id", "sold_at"]),
        extracts["pos_lines"].dropna(subset="item_id"),
    )
    return cast_decimals_to_double(find_best_sellers(sales, n))


def same_outlet_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure month-over-month like-for-like (same-store) revenue growth.

    Outlets with sales in only one of the two months are excluded so that openings and closures do
    not distort growth.
    """
    raw_headers = Extracts(spark, source_dir)["pos_transactions"].dropna(
        subset=["outlet_id", "sold_at"]
    )
    return cast_decimals_to_double(
        compute_comparable_growth(deduplicate_headers(raw_headers))
    )


def org_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly sales for each organization unit, including its descendants.

    A customer who shops at several outlets of a unit is counted once for that unit, so
    `n_customers` is not additive across units.
    """
    extracts = Extracts(spark, source_dir)
    headers = deduplicate_headers(
        extracts["pos_transactions"].dropna(subset=["outlet_id", "sold_at"])
    )
    outlets = get_current_outlets(extracts["outlet_records"])
    return cast_decimals_to_double(
        roll_up_org_units(headers, outlets, extracts["org_units"])
    )


def reorganization_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report historical sales shifted between organization units by outlet reassignments."""
    extracts = Extracts(spark, source_dir)
    headers = deduplicate_headers(
        extracts["pos_transactions"].dropna(subset=["outlet_id", "sold_at"])
    )
    return cast_decimals_to_double(
        summarize_reassigned_sales(headers, extracts["outlet_records"])
    )
