"""Item reports: ABC classification, rolling weekly sales and outlet distribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import week_start
from tillworks.functions.money import cast_decimals_to_double, safe_ratio, total
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import running_totals
from tillworks.plans.receipts import get_purchases, get_sold_lines
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

# An item qualifies for a class if higher-ranked items total less than this percentage of sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def classify_items(sales: DataFrame) -> DataFrame:
    """Rank each retailer's items with positive sales and assign ABC classes by cumulative share."""
    net_sales, preceding_sales, total_sales = map(
        F.col, ("net_sales", "net_sales_before", "net_sales_total")
    )
    item_sales = (
        sales.groupBy("retail_id", "item_id")
        .agg(total(net_sales).alias("net_sales"))
        .filter(net_sales > 0)
        .transform(materialize)
        .withColumns({"roughly": -net_sales.cast("double"), "exactly": -net_sales})
        .withColumn("items", F.lit(1))
    )
    abc_class = (
        F.when(preceding_sales * 100 < total_sales * CLASS_A_PERCENT, "A")
        .when(preceding_sales * 100 < total_sales * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    # High-precision decimals are slow to compare, so sort by double and use them as a tiebreaker.
    order_cols = ["roughly", "exactly", "item_id"]
    return running_totals(
        item_sales, ["retail_id"], order_cols, ["net_sales", "items"]
    ).select(
        "retail_id",
        "item_id",
        "net_sales",
        (F.col("items_before") + 1).alias("item_rank"),
        safe_ratio(preceding_sales + net_sales, total_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_weekly_series(sales: DataFrame) -> DataFrame:
    """Compute weekly units per item, with a four-week rolling sum and week-over-week change.

    Missing weeks between an item's first and last sale are zero-filled.
    """
    week, units = F.col("week_start"), F.col("units")
    item_window = Window.partitionBy("item_id").orderBy(week)
    fill_end_week = F.coalesce(F.lead(week).over(item_window) - 7, week)
    weekly_units = (
        sales.groupBy("item_id", week_start("business_date").alias("week_start"))
        .agg(total(units).alias("units"))
        .withColumn("span", F.datediff(fill_end_week, week))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "span", F.lit(7))))
        .select(
            "item_id",
            F.date_add(week, "days_on").alias("week_start"),
            F.when(F.col("days_on") == 0, units).otherwise(0).alias("units"),
        )
    )
    return weekly_units.select(
        "*",
        F.sum(units).over(item_window.rowsBetween(-3, 0)).alias("units_4w"),
        (units - F.lag(units).over(item_window)).alias("units_change"),
    )


def compute_outlet_coverage(purchases: DataFrame) -> DataFrame:
    """Compute numeric and sales-weighted outlet distribution per retailer, month and item."""
    group_cols = ["retail_id", "month"]
    outlet_item_sales = purchases.groupBy(*group_cols, "outlet_id", "item_id").agg(
        total("net_sales").alias("net")
    )
    outlet_item_sales = materialize(outlet_item_sales)
    outlet_weights = outlet_item_sales.groupBy(*group_cols, "outlet_id").agg(
        F.sum("net").alias("weight")
    )
    retailer_totals = outlet_weights.groupBy(*group_cols).agg(
        F.count("*").alias("n_active"), F.sum("weight").alias("active_weight")
    )
    item_coverage = (
        lookup(outlet_item_sales, outlet_weights, [*group_cols, "outlet_id"], "inner")
        .groupBy(*group_cols, "item_id")
        .agg(F.count("*").alias("n_outlets"), F.sum("weight").alias("weight"))
    )
    return lookup(item_coverage, retailer_totals, group_cols, "inner").select(
        *group_cols,
        "item_id",
        "n_outlets",
        (F.col("n_outlets") / F.col("n_active")).alias("numeric_share"),
        safe_ratio(F.col("weight"), F.col("active_weight")).alias("weighted_share"),
    )


def item_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an ABC (Pareto) analysis of each retailer's items by net sales.

    In descending order of sales, class A covers the first 80% of sales, B the next 15% and C the
    rest. Items with zero or negative net sales are excluded.
    """
    source = Extracts(spark, source_dir)
    sales = get_sold_lines(
        source["pos_transactions"], source["pos_lines"].dropna(subset="item_id")
    )
    return cast_decimals_to_double(classify_items(sales))


def item_rolling_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly units per item with a four-week rolling sum.

    Weeks without sales are filled with 0 units so that gaps do not distort trends.
    """
    source = Extracts(spark, source_dir)
    headers = source["pos_transactions"].dropna(subset="sold_at")
    return build_weekly_series(
        get_sold_lines(headers, source["pos_lines"].dropna(subset="item_id"))
    )


def item_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of a retailer's outlets that sold each item, per month.

    `numeric_share` weights all active outlets equally, and `weighted_share` weights them by sales.
    They help distinguish low demand from limited distribution.
    """
    source = Extracts(spark, source_dir)
    return compute_outlet_coverage(
        get_purchases(source["pos_transactions"], source["pos_lines"], "outlet_id")
    )
