"""Month-over-month sales analysis: price, volume and assortment effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import line_net, cast_decimals_to_double, total
from tillworks.operators.joins import lookup
from tillworks.plans.masters import get_current_items
from tillworks.plans.receipts import get_purchases, get_sold_lines
from tillworks.sources.extracts import Extracts

_MEASURE_COLUMNS = ("units", "sales", "old_units", "old_sales")


def pair_consecutive_months(purchases: DataFrame) -> DataFrame:
    """Return current and previous month `units` and `sales` per retailer, item and month.

    Measures are null for a month in which the item had no sales.
    """
    key_cols = ["retail_id", "item_id"]
    monthly_sales = purchases.groupBy(*key_cols, "month").agg(
        F.sum("units").alias("units"), total("net_sales").alias("sales")
    )
    measures = [F.col("units"), F.col("sales")]
    nulls = [F.lit(None)] * 2
    stacked = F.stack(
        F.lit(2),
        "month",
        *measures,
        *nulls,
        F.add_months("month", 1),
        *nulls,
        *measures,
    )
    return (
        monthly_sales.select(*key_cols, stacked.alias("month", *_MEASURE_COLUMNS))
        .groupBy(*key_cols, "month")
        .agg(*[F.max(name).alias(name) for name in _MEASURE_COLUMNS])
    )


def build_sales_bridge(month_pairs: DataFrame) -> DataFrame:
    """Decompose each retailer's monthly sales change into five effects that sum to it exactly.

    For items sold in both months, the volume effect is the change in units at the previous price,
    and the price effect is the remainder. Items sold in only one of the months count as new or
    lost. Rows with a null `item_id` make up `other_effect`.
    """
    units, sales, old_units, old_sales = map(F.col, _MEASURE_COLUMNS)
    sales_at_old_price = F.round(old_sales * units / old_units, 2)
    has_item = F.isnotnull("item_id")
    effects = {
        "price_effect": F.when(has_item, sales - sales_at_old_price),
        "volume_effect": F.when(has_item, sales_at_old_price - old_sales),
        "new_items_effect": F.when(has_item & old_sales.isNull(), sales),
        "lost_items_effect": F.when(has_item & sales.isNull(), -old_sales),
        "other_effect": F.when(
            ~has_item, F.zeroifnull(sales) - F.zeroifnull(old_sales)
        ),
    }
    return (
        month_pairs.groupBy("retail_id", "month")
        .agg(
            F.sum(old_sales).alias("previous_sales"),
            *[total(effect).alias(name) for name, effect in effects.items()],
            F.sum(sales).alias("sales"),
        )
        .dropna(subset=["previous_sales", "sales"])
    )


def build_chained_price_index(month_pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Build a chained Fisher price index per retailer and category.

    The index is 100 before its first month. Each `link` compares the average prices paid for items
    sold in both months.
    """
    units, sales, old_units, old_sales = (
        F.col(name).cast("double") for name in _MEASURE_COLUMNS
    )
    laspeyres = F.sum(sales / units * old_units) / F.sum(old_sales)
    paasche = F.sum(sales) / F.sum(old_sales / old_units * units)
    cumulative_window = Window.partitionBy("retail_id", "category").orderBy("month")
    return (
        lookup(
            month_pairs.dropna(),
            items.select("item_id", "category").dropna(),
            "item_id",
            "inner",
        )
        .groupBy("retail_id", "category", "month")
        .agg(F.count("*").alias("n_items"), F.sqrt(laspeyres * paasche).alias("link"))
        .withColumn("price_index", 100 * F.product("link").over(cumulative_window))
    )


def sales_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each retailer's monthly sales change by price, volume, new and lost items.

    Returns, free lines and lines without an item go into `other_effect`, so that monthly sales
    reconcile exactly with the warehouse's net sales.
    """
    source = Extracts(spark, source_dir)
    lines = get_sold_lines(
        source["pos_transactions"].dropna(subset="sold_at"), source["pos_lines"]
    )
    is_paid_purchase = (
        (F.col("units") > 0) & (F.col("net_sales") > 0) & F.isnotnull("item_id")
    )
    lines = lines.withColumns(
        {c: F.when(is_paid_purchase, F.col(c)) for c in ("item_id", "units")}
    )
    return cast_decimals_to_double(build_sales_bridge(pair_consecutive_months(lines)))


def price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a monthly index of prices paid per retailer and category, adjusted for sales mix."""
    source = Extracts(spark, source_dir)
    return build_chained_price_index(
        pair_consecutive_months(_get_paid_purchases(source)),
        get_current_items(source["item_records"]),
    )


def _get_paid_purchases(source: Extracts) -> DataFrame:
    return get_purchases(
        source["pos_transactions"], source["pos_lines"].filter(line_net() > 0)
    )
