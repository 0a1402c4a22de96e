"""Price variance, promotion lift and price elasticity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import week_start
from tillworks.functions.money import line_net, cast_decimals_to_double
from tillworks.operators.asof import asof_join
from tillworks.plans.masters import get_current_items
from tillworks.plans.receipts import LINE_KEY, get_purchases, get_sold_lines
from tillworks.sources.extracts import Extracts

# Log prices within this tolerance are treated as equal.
PRICE_TOLERANCE = 1e-9


def with_list_prices(sales: DataFrame, item_records: DataFrame) -> DataFrame:
    """Join each line to the catalog version as of its sale time and compute the price gap."""
    priced_lines = asof_join(
        sales.select(*LINE_KEY, "item_id", "unit_price", "sold_at"),
        item_records.select("item_id", "updated_at", "row_version", "list_price"),
        key=["item_id"],
        event_order=["sold_at", *LINE_KEY],
        state_order=["updated_at", "row_version"],
    )
    return priced_lines.select(
        *LINE_KEY, "item_id", "unit_price", "state.row_version", "state.list_price"
    ).withColumn("price_gap", F.col("unit_price") - F.col("list_price"))


def build_weekly_item_sales(purchases: DataFrame) -> DataFrame:
    """Sum units and sales per item and week, setting `promoted` if most lines were discounted."""
    return purchases.groupBy(
        "item_id", week_start("business_date").alias("week_start")
    ).agg(
        F.sum("units").alias("units"),
        F.sum("net_sales").alias("net_sales"),
        (2 * F.count_if(F.col("discount") > 0) > F.count("*")).alias("promoted"),
    )


def compare_promotions(weekly_sales: DataFrame) -> DataFrame:
    """Compare mean weekly units in promoted and regular weeks for items that have both."""
    promoted = F.col("promoted")
    units = F.col("units")
    return (
        weekly_sales.groupBy("item_id")
        .agg(
            F.count_if(promoted).alias("promoted_weeks"),
            F.count_if(~promoted).alias("regular_weeks"),
            F.avg(F.when(promoted, units)).alias("promoted_units"),
            F.avg(F.when(~promoted, units)).alias("regular_units"),
        )
        .filter((F.col("promoted_weeks") > 0) & (F.col("regular_weeks") > 0))
        .withColumn("lift", F.col("promoted_units") / F.col("regular_units"))
    )


def fit_elasticities(weekly_sales: DataFrame, items: DataFrame) -> DataFrame:
    """Fit the OLS slope of log units on log price per category, with item fixed effects.

    The slope is the ratio of the items' summed centred moments, so it needs only two aggregations.
    """
    y = F.log("units")
    x = F.log(F.col("net_sales").cast("double") / F.col("units"))
    moments = weekly_sales.groupBy("item_id").agg(
        F.count("*").alias("n_points"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        (F.max(x) - F.min(x) > PRICE_TOLERANCE).alias("price_varies"),
    )
    return (
        moments.join(items.dropna(subset="category"), "item_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_points").alias("n_points"),
            F.when(F.bool_or("price_varies"), F.sum("sxy") / F.sum("sxx")).alias(
                "elasticity"
            ),
        )
    )


def list_price_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the price charged on each line with the list price at the time of sale.

    A non-zero `price_gap` indicates a manual override or a stale POS price. Lines sold before their
    item was listed are retained with a null list price.
    """
    extracts = Extracts(spark, source_dir)
    sales = get_sold_lines(extracts["pos_transactions"], extracts["pos_lines"])
    return cast_decimals_to_double(with_list_prices(sales, extracts["item_records"]))


def promotion_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each item's promotion lift: the ratio of promoted to regular weekly units.

    There is no promotion calendar, so a week counts as promoted if most of the item's lines had a
    discount. Items that were always or never promoted are excluded.
    """
    extracts = Extracts(spark, source_dir)
    purchases = get_purchases(extracts["pos_transactions"], extracts["pos_lines"])
    return compare_promotions(build_weekly_item_sales(purchases))


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the percentage change in units for a 1% price increase, per category.

    Item fixed effects prevent price differences between items from biasing the estimate. The
    elasticity is null if no item in the category changed price.
    """
    extracts = Extracts(spark, source_dir)
    paid_lines = get_purchases(
        extracts["pos_transactions"], extracts["pos_lines"].filter(line_net() > 0)
    )
    return fit_elasticities(
        build_weekly_item_sales(paid_lines), get_current_items(extracts["item_records"])
    )
