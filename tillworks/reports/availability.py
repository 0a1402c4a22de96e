"""Stockout detection from POS data: regularly sold items that stop selling at an open outlet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.plans.receipts import count_daily_traffic, get_purchases
from tillworks.sources.extracts import Extracts

# With seven expected sales, the probability of observing none by chance is below 0.1%.
MIN_MISSED_SALES = 7


def detect_stockouts(
    purchases: DataFrame, traffic: DataFrame, min_missed: int
) -> DataFrame:
    """Find gaps after a sale of an item in which at least `min_missed` sales were expected.

    A gap ends at the next sale. If there is none, it is flagged `is_open` and runs to the outlet's
    last trading day. Gap length is measured in outlet transactions, so closed and low-traffic days
    do not trigger alerts. The expected rate is the item's lines per transaction from its first sale
    date at the outlet to its last, or to the end of the gap if the gap is open.
    """
    day = F.col("business_date")
    cumulative_count = F.col("through")
    outlet_window = Window.partitionBy("outlet_id")
    transaction_count = F.sum("n_transactions")
    cumulative_traffic = traffic.withColumns(
        {
            "through": transaction_count.over(outlet_window.orderBy(day)),
            "closing": transaction_count.over(outlet_window),
        }
    )
    prior_count = cumulative_count - F.col("n_transactions")
    daily_sales = purchases.groupBy("outlet_id", "item_id", day).count()
    outlet_item_window = Window.partitionBy("outlet_id", "item_id")
    next_sale = F.lead(day).over(outlet_item_window.orderBy(day))
    gap_end = F.coalesce(
        F.lead(prior_count).over(outlet_item_window.orderBy(day)), "closing"
    )
    gaps = lookup(
        daily_sales, cumulative_traffic, ["outlet_id", "business_date"], "inner"
    ).select(
        "outlet_id",
        "item_id",
        day.alias("last_sale"),
        next_sale.alias("next_sale"),
        next_sale.isNull().alias("is_open"),
        (gap_end - cumulative_count).alias("n_transactions"),
        F.sum("count").over(outlet_item_window).cast("double").alias("n_sales"),
        F.min(prior_count).over(outlet_item_window).alias("since"),
        F.greatest(F.max(cumulative_count).over(outlet_item_window), gap_end).alias(
            "until"
        ),
    )
    missed_sales = (
        F.col("n_sales") * F.col("n_transactions") / (F.col("until") - F.col("since"))
    )
    alerts = gaps.withColumn("missed_sales", missed_sales).filter(
        F.col("missed_sales") >= min_missed
    )
    return alerts.drop("n_sales", "since", "until")


def stockout_alerts(
    spark: SparkSession, source_dir: str, min_missed: int = MIN_MISSED_SALES
) -> DataFrame:
    """Find likely out-of-stock periods per outlet and item, with estimated missed sales."""
    source = Extracts(spark, source_dir)
    purchases = get_purchases(
        source["pos_transactions"], source["pos_lines"], "outlet_id"
    )
    return detect_stockouts(
        purchases, count_daily_traffic(source["pos_transactions"]), min_missed
    )
