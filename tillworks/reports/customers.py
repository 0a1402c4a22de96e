"""Loyalty customer reports: RFM scores, cohort retention, brand switching and return matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.operators.joins import lookup, union_all
from tillworks.operators.ordered import forward_fill, running_totals
from tillworks.plans.masters import get_current_items
from tillworks.plans.receipts import (
    LINE_KEY,
    filter_card_visits,
    deduplicate_headers,
    get_purchases,
    get_sold_lines,
    with_business_date,
)
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

TOP_SCORE = 5
RETURN_PERIOD_HOURS = 720


def score_customers(headers: DataFrame) -> DataFrame:
    """Score recency, frequency and spend by exact quintile for each retailer's customers.

    Only distinct values are ranked, and only the four thresholds per retailer and measure are
    joined back, which avoids shuffling all of a retailer's customers into a single task.
    """
    customers = materialize(
        headers.groupBy("retail_id", "customer_id").agg(
            F.max("business_date").alias("last_visit"),
            F.count("*").alias("frequency"),
            total("total_amount").alias("spend"),
        )
    )
    measures = {
        "r_score": F.unix_date("last_visit"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    values = customers.withColumns(measures).unpivot(
        "retail_id", list(measures), "measure", "value"
    )
    values = values.groupBy("retail_id", "measure", "value").agg(
        F.count("*").alias("n")
    )
    ranked = running_totals(values, ["retail_id", "measure"], ["value"], ["n"])

    def compute_thresholds(measure: str) -> Column:
        """Return the minimum value required for each score above 1."""
        value = F.when(F.col("measure") == measure, F.col("value"))
        quintile_index = F.expr(f"{TOP_SCORE} * n_before DIV n_total")
        lower_bounds = [
            F.min(F.when(quintile_index >= i, value)) for i in range(1, TOP_SCORE)
        ]
        return F.array(*lower_bounds).alias(measure)

    def compute_score(measure: str) -> Column:
        thresholds_met = F.filter(
            measure, lambda threshold: measures[measure] >= threshold
        )
        return (1 + F.size(thresholds_met)).alias(measure)

    thresholds = ranked.groupBy("retail_id").agg(*map(compute_thresholds, measures))
    last_day = customers.agg(F.max("last_visit")).scalar()
    return lookup(customers, thresholds, "retail_id").select(
        "retail_id",
        "customer_id",
        F.datediff(last_day, "last_visit").alias("recency_days"),
        "frequency",
        "spend",
        *map(compute_score, measures),
    )


def retention_by_cohort(visits: DataFrame) -> DataFrame:
    """Compute monthly customer retention per retailer, with cohorts by month of first visit."""
    active_months = (
        with_business_date(visits)
        .select("retail_id", "customer_id", "month")
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("retail_id", "customer_id"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    cohort_size = F.max("n_active").over(
        Window.partitionBy("retail_id", "cohort_month")
    )
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("retail_id", "cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
        .select(
            "retail_id",
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "n_active",
            (F.col("n_active") / cohort_size).alias("retention"),
        )
    )


def count_brand_switches(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Count manufacturer transitions between a customer's consecutive purchases in a category.

    Only each day's top manufacturer by units is kept, so even the most active customer has one row
    per category and day. The `share` from a manufacturer to itself is its loyalty rate.
    """
    partition_cols = ["customer_id", "category"]
    item_cols = ["item_id", "category", "manufacturer_id"]
    top_manufacturer = F.min_by(
        "manufacturer_id", F.struct(-F.col("units"), "manufacturer_id")
    )
    next_manufacturer = F.lead("from_id").over(
        Window.partitionBy(*partition_cols).orderBy("business_date")
    )
    total_transitions = F.sum("n_moves").over(Window.partitionBy("category", "from_id"))
    return (
        lookup(purchases, items.select(*item_cols).dropna(), "item_id", "inner")
        .groupBy(*partition_cols, "business_date", "manufacturer_id")
        .agg(F.sum("units").alias("units"))
        .groupBy(*partition_cols, "business_date")
        .agg(top_manufacturer.alias("from_id"))
        .withColumn("to_id", next_manufacturer)
        .dropna(subset="to_id")
        .groupBy("category", "from_id", "to_id")
        .agg(F.count("*").alias("n_moves"))
        .withColumn("share", F.col("n_moves") / total_transitions)
    )


def match_returns(
    returns: DataFrame, purchases: DataFrame, return_period: timedelta
) -> DataFrame:
    """Match each returned line to the customer's latest purchase of the item on another receipt.

    This as-of join unions returns and purchases into one timeline instead of joining them pairwise.
    Each return is inserted twice: after all purchases with the same timestamp, and just before its
    own receipt, as a fallback in case the last of those purchases is on that receipt.
    """
    join_keys = ["retail_id", "customer_id", "item_id"]
    returns = materialize(returns.select(*join_keys, *LINE_KEY, "sold_at"))
    matchable_returns = returns.dropna()
    purchases = lookup(
        purchases,
        matchable_returns.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    purchases = purchases.select(*returns.columns, F.lit(True).alias("bought"))
    timeline = union_all(
        [
            purchases.withColumn("last", F.lit(False)),
            matchable_returns.withColumn("last", F.explode(F.lit([False, True]))),
        ]
    )
    order_cols = ["sold_at", "last", "transaction_id", "bought", "line_number"]
    purchase_struct = F.when(F.col("bought"), F.struct("sold_at", *LINE_KEY))
    purchase = F.col("purchase")
    matches = (
        forward_fill(timeline, join_keys, order_cols, purchase_struct, "purchase")
        .filter(
            F.col("bought").isNull()
            & (purchase["transaction_id"] != F.col("transaction_id"))
        )
        .filter(F.col("sold_at") - purchase["sold_at"] <= F.lit(return_period))
        .groupBy(*LINE_KEY)
        .agg(F.max(purchase).alias("purchase"))
    )
    return returns.join(matches, list(LINE_KEY), "left").select(
        *LINE_KEY,
        "item_id",
        purchase["transaction_id"].alias("purchase_id"),
        purchase["line_number"].alias("purchase_line"),
        F.datediff("sold_at", purchase["sold_at"]).alias("days_held"),
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores per retailer and customer.

    Each score is the customer's quintile within that retailer, where 5 is best. Recency is measured
    relative to the latest visit date in the delivery.
    """
    visits = filter_card_visits(Extracts(spark, source_dir)["pos_transactions"])
    return cast_decimals_to_double(score_customers(deduplicate_headers(visits)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many customers in each monthly cohort are active in each later month.

    Cohorts are assigned per retailer. A customer can be inactive for some months and count again.
    """
    return retention_by_cohort(
        filter_card_visits(Extracts(spark, source_dir)["pos_transactions"])
    )


def manufacturer_switching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer loyalty and switching between manufacturers within each category."""
    source = Extracts(spark, source_dir)
    purchases = get_purchases(
        source["pos_transactions"], source["pos_lines"], "customer_id"
    )
    return count_brand_switches(purchases, get_current_items(source["item_records"]))


def return_matching(
    spark: SparkSession, source_dir: str, within_hours: int = RETURN_PERIOD_HOURS
) -> DataFrame:
    """Match each return to the customer's latest purchase of the item at the same retailer.

    `purchase_id` is null if the return has no customer ID or no matching purchase in the preceding
    `within_hours` hours. These unmatched returns may need review.
    """
    source = Extracts(spark, source_dir)
    pos_transactions = source["pos_transactions"]
    pos_lines = source["pos_lines"]
    return match_returns(
        get_sold_lines(pos_transactions, pos_lines.filter(F.col("quantity") < 0)),
        get_purchases(pos_transactions, pos_lines, "customer_id"),
        timedelta(hours=within_hours),
    )
