"""Delivery-level checks on transaction headers: completeness, timeliness and volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.plans.corrections import corrected_snapshot, snapshot
from tillworks.plans.receipts import (
    count_daily_traffic,
    deduplicate_headers,
    with_business_date,
)
from tillworks.plans.schemas import TRANSACTION_MASTER
from tillworks.plans.tenants import owned_by, registered_tenants
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import TableSpec, store
from tillworks.sources.warehouse import DEFAULT_ENVIRONMENT, Warehouse

MIN_GAP_DAYS = 2
MIN_COMPARABLE_DAYS = 8
MIN_ANOMALY_SCORE = 3.5

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826

VALIDATION_REPORT = TableSpec(
    "validation_report",
    """retail_id BIGINT, business_date DATE, source_rows BIGINT, target_rows BIGINT,
       source_amount DECIMAL(22,2), target_amount DECIMAL(22,2), ok BOOLEAN""",
    key=("retail_id", "business_date"),
)


def validate_load(
    source: DataFrame, target: DataFrame, schema_dir: str | None = None
) -> DataFrame:
    """Reconcile deduplicated headers per retailer and day, then write and return the report."""

    def tag_origin(headers: DataFrame, is_source: bool) -> DataFrame:
        return headers.select(
            "retail_id",
            "business_date",
            "total_amount",
            F.lit(is_source).alias("is_source"),
        )

    is_source = F.col("is_source")
    amount = F.col("total_amount")
    report = (
        tag_origin(source, True)
        .unionByName(tag_origin(target, False))
        .groupBy("retail_id", "business_date")
        .agg(
            F.count_if(is_source).alias("source_rows"),
            F.count_if(~is_source).alias("target_rows"),
            total(F.when(is_source, amount)).alias("source_amount"),
            total(F.when(~is_source, amount)).alias("target_amount"),
        )
        .withColumn(
            "ok", F.expr("source_rows = target_rows AND source_amount = target_amount")
        )
    )
    return store(report, VALIDATION_REPORT, schema_dir)


def summarize_posting_delays(pos_transactions: DataFrame) -> DataFrame:
    """Aggregate headers by retailer and posting delay in days, with the cumulative share."""
    retailer_window = Window.partitionBy("retail_id")
    count = F.sum("n_transactions")
    return (
        deduplicate_headers(pos_transactions.dropna(subset="sold_at"))
        .groupBy(
            "retail_id", F.datediff("posted_at", "business_date").alias("days_late")
        )
        .agg(
            F.count("*").alias("n_transactions"),
            total("total_amount").alias("total_amount"),
        )
        .withColumn(
            "share_arrived",
            count.over(retailer_window.orderBy("days_late"))
            / count.over(retailer_window),
        )
    )


def find_data_gaps(
    pos_transactions: DataFrame, min_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """Find date gaps in each outlet's headers, from its first date to the latest date overall."""
    day = F.col("business_date")
    outlet_days = with_business_date(
        pos_transactions.dropna(subset=["outlet_id", "sold_at"])
    )
    outlet_days = outlet_days.select("retail_id", "outlet_id", day).distinct()
    last_day = outlet_days.agg(F.max(day)).scalar()
    next_day = F.lead(day).over(
        Window.partitionBy("retail_id", "outlet_id").orderBy(day)
    )
    gap_end = F.coalesce(F.col("next_day") - 1, last_day)
    return (
        outlet_days.withColumn("next_day", next_day)
        .select(
            "retail_id",
            "outlet_id",
            (day + 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.datediff(gap_end, day).alias("n_days"),
            F.col("next_day").isNull().alias("still_silent"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def find_anomalous_days(
    traffic: DataFrame, min_score: float = MIN_ANOMALY_SCORE
) -> DataFrame:
    """Find outlier days using a robust z-score (median and MAD) per outlet and weekday."""
    weekday_window = Window.partitionBy("outlet_id", "weekday")
    deviation = F.col("n_transactions") - F.col("usual")
    return (
        traffic.withColumn("weekday", F.weekday("business_date"))
        .withColumn("n_days", F.count("*").over(weekday_window))
        .withColumn("usual", F.median("n_transactions").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn(
            "score", deviation / (MAD_TO_SIGMA * F.greatest("spread", F.lit(1.0)))
        )
        .filter((F.col("n_days") >= MIN_COMPARABLE_DAYS) & (F.abs("score") > min_score))
        .drop("weekday", "n_days")
    )


def validate_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    environment: str = DEFAULT_ENVIRONMENT,
    track_changes: bool = False,
) -> DataFrame:
    """Reconcile all registered retailers' stored headers with the extract, per retailer and day."""
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, environment)
    published = warehouse.open(registered_tenants(source["retailers"]))
    raw_headers = source["pos_transactions"]
    if track_changes:
        expected = corrected_snapshot(raw_headers, source["transaction_changes"])
    else:
        expected = snapshot(raw_headers)
    expected = with_business_date(owned_by(expected, published.tenants))
    actual = published.table(TRANSACTION_MASTER).read()
    return cast_decimals_to_double(validate_load(expected, actual, warehouse.folder))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the distribution of sale-to-posting delays, in days, for each retailer.

    `share_arrived` is the share of receipts that a load would capture with a lookback window of
    `days_late` days.
    """
    return cast_decimals_to_double(
        summarize_posting_delays(Extracts(spark, source_dir)["pos_transactions"])
    )


def outlet_reporting_gaps(
    spark: SparkSession, source_dir: str, min_days: int = MIN_GAP_DAYS
) -> DataFrame:
    """List gaps of at least `min_days` consecutive days with no receipts from an outlet.

    A gap means the outlet was closed or its data is missing. `still_silent` flags a gap that is
    still open at the end of the delivery.
    """
    return find_data_gaps(Extracts(spark, source_dir)["pos_transactions"], min_days)


def daily_traffic_anomalies(
    spark: SparkSession, source_dir: str, min_score: float = MIN_ANOMALY_SCORE
) -> DataFrame:
    """List the days on which an outlet's receipt count was abnormally high or low.

    Each day is compared with the outlet's median for that weekday, which is robust to a few bad
    deliveries. `score` is positive for spikes and negative for drops.
    """
    return find_anomalous_days(
        count_daily_traffic(Extracts(spark, source_dir)["pos_transactions"]), min_score
    )
