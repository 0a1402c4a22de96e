"""Churn prediction for loyalty card customers."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.plans.receipts import filter_card_visits, deduplicate_headers
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

# The default cutoff gives a backtest that runs to the end of June 2024.
CUTOFF = date(2024, 6, 3)

HORIZON_DAYS = 28
REGULARIZATION = 0.001


def build_customer_features(
    daily_visits: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer features from visits before `cutoff`, and the horizon's `lapsed` label."""
    days_back = F.datediff(F.lit(cutoff), "business_date")
    n_visits = F.col("count")
    age = F.when(days_back > 0, days_back)
    return (
        daily_visits.groupBy("customer_id")
        .agg(
            total(F.when(age.isNotNull(), n_visits)).alias("n_transactions"),
            total(F.when(age <= horizon_days, n_visits)).alias("n_recent"),
            F.min(age).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            (~F.bool_or((-days_back).between(0, horizon_days - 1))).alias("lapsed"),
        )
        .filter(F.col("n_transactions") > 0)
        .withColumn("features", array_to_vector(_feature_array()))
    )


def predict_churn(headers: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Predict each customer's `risk` of making no purchase in the horizon starting at `cutoff`.

    Trains a logistic regression on a snapshot from one horizon earlier, so all labels are known
    by `cutoff`. If there is not enough history, every risk defaults to 0.5.
    """
    daily_visits = materialize(headers.groupBy("customer_id", "business_date").count())
    history = daily_visits.filter(F.col("business_date") < cutoff)
    training = materialize(
        build_customer_features(history, cutoff - timedelta(horizon_days), horizon_days)
    )
    customers = build_customer_features(daily_visits, cutoff, horizon_days)
    if training.isEmpty():
        return customers.withColumn("risk", F.lit(0.5))
    estimator = LogisticRegression(family="binomial", regParam=REGULARIZATION)
    model = estimator.fit(training.withColumn("label", F.col("lapsed").cast("double")))
    return model.transform(customers).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def customer_lapse_risk(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score each customer's probability of being inactive for `horizon_days` from `cutoff`.

    High-risk customers are win-back targets. For a past cutoff, `lapsed` is the actual outcome.
    """
    headers = deduplicate_headers(
        filter_card_visits(Extracts(spark, source_dir)["pos_transactions"])
    )
    scored = predict_churn(headers, cutoff, horizon_days)
    return scored.select(
        "customer_id", "n_transactions", "recency_days", "lapsed", "risk"
    )


def _feature_array() -> Column:
    features = [
        F.col(name)
        for name in ("n_transactions", "n_recent", "recency_days", "tenure_days")
    ]
    n_transactions, _, recency, tenure = features
    missed_visits = recency * (n_transactions - 1) / (tenure - recency + 7)
    return F.array(*map(F.log1p, [*features, missed_visits]))
