"""Forecasts of outlet traffic and item demand.

Both models are exponentially weighted means, which reduce to sums. A single aggregation therefore
fits all series, and days without sales need no rows. Each job trains only on sales before its
`cutoff` and returns the forecast alongside the actuals.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.plans.receipts import count_daily_traffic, get_purchases
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

# The default cutoffs give backtests that run to the end of June 2024.
TRAFFIC_CUTOFF = date(2024, 6, 17)
DEMAND_CUTOFF = date(2024, 6, 24)

TRAFFIC_HALF_LIFE_DAYS = 28
DEMAND_HALF_LIFE_WEEKS = 8

# At this many transactions, an outlet's weekday seasonality and the global prior have equal weight.
WEEKDAY_PRIOR_TRANSACTIONS = 100

# An outlet is treated as closed once both its inactive days and missed sales pass these thresholds.
CLOSED_AFTER_DAYS = 7
CLOSED_AFTER_MISSED_SALES = 8


def smoothed_level(value: Column, age: Column, half_life: float) -> Column:
    """Compute the exponentially weighted mean of a series, from its first period to age 0.

    Missing periods count as 0, and rows with a null age are ignored.
    """
    decay = math.pow(0.5, 1 / half_life)
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    return F.sum(value * F.pow(decay, age)) / total_weight


def forecast_traffic(traffic: DataFrame, cutoff: date, n_days: int) -> DataFrame:
    """Forecast `n_days` of outlet traffic from `cutoff` as level times weekday seasonality.

    `baseline` is the outlet's unweighted daily mean since the earliest date across all outlets.
    """
    day = F.col("business_date")
    n_transactions = F.col("n_transactions")
    age = F.datediff(F.lit(cutoff), day) - 1
    history = traffic.filter(day < cutoff)
    weekday_totals = F.array(
        *[total(F.when(F.weekday(day) == index, n_transactions)) for index in range(7)]
    )
    outlets = history.groupBy("outlet_id").agg(
        smoothed_level(n_transactions, age, TRAFFIC_HALF_LIFE_DAYS).alias("level"),
        weekday_totals.alias("per_weekday"),
        F.sum(n_transactions).alias("n_total"),
        F.min(age).alias("silent_days"),
        (F.sum(n_transactions) / (F.max(age) - F.min(age) + 1)).alias("rate_when_open"),
    )
    global_totals, n_history_days = history.agg(weekday_totals, F.max(age) + 1).first()
    global_shares = F.lit(
        [count / max(1, sum(global_totals)) for count in global_totals]
    )

    weekday = F.weekday(day)
    inactive_days = F.col("silent_days")
    prior_weight = WEEKDAY_PRIOR_TRANSACTIONS
    share = (F.col("per_weekday")[weekday] + prior_weight * global_shares[weekday]) / (
        F.col("n_total") + prior_weight
    )
    is_closed = (inactive_days >= CLOSED_AFTER_DAYS) & (
        inactive_days * F.col("rate_when_open") > CLOSED_AFTER_MISSED_SALES
    )
    horizon = F.array(*[F.date_add(F.lit(cutoff), offset) for offset in range(n_days)])
    return outlets.withColumn("business_date", F.explode(horizon)).select(
        "outlet_id",
        day,
        (F.col("n_total") / n_history_days).alias("baseline"),
        F.when(is_closed, 0.0).otherwise(7 * F.col("level") * share).alias("forecast"),
    )


def forecast_demand(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Forecast weekly units per item, with actuals for the weeks before and from `cutoff`."""
    weeks_back = F.floor((F.datediff(F.lit(cutoff), "business_date") - 1) / 7)
    age = F.when(weeks_back >= 0, weeks_back)
    units = F.col("units")
    return (
        purchases.groupBy("item_id")
        .agg(
            total(F.when(weeks_back == -1, units)).alias("actual"),
            total(F.when(weeks_back == 0, units)).alias("last_week"),
            smoothed_level(units, age, DEMAND_HALF_LIFE_WEEKS).alias("forecast"),
        )
        .dropna(subset="forecast")
    )


def outlet_traffic_forecast(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = TRAFFIC_CUTOFF,
    n_days: int = 14,
) -> DataFrame:
    """Forecast daily transactions per outlet starting at `cutoff`, for staff planning.

    The output includes `actual` and a naive `baseline`, so a past cutoff gives a backtest.
    """
    traffic = materialize(
        count_daily_traffic(Extracts(spark, source_dir)["pos_transactions"])
    )
    join_key = ["outlet_id", "business_date"]
    actual = F.zeroifnull("n_transactions").alias("actual")
    with_actuals = forecast_traffic(traffic, cutoff, n_days).join(
        traffic, join_key, "left"
    )
    return with_actuals.select(*join_key, actual, "baseline", "forecast")


def item_demand_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast each item's units for the week starting at `cutoff`, for stock replenishment.

    The output includes `actual` and the naive `last_week` baseline, so a past cutoff gives a
    backtest.
    """
    source = Extracts(spark, source_dir)
    return forecast_demand(
        get_purchases(source["pos_transactions"], source["pos_lines"]), cutoff
    )
