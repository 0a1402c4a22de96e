"""Frequent itemset and association rule mining."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import join_with_commas
from tillworks.mining.baskets import basket_entries, count_baskets, item_frequencies
from tillworks.operators.joins import lookup
from tillworks.plans.receipts import bought
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

MIN_SUPPORT = 0.004
MIN_CONFIDENCE = 0.2


def find_frequent_itemsets(lines: DataFrame, min_support: float) -> DataFrame:
    """Return the itemsets that meet `min_support`, as sorted `items`, `freq` and total `n_baskets`.

    Infrequent items are pruned before baskets are assembled. This bounds every basket at the mean
    basket size divided by `min_support`, regardless of its original size.
    """
    entries = materialize(basket_entries(lines))
    n_baskets = count_baskets(entries)
    min_freq = max(1, math.ceil(Fraction(str(min_support)) * n_baskets))
    frequent_items = item_frequencies(entries).filter(F.col("freq") >= min_freq)
    baskets = materialize(
        lookup(entries, frequent_items, "item_id", "left_semi")
        .groupBy("transaction_id")
        .agg(F.collect_list("item_id").alias("items"))
    )
    # FPGrowth rounds up a floating-point product; subtract 0.5 so the result is exactly min_freq.
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / max(baskets.count(), min_freq),
        numPartitions=entries.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.withColumns(
        {"items": F.sort_array("items"), "n_baskets": F.lit(n_baskets)}
    )


def build_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Build rules with a single-item `consequent`, checking confidence with exact arithmetic."""
    itemsets = materialize(itemsets)
    antecedents = itemsets.select("items", "freq").toDF("antecedent", "antecedent_freq")
    singletons = itemsets.filter(F.size("items") == 1).select(F.col("items")[0], "freq")
    rules = itemsets.withColumn("consequent", F.explode("items")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent"))
    )
    threshold = Fraction(str(min_confidence))
    freq, antecedent_freq, n_baskets = map(
        F.col, ("freq", "antecedent_freq", "n_baskets")
    )
    return (
        rules.join(antecedents, "antecedent")
        .filter(freq * threshold.denominator >= antecedent_freq * threshold.numerator)
        .join(singletons.toDF("consequent", "consequent_freq"), "consequent")
        .select(
            "antecedent",
            "consequent",
            (freq / n_baskets).alias("support"),
            (freq / antecedent_freq).alias("confidence"),
            (freq / antecedent_freq / (F.col("consequent_freq") / n_baskets)).alias(
                "lift"
            ),
        )
    )


def basket_itemsets(
    spark: SparkSession, source_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """List all itemsets with a support of at least `min_support`.

    A basket is the set of distinct items bought on one receipt, even if its header is missing.
    """
    lines = bought(Extracts(spark, source_dir)["pos_lines"])
    return find_frequent_itemsets(lines, min_support).select(
        join_with_commas("items").alias("items"), F.size("items").alias("size"), "freq"
    )


def basket_rules(
    spark: SparkSession,
    source_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """List association rules of the form "customers who buy X also buy Y".

    `confidence` is P(Y | X), and `lift` is the confidence divided by P(Y) across all baskets.
    """
    lines = bought(Extracts(spark, source_dir)["pos_lines"])
    rules = build_association_rules(
        find_frequent_itemsets(lines, min_support), min_confidence
    )
    return rules.withColumn("antecedent", join_with_commas("antecedent"))
