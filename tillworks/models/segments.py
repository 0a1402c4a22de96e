"""Segmentation of loyalty card customers by the category mix of their purchases.

Profiles stay sparse throughout, holding only the categories that a customer has bought from.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.concurrency import run_together
from tillworks.operators.joins import lookup
from tillworks.operators.ordered import running_totals
from tillworks.plans.masters import get_current_items
from tillworks.plans.receipts import bought, get_sold_lines
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import TableSpec, store

# K-means can converge to a poor local optimum, so keep the best of several initializations.
N_STARTS = 3

SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    "segment INT, category STRING, n_customers BIGINT, mean_share DOUBLE",
    key=("segment", "category"),
)


def compute_category_shares(lines: DataFrame) -> DataFrame:
    """Compute each customer's total `n_lines` and each purchased category's `share` of it."""
    n_lines = F.sum("count").over(Window.partitionBy("customer_id"))
    counts = lines.groupBy("customer_id", "category").count()
    return counts.withColumns(
        {"n_lines": n_lines, "share": F.col("count") / n_lines}
    ).drop("count")


def assign_segments(shares: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Assign a k-means `segment` to each `customer_id`. Expects `shares` to be materialized."""
    categories = shares.select("category", F.lit(1).alias("categories")).distinct()
    n_categories = categories.count()
    if not n_categories:
        return shares.select("customer_id", F.lit(0).alias("segment"))
    categories = categories.withColumn("catalog", F.lit(0))
    category_index = running_totals(
        categories, ["catalog"], ["category"], ["categories"]
    )
    entry = F.struct(F.col("categories_before").alias("index"), "share")
    profiles = lookup(shares, category_index, "category").groupBy("customer_id")
    features = _sparse_vector(n_categories, F.sort_array(F.collect_list(entry)))
    vectors = materialize(profiles.agg(features.alias("features")))

    estimators = [
        KMeans(k=n_segments, seed=seed + i, predictionCol="segment")
        for i in range(N_STARTS)
    ]
    models = run_together(
        vectors.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    n_segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by their share of purchases per category, for any number of categories.

    Each segment's centroid is stored, one row per category, to help interpret the segment.
    `distance` is the squared Euclidean distance from a customer's profile to that centroid.
    """
    source = Extracts(spark, source_dir)
    items = (
        get_current_items(source["item_records"]).select("item_id", "category").dropna()
    )
    loyalty_headers = source["pos_transactions"].dropna(subset="customer_id")
    lines = lookup(
        get_sold_lines(loyalty_headers, bought(source["pos_lines"])),
        items,
        "item_id",
        "inner",
    )
    shares = materialize(compute_category_shares(lines))
    assignments = materialize(assign_segments(shares, n_segments, seed))
    shares = shares.join(assignments, "customer_id")

    share, mean = F.col("share"), F.col("mean_share")
    sizes = assignments.groupBy("segment").agg(F.count("*").alias("n_customers"))
    sums = lookup(shares.groupBy("segment", "category").sum("share"), sizes, "segment")
    centroids = sums.withColumn(
        "mean_share", F.col("sum(share)") / F.col("n_customers")
    )
    centroids = store(centroids, SEGMENT_PROFILES, schema_dir)

    # Each missing category adds its squared mean, so start from the centroid's squared norm.
    squared_norms = centroids.groupBy("segment").agg(F.sum(mean**2).alias("norm"))
    distance = F.greatest(
        F.col("norm") + F.sum((share - mean) ** 2 - mean**2), F.lit(0.0)
    )
    return (
        lookup(
            shares, lookup(centroids, squared_norms, "segment"), ["segment", "category"]
        )
        .groupBy("customer_id", "n_lines", "segment", "norm")
        .agg(distance.alias("distance"))
        .drop("norm")
    )


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector column via JSON, since MLlib has no column function for this."""
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector = F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector.alias("vector"))), schema)["vector"]
