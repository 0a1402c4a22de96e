"""Find catalog items with near-duplicate names as candidates for merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import ascii_lower
from tillworks.operators.joins import join_in_blocks
from tillworks.operators.similarity import find_similar_pairs
from tillworks.plans.masters import get_current_items
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

MIN_SIMILARITY = 0.8


def find_similar_items(
    items: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Pair items by trigram similarity of their names, ignoring ASCII case and surrounding spaces.

    Each distinct name is hashed and compared once, regardless of how many items share it. Name
    pairs are expanded to item pairs only in the last step, when all remaining pairs are matches.
    """
    normalized = items.select("item_id", ascii_lower(F.trim("item_name")).alias("name"))
    normalized = normalized.filter(F.length("name") >= 3)
    distinct_names = materialize(
        normalized.groupBy("name").agg(
            F.min("item_id").alias("id"), F.count("*").alias("n_items")
        )
    )
    items_by_name = materialize(
        normalized.join(distinct_names, "name").select("id", "item_id", "n_items")
    )

    fuzzy_matches = find_similar_pairs(
        distinct_names.withColumnRenamed("name", "text"), min_similarity
    )
    exact_matches = distinct_names.filter(F.col("n_items") > 1).select(
        "id", "id", F.lit(1.0)
    )
    left_items = (
        fuzzy_matches.union(exact_matches)
        .join(distinct_names.select(F.col("id").alias("b"), "n_items"), "b")
        .join(items_by_name.select("id", "item_id").toDF("a", "one"), "a")
    )
    pairs = join_in_blocks(
        left_items,
        items_by_name.toDF("b", "other", "n_items"),
        ["b"],
        "n_items",
        "other",
    )
    return pairs.filter("a != b OR one < other").select(
        F.least("one", "other").alias("item_id"),
        F.greatest("one", "other").alias("other_id"),
        "similarity",
    )


def near_duplicate_items(
    spark: SparkSession, source_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of likely duplicate items by name similarity.

    Every `similarity` is exact and identical names are always paired. Up to one in 200 pairs
    exactly at the `min_similarity` threshold may be missed.
    """
    return find_similar_items(
        get_current_items(Extracts(spark, source_dir)["item_records"]), min_similarity
    )
