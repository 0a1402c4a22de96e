"""Item recommendations for loyalty card customers, using peer-group collaborative filtering.

A customer's favourite is the item whose purchase count most exceeds the count expected from their
total purchases. Customers with the same favourite form a peer group. An item's score is the share
of peers who bought it, smoothed towards its share of all customers when the group is small.

Each group thus has one full ranking of the catalog, and customers get its top items that they have
not bought. No interactions are dropped, no item pairs are built, and cost is linear in purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import BLOCK_ROWS, lookup, shuffle_if_large
from tillworks.operators.ordered import running_totals, top_n_per_group
from tillworks.plans.receipts import get_purchases
from tillworks.session import get_shuffle_partitions
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize

# The default cutoff gives a backtest that runs to the end of June 2024.
CUTOFF = date(2024, 6, 3)

# Weight of the global popularity prior, as an equivalent number of peers.
PRIOR_PEERS = 10

_RECOMMENDATION_KEY = ["customer_id", "item_id"]
_SLOT_KEY = ["slot_hash", "list_id", "is_general", "place"]


def recommend(history: DataFrame, n: int) -> DataFrame:
    """Return each customer's `n` top-scoring items among those only other customers have bought."""
    interactions = materialize(
        history.groupBy(*_RECOMMENDATION_KEY).agg(F.count("*").alias("times"))
    )
    popularity_aggs = F.count("*").alias("buyers"), F.sum("times").alias("sales")
    items = materialize(interactions.groupBy("item_id").agg(*popularity_aggs))
    item_lookup = shuffle_if_large(items)
    customers = materialize(_with_favourites(interactions, item_lookup))
    prior = F.col("buyers") * PRIOR_PEERS / max(1, customers.count())

    # Each group ranks only the items its members bought. The global ranking, keyed by a null
    # favourite, is the fallback for all other items.
    peer_interactions = interactions.join(shuffle_if_large(customers), "customer_id")
    peer_counts = peer_interactions.groupBy("favourite", "item_id").count()
    scores = peer_counts.join(item_lookup, "item_id").unionByName(
        items, allowMissingColumns=True
    )
    scores = scores.select(
        "favourite",
        "item_id",
        (-F.zeroifnull("count") - prior).alias("best_first"),
        F.lit(1).alias("items"),
    )
    ranked = running_totals(scores, ["favourite"], ["best_first", "item_id"], ["items"])
    ranked = ranked.select(
        "item_id", "best_first", *_slot_key_columns(F.col("items_before"))
    )
    # Force a sort-merge join: Spark uses the pre-explode size and would broadcast the slots.
    slots = _generate_candidate_slots(customers, n).hint("merge")
    candidates = (
        lookup(slots, ranked, _SLOT_KEY, "inner")
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(F.min("best_first").alias("best_first"))
        .join(interactions.hint("merge"), _RECOMMENDATION_KEY, "left_anti")
    )
    top_items = top_n_per_group(
        candidates, ["customer_id"], ["best_first", "item_id"], n, "item_rank"
    )
    return top_items.select("customer_id", "item_rank", "item_id")


def item_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF, n: int = 10
) -> DataFrame:
    """Recommend `n` items that each customer has not bought, based on similar customers.

    Only purchases before `cutoff` are used. `hit` marks items that the customer later bought.
    """
    source = Extracts(spark, source_dir)
    purchases = get_purchases(
        source["pos_transactions"], source["pos_lines"], "customer_id"
    )
    is_holdout = (F.col("business_date") >= cutoff).alias("later")
    purchases = materialize(purchases.select(*_RECOMMENDATION_KEY, is_holdout))
    holdout = (
        purchases.filter("later")
        .select(*_RECOMMENDATION_KEY, F.col("later").alias("hit"))
        .distinct()
    )
    recommendations = recommend(purchases.filter(~F.col("later")), n)
    recommendations = recommendations.join(
        holdout.hint("merge"), _RECOMMENDATION_KEY, "left"
    )
    return recommendations.select("customer_id", "item_rank", "item_id", "hit").fillna(
        {"hit": False}
    )


def _with_favourites(interactions: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's distinct item count (`n_owned`) and `favourite` item."""
    total_sales = items.agg(F.sum("sales")).first()[0] or 1
    count_aggs = [F.count("*").alias("n_owned"), F.sum("times").alias("n_bought")]
    customers = shuffle_if_large(
        materialize(interactions.groupBy("customer_id").agg(*count_aggs))
    )
    residual = F.col("times") - F.col("n_bought") * (F.col("sales") / total_sales)
    return (
        lookup(interactions.join(items, "item_id"), customers, "customer_id")
        .groupBy("customer_id", "n_owned")
        .agg(F.max(F.struct(residual, "item_id"))["item_id"].alias("favourite"))
    )


def _generate_candidate_slots(customers: DataFrame, n: int) -> DataFrame:
    """Generate the first `n_owned + n` positions in each customer's group and global rankings.

    This is enough to cover `n` unpurchased items. Positions are generated in blocks to avoid task
    skew from customers who have bought most of the catalog.
    """
    last_position = F.col("n_owned") + n - 1
    block_start = F.col("first")
    blocks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_position, F.lit(BLOCK_ROWS)))
    )
    blocks = blocks.repartition(
        get_shuffle_partitions(customers.sparkSession), "customer_id", "first"
    )
    positions = F.sequence(
        block_start, F.least(block_start + BLOCK_ROWS - 1, last_position)
    )
    return (
        blocks.withColumn("place", F.explode(positions))
        .withColumn("favourite", F.explode(F.array("favourite", F.lit(None))))
        .select("customer_id", *_slot_key_columns(F.col("place")))
    )


def _slot_key_columns(position: Column) -> list[Column]:
    """Build non-null join keys from `favourite` and `position`. The hash speeds up sorting."""
    keys = [F.zeroifnull("favourite"), F.isnull("favourite"), position]
    return [key.alias(name) for key, name in zip([F.hash(*keys), *keys], _SLOT_KEY)]
