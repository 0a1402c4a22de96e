"""Approximate reports built on mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.hashing import fingerprint
from tillworks.functions.money import cast_decimals_to_double
from tillworks.plans.receipts import LINE_KEY, deduplicate_headers, get_purchases
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import Table, TableSpec

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_MIN_SHARE = 0.002
SKETCH_MERGE_GROUPS = 256

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    "item_id BIGINT, n_lines BIGINT, buyers BINARY, month DATE",
    key=("item_id", "month"),
    partition_by=("month",),
)


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute a line count and a HyperLogLog sketch of distinct buyers per item and month."""
    return purchases.groupBy("item_id", "month").agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"),
    )


def update_buyer_sketches(
    sketches: Table, new_purchases: DataFrame, delivery_id: str
) -> None:
    """Merge a delivery's purchases into the monthly sketches, unless it was already processed."""
    if delivery_id not in (processed_ids := sketches.note("deliveries", [])):
        partitions = sketches.partitions_of(new_purchases)
        combined = sketches.read(partitions).unionByName(
            build_buyer_sketches(new_purchases)
        )
        sketches.replace(
            _merge_sketches(combined, "item_id", "month"),
            partitions,
            deliveries=[*processed_ids, delivery_id],
        )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per item for each month and across all months (period 'all')."""
    monthly = sketches.withColumn("period", F.date_format("month", "yyyy-MM")).drop(
        "month"
    )
    overall = _merge_sketches(sketches, "item_id").withColumn("period", F.lit("all"))
    return monthly.unionByName(overall).select(
        "item_id",
        "period",
        "n_lines",
        F.hll_sketch_estimate("buyers").alias("n_buyers"),
    )


def estimate_basket_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate quantiles of receipt totals per retailer and month, within 0.01% rank error."""
    percentiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return headers.groupBy("retail_id", "month").agg(
        F.count("*").alias("n_transactions"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values that occur in at least `min_share` of the non-null rows, in a single pass.

    Frequent-items sketches are sized to keep the frequency error below a quarter of
    `min_share`. No value at or above that share is missed, and none below half of it is returned.
    Partial sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = math.ceil(12 / min_share)
    merge_group = F.spark_partition_id() % SKETCH_MERGE_GROUPS
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(max_items_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    # Group by a constant because an ungrouped sketch merge fails on empty partitions.
    constant_key = F.lit(True)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(merge_group)
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        .groupBy(constant_key)
        .agg(merged.alias("sketch"), F.sum("n_rows").alias("total_rows"))
        .select(F.inline(top_k).alias(column, "est_rows"), "total_rows")
        .filter(F.col("est_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def approx_item_buyers(
    spark: SparkSession,
    source_dir: str,
    schema_dir: str | None = None,
    extend: bool = False,
) -> DataFrame:
    """Estimate the number of distinct customers who bought each item, monthly and overall.

    Distinct counts are not additive, but the stored sketches are mergeable, so the overall count
    needs no rescan of the lines. With `extend`, the extracts contain only new receipts, which are
    merged into the sketches. Reruns are idempotent: a delivery is identified by a fingerprint of
    its line keys.
    """
    source = Extracts(spark, source_dir)
    sketches = Table(spark, BUYER_SKETCHES, schema_dir)
    purchases = get_purchases(
        source["pos_transactions"], source["pos_lines"], "customer_id"
    )
    delivery_id = source["pos_lines"].agg(fingerprint(*LINE_KEY)).first()[0]
    if extend:
        update_buyer_sketches(sketches, purchases, delivery_id)
    else:
        sketches.replace(build_buyer_sketches(purchases), deliveries=[delivery_id])
    return estimate_buyers(sketches.read())


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of receipt totals per retailer and month, without a full sort.

    `p50`, `p90` and `p99` are observed totals whose ranks are very close to those percentiles.
    """
    raw_headers = Extracts(spark, source_dir)["pos_transactions"].dropna(
        subset=["sold_at", "total_amount"]
    )
    return cast_decimals_to_double(
        estimate_basket_quantiles(deduplicate_headers(raw_headers))
    )


def approx_heavy_items(
    spark: SparkSession, source_dir: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find items that appear on at least `min_share` of the raw lines, using bounded memory.

    These are the hot keys in any join or aggregation by item. Lines are not deduplicated.
    """
    return find_heavy_hitters(
        Extracts(spark, source_dir)["pos_lines"], "item_id", min_share
    )


def _merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_lines").alias("n_lines"), F.hll_union_agg("buyers").alias("buyers")
    )
