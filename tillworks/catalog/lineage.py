"""Link item ids that represent the same product through replacement chains or shared barcodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.operators.graph import connected_components, find_roots
from tillworks.operators.joins import lookup, union_all
from tillworks.plans.masters import get_current_items
from tillworks.plans.receipts import deduplicate_lines
from tillworks.sources.extracts import Extracts


def resolve_final_successors(item_records: DataFrame) -> DataFrame:
    """Return each item's final successor in the catalog and the number of hops to reach it.

    Both are null if the item's chain contains a cycle (`in_loop`).
    """
    edges = (
        get_current_items(item_records)
        .select("item_id", "replaced_by")
        .toDF("node", "next")
    )
    return find_roots(edges).select(
        F.col("node").alias("item_id"),
        F.col("last_node").alias("final_item_id"),
        F.col("n_links").cast("int"),
        (F.col("outcome") == "loop").alias("in_loop"),
    )


def with_lineage_units(successors: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Add `lineage_units`, the total units sold across items with the same final successor.

    An item whose chain contains a cycle is treated as its own lineage.
    """
    items = successors.withColumn("lineage", F.coalesce("final_item_id", "item_id"))
    units_sold = (
        deduplicate_lines(pos_lines)
        .groupBy("item_id")
        .agg(F.sum("units").alias("units"))
    )
    lineages = items.join(units_sold, "item_id", "left").groupBy("lineage")
    lineages = lineages.agg(total("units").alias("lineage_units"))
    return lookup(items, lineages, "lineage").drop("lineage")


def group_by_shared_barcode(item_records: DataFrame) -> DataFrame:
    """Group items that have ever shared a barcode, directly or transitively.

    Empty and all-zero barcodes are placeholders and are ignored. Each item is linked to the lowest
    item id with the same barcode, so a barcode on n items produces n edges rather than n squared.
    """
    barcodes = item_records.select("item_id", F.trim("barcode").alias("barcode"))
    barcodes = barcodes.filter(F.col("barcode").rlike("[^0]")).distinct()
    anchors = barcodes.groupBy("barcode").agg(F.min("item_id").alias("anchor"))
    edges = (
        lookup(barcodes, anchors, "barcode").select("item_id", "anchor").toDF("a", "b")
    )
    components = connected_components(edges).toDF("item_id", "group_id")

    anchor_barcodes = anchors.select(F.col("anchor").alias("item_id"), "barcode")
    members = (
        union_all([item_records.select("item_id"), anchor_barcodes])
        .groupBy("item_id")
        .agg(F.count("barcode").alias("n_anchored"))
        .join(components, "item_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "item_id"))
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("n_anchored").alias("n_barcodes")
    )
    members_with_stats = lookup(members, group_stats, "group_id")
    return members_with_stats.select("item_id", "group_id", "group_size", "n_barcodes")


def item_succession(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each item to the final successor in its replacement chain.

    `lineage_units` sums the units of all items with the same final successor, so a relaunched
    product keeps its sales history. Items whose chain contains a cycle are flagged `in_loop`.
    """
    source = Extracts(spark, source_dir)
    return with_lineage_units(
        resolve_final_successors(source["item_records"]), source["pos_lines"]
    )


def item_barcode_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign one `group_id` to all items connected by current or historical barcodes.

    A relisted product gets a new item id but starts with the old barcode, so a group most likely
    represents a single product. The `group_id` is the lowest item id in the group.
    """
    return group_by_shared_barcode(Extracts(spark, source_dir)["item_records"])
