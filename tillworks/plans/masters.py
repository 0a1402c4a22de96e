"""Master tables: one typed, current row per item, outlet, manufacturer and organization unit.

Each job overwrites its table in `schema_dir`, then reads it back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import cast_decimals_to_double
from tillworks.functions.text import trim_to_null, whole_number
from tillworks.operators.graph import find_roots
from tillworks.operators.joins import lookup
from tillworks.operators.versions import latest
from tillworks.plans import schemas
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import store


def get_current_items(item_records: DataFrame) -> DataFrame:
    """Return the latest record for each item."""
    return latest(item_records, ["item_id"])


def get_current_outlets(outlet_records: DataFrame) -> DataFrame:
    """Return the latest record for each outlet."""
    return latest(outlet_records, ["outlet_id"])


def build_org_links(org_units: DataFrame) -> DataFrame:
    """Return the organization hierarchy as child-to-parent edges."""
    return org_units.select(
        F.col("org_id").alias("node"), F.col("parent_id").alias("next")
    )


def build_items(item_records: DataFrame, manufacturer_records: DataFrame) -> DataFrame:
    """Build the item dimension. Pack sizes that are not whole numbers become null."""
    items = get_current_items(item_records).select(
        "item_id",
        trim_to_null("item_name").alias("item_name"),
        "manufacturer_id",
        "category",
        whole_number("pack_size").alias("size"),
        "list_price",
    )
    return _mark_not_inferred(
        lookup(items, _manufacturer_names(manufacturer_records), "manufacturer_id")
    )


def build_outlets(outlet_records: DataFrame, org_units: DataFrame) -> DataFrame:
    """Build the outlet dimension, with each outlet's organization unit and parent unit names."""
    outlets = get_current_outlets(outlet_records).withColumns(
        {"outlet_name": trim_to_null("outlet_name"), "city": trim_to_null("city")}
    )
    return _mark_not_inferred(outlets.join(_unit_names(org_units), "org_id", "left"))


def build_manufacturers(
    manufacturer_records: DataFrame, item_records: DataFrame
) -> DataFrame:
    """Build the manufacturer dimension, with the count and price range of current items."""
    catalog_stats = (
        get_current_items(item_records)
        .groupBy("manufacturer_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min("list_price").alias("min_price"),
            F.max("list_price").alias("max_price"),
        )
    )
    return (
        _manufacturer_names(manufacturer_records)
        .join(catalog_stats, "manufacturer_id", "left")
        .fillna({"n_items": 0})
    )


def build_organization(org_units: DataFrame, outlet_records: DataFrame) -> DataFrame:
    """Return each unit's root, depth, outlet count and `tree_state` ('ok', 'orphan' or 'cycle')."""
    outcome = F.col("outcome")
    has_root = outcome == "end"
    tree_state = (
        F.when(has_root, "ok").when(outcome == "dangling", "orphan").otherwise("cycle")
    )
    hierarchy = find_roots(build_org_links(org_units)).select(
        F.col("node").alias("org_id"),
        tree_state.alias("tree_state"),
        F.when(has_root, F.col("last_node")).alias("root_id"),
        F.when(has_root, F.col("n_links")).alias("depth"),
    )
    outlet_counts = (
        get_current_outlets(outlet_records)
        .groupBy("org_id")
        .agg(F.count("*").alias("n_outlets"))
    )
    return (
        _unit_names(org_units)
        .join(hierarchy, "org_id")
        .join(outlet_counts, "org_id", "left")
        .fillna({"n_outlets": 0})
    )


def item_master(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Rebuild the item master table from the latest record for each item.

    Trims names and adds the manufacturer name. Malformed pack sizes become null, so a data entry
    error never fails the load.
    """
    source = Extracts(spark, source_dir)
    items = build_items(source["item_records"], source["manufacturer_records"])
    return cast_decimals_to_double(
        store(items, schemas.ITEM_MASTER, schema_dir).drop("inferred", "usage")
    )


def outlet_master(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Rebuild the outlet master table, with organization unit and parent unit names.

    Outlets with a null or unmatched `org_id` are kept, with null unit names.
    """
    source = Extracts(spark, source_dir)
    outlets = build_outlets(source["outlet_records"], source["org_units"])
    return store(outlets, schemas.OUTLET_MASTER, schema_dir).drop("inferred", "usage")


def manufacturer_master(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Rebuild the manufacturer master table, with current catalog statistics.

    Each item is attributed to the manufacturer in its latest record. Manufacturers without items
    have null prices.
    """
    source = Extracts(spark, source_dir)
    manufacturers = build_manufacturers(
        source["manufacturer_records"], source["item_records"]
    )
    return cast_decimals_to_double(
        store(manufacturers, schemas.MANUFACTURER_MASTER, schema_dir)
    )


def organization_master(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Rebuild the organization master table, with each unit's root and depth.

    Manually maintained hierarchies can be invalid. A unit with a missing ancestor is marked
    'orphan', and a unit in or below a cycle is marked 'cycle'; neither has a root. `n_outlets`
    counts only the outlets assigned directly to the unit.
    """
    source = Extracts(spark, source_dir)
    units = build_organization(source["org_units"], source["outlet_records"])
    return store(units, schemas.ORGANIZATION_MASTER, schema_dir)


def _mark_not_inferred(dimension: DataFrame) -> DataFrame:
    return dimension.withColumns({"inferred": F.lit(False), "usage": F.lit(None)})


def _manufacturer_names(manufacturer_records: DataFrame) -> DataFrame:
    return latest(manufacturer_records, ["manufacturer_id"]).select(
        "manufacturer_id", trim_to_null("manufacturer_name").alias("manufacturer")
    )


def _unit_names(org_units: DataFrame) -> DataFrame:
    units = org_units.select(
        "org_id", trim_to_null("org_name").alias("org_name"), "parent_id"
    )
    parents = units.select("org_id", "org_name").toDF("parent_id", "parent_name")
    return units.join(parents, "parent_id", "left")
