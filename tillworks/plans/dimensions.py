"""Dimension maintenance between full loads: upserts, SCD Type 2 history and inferred members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.concurrency import run_together
from tillworks.functions.money import cast_decimals_to_double
from tillworks.operators.joins import anti_join, union_all
from tillworks.operators.merge import upsert_newer
from tillworks.operators.ordered import forward_fill, running_totals
from tillworks.operators.versions import latest
from tillworks.plans.masters import get_current_items
from tillworks.plans.receipts import deduplicate_headers, deduplicate_lines
from tillworks.plans.schemas import ITEM_MASTER, OUTLET_MASTER
from tillworks.sources.extracts import SCHEMAS, Extracts
from tillworks.sources.tables import Table, TableSpec, store

CURRENT_CATALOG = TableSpec(
    "current_catalog",
    f"{SCHEMAS['item_records']}, first_delivery INT, last_delivery INT",
    key=("item_id",),
)

ITEM_HISTORY = TableSpec(
    "item_history",
    """item_id BIGINT, version_number INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,
       manufacturer_id BIGINT, category STRING, list_price DECIMAL(10,2)""",
    key=("item_id", "version_number"),
)
TRACKED_ITEM_COLUMNS = ("manufacturer_id", "category", "list_price")


def upsert_items(catalog: Table, item_records: DataFrame, delivery: int) -> None:
    """Upsert one catalog delivery. An older version never overwrites a newer one."""
    audit_cols = {"first_delivery": F.lit(delivery), "last_delivery": F.lit(delivery)}
    items = get_current_items(item_records).withColumns(audit_cols)
    upsert_newer(catalog, items, "row_version", keep_stored=("first_delivery",))


def build_item_history(item_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each item's manufacturer, category and price.

    `valid_to` is exclusive, and null for the current version. Updates with no timestamp are
    ignored, and timestamp ties are resolved by the highest row version.
    """
    updates = latest(
        item_records.dropna(subset="updated_at"), ["item_id", "updated_at"]
    )
    updates = updates.select(
        "item_id", F.col("updated_at").alias("valid_from"), *TRACKED_ITEM_COLUMNS
    )
    tracked_values = F.struct(*TRACKED_ITEM_COLUMNS)
    changes = (
        forward_fill(updates, ["item_id"], ["valid_from"], tracked_values, "previous")
        .filter(~tracked_values.eqNullSafe(F.col("previous")))
        .select(*updates.columns, F.lit(1).alias("periods"))
    )
    periods = running_totals(changes, ["item_id"], ["valid_from"], ["periods"])
    end_times = periods.select("item_id", "periods_before", "valid_from")
    return periods.withColumn("version_number", F.col("periods_before") + 1).join(
        end_times.toDF("item_id", "version_number", "valid_to"),
        ["item_id", "version_number"],
        "left",
    )


def add_placeholders(
    master: Table, facts: DataFrame, seen_at: Column | str = "posted_at"
) -> DataFrame:
    """Insert a placeholder for each id missing from the master, and return all its placeholders.

    `facts` must be deduplicated. Each placeholder is flagged `inferred` and records its id's row
    count and first and last seen times.
    """
    (key,) = master.spec.key
    usage = F.struct(
        F.count("*").alias("n_rows"),
        F.min(seen_at).alias("first_seen"),
        F.max(seen_at).alias("last_seen"),
    )
    partition_values = [F.min(name).alias(name) for name in master.spec.partition_by]
    used_ids = (
        facts.dropna(subset=key)
        .groupBy(key)
        .agg(usage.alias("usage"), *partition_values)
    )
    missing_members = anti_join(used_ids, master.read(), [key]).withColumn(
        "inferred", F.lit(True)
    )
    master.append(union_all([master.read_folders([]), missing_members]))
    return (
        master.read()
        .filter("inferred")
        .select(F.col(key).alias("member_id"), "usage.*")
    )


def upsert_catalog(
    spark: SparkSession, source_dir: str, schema_dir: str, delivery: int
) -> DataFrame:
    """Upsert a numbered delivery into the catalog table. Deliveries may arrive out of order.

    Each item records the delivery that first inserted it and the one that last updated it.
    """
    catalog = Table(spark, CURRENT_CATALOG, schema_dir)
    upsert_items(catalog, Extracts(spark, source_dir)["item_records"], delivery)
    return cast_decimals_to_double(catalog.read())


def item_history(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 table of each item's manufacturer, category and price.

    A point-in-time join gives the attributes in effect at the time of each sale. An item's versions
    are numbered from 1 and have contiguous validity periods.
    """
    history = build_item_history(Extracts(spark, source_dir)["item_records"])
    return cast_decimals_to_double(store(history, ITEM_HISTORY, schema_dir))


def infer_members(spark: SparkSession, source_dir: str, schema_dir: str) -> DataFrame:
    """Add inferred members for items and outlets in the POS data that the master tables lack.

    This keeps joins to the master tables from dropping sales. Returns all inferred members with
    their row counts and first and last seen times, for the master data owners to review.
    """
    source = Extracts(spark, source_dir)
    lines = deduplicate_lines(source["pos_lines"])
    headers = deduplicate_headers(source["pos_transactions"])
    items, outlets = run_together(
        spark,
        [
            lambda: add_placeholders(Table(spark, ITEM_MASTER, schema_dir), lines),
            lambda: add_placeholders(Table(spark, OUTLET_MASTER, schema_dir), headers),
        ],
    )
    return union_all(
        members.select(F.lit(name).alias("master"), "*")
        for name, members in {"item": items, "outlet": outlets}.items()
    )
