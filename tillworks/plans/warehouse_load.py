"""End-to-end load for one or all retailers: master and trade tables, validation and history flag.

Tenants without a history flag get a historical load; the rest get an incremental load. The flag is
written last, so a failed run can safely be retried.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.concurrency import run_together
from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.operators.joins import union_all
from tillworks.plans import schemas
from tillworks.plans.arrivals import POSTING_DAYS, Arrivals
from tillworks.plans.first_load import load_masters, load_trade
from tillworks.plans.increment import load_increment
from tillworks.plans.labels import ITEM_LABELS, refresh_labels
from tillworks.plans.load_checks import check_load
from tillworks.plans.tenants import find_tenant, look_up_tenants, registered_tenants
from tillworks.session import default_settings
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import TableSpec
from tillworks.sources.warehouse import DEFAULT_ENVIRONMENT, Schemas, Tenant, Warehouse

_log = logging.getLogger(__name__)

HISTORICAL = "historical"
INCREMENTAL = "incremental"

# Expected maximum delay between a row's posting time and its arrival. Rows that arrive later force
# a rescan of their posting day.
POSTING_DELAY_HOURS = 24

# Daily aggregates and key checks hold nearly one group per line item read by a task. The default
# 128 MB split yields about ten million groups, which spill to disk and require an external sort.
_LOAD_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

EXTRACT_BY_TABLE = {
    schemas.ITEM_MASTER: "item_records",
    schemas.OUTLET_MASTER: "outlet_records",
    schemas.MANUFACTURER_MASTER: "manufacturer_records",
    schemas.TRANSACTION_MASTER: "pos_transactions",
}


@dataclass(frozen=True)
class WarehouseLoad:
    """Loads tenants from one batch of source extracts.

    `track_changes` applies the header change log (CDC) in this load and all later ones. If
    `relabel` is false, an incremental load reuses the previous load's line item labels and does
    not rewrite any month partitions for name changes.
    """

    warehouse: Warehouse
    source: Extracts
    lookback: timedelta = timedelta(hours=POSTING_DELAY_HOURS)
    track_changes: bool = False
    relabel: bool = True

    def run(self, tenants: Sequence[Tenant]) -> dict[Tenant, str]:
        """Load each tenant in the mode determined by its history flag, and return those modes.

        Historical loads share a single pass, as do incremental loads of tenants that were last
        loaded together.
        """
        modes, load_groups = {}, defaultdict(list)
        for tenant in tenants:
            target = self.warehouse.open([tenant])
            modes[tenant] = INCREMENTAL if target.history_flag(tenant) else HISTORICAL
            shared_specs = (
                (ITEM_LABELS, POSTING_DAYS) if modes[tenant] == INCREMENTAL else ()
            )
            last_load_folders = [
                folder
                for spec in shared_specs
                for folder in target.table(spec).folders()
            ]
            track_changes = self.track_changes or target.follows_changes(tenant)
            load_groups[modes[tenant], track_changes, *last_load_folders].append(tenant)
        for (mode, track_changes, *_), group in load_groups.items():
            _log.info(
                "%s load of retailers %s", mode, [tenant.retail_id for tenant in group]
            )
            with default_settings(self.warehouse.spark, _LOAD_SETTINGS):
                self._load(self.warehouse.open(group), mode, track_changes)
        return modes

    def _load(self, target: Schemas, mode: str, track_changes: bool) -> None:
        detect_arrivals = partial(
            Arrivals, target, self.source, self.lookback, track_changes
        )
        if mode == HISTORICAL:
            load_masters(target, self.source, track_changes)
            load_trade(target, self.source)
            _, arrivals = run_together(
                target.spark, [partial(check_load, target), detect_arrivals]
            )
        else:
            if self.relabel:
                refresh_labels(target, self.source)
            arrivals = detect_arrivals()
            check_load(target, load_increment(target, arrivals, track_changes))

        flags = arrivals.next_flags()
        for tenant, flag in flags.items():
            target.set_history_flag(tenant, flag)
        target.publish()
        _log.info("checked and published: %s", flags)


def summarize_tenant(warehouse: Warehouse, tenant: Tenant) -> DataFrame:
    """Return each tenant table's row count and total amount, or nulls if it does not exist yet."""
    published = warehouse.open([tenant])
    one_row = warehouse.spark.range(1, numPartitions=1)

    def build_row_metrics(spec: TableSpec) -> DataFrame:
        """Return a count of 1 and an amount per row, plus a seed row so that no table is omitted."""
        table = published.table(spec)
        name = F.lit(spec.name)
        amount_cols = [
            col for col in ("total_amount", "net_sales") if col in spec.schema.names
        ]
        seed_value = F.lit(0 if table.exists() else None)
        seed_row = one_row.select(
            name, seed_value, seed_value if amount_cols else F.lit(None)
        )
        row_metrics = table.read().select(name, F.lit(1), *amount_cols or [F.lit(None)])
        return seed_row.union(row_metrics).toDF("table_name", "n_rows", "amount")

    sums = F.sum("n_rows").alias("n_rows"), F.sum("amount").cast("double").alias(
        "amount"
    )
    return (
        union_all(map(build_row_metrics, schemas.TENANT_TABLES))
        .groupBy("table_name")
        .agg(*sums)
    )


def retail_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    retail_id: int | None = None,
    lookback_hours: int = POSTING_DELAY_HOURS,
    track_changes: bool = False,
    relabel: bool = True,
) -> DataFrame:
    """Load a source batch into one retailer's warehouse.

    The first run is a full load, and later runs are incremental. `retail_id` defaults to the
    smallest registered retailer ID. Returns the current row count and total amount for each of
    the retailer's eight tables.
    """
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, environment)
    tenant = find_tenant(source["retailers"], retail_id)
    lookback = timedelta(hours=lookback_hours)
    WarehouseLoad(warehouse, source, lookback, track_changes, relabel).run([tenant])
    return summarize_tenant(warehouse, tenant)


def all_tenants_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    lookback_hours: int = POSTING_DELAY_HOURS,
    track_changes: bool = False,
    relabel: bool = True,
) -> DataFrame:
    """Load a source batch into all retailers' warehouses in a single pass.

    This is far cheaper than loading each retailer separately, as the lines are scanned only once.
    Returns one row per retailer; headers of retailers without a schema are counted in `n_rejected`.
    """
    source = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, environment)
    tenants = registered_tenants(source["retailers"])
    lookback = timedelta(hours=lookback_hours)
    WarehouseLoad(warehouse, source, lookback, track_changes, relabel).run(tenants)

    published = warehouse.open(tenants)
    headers = source["pos_transactions"]
    is_loaded = F.col("retail_id").isin([tenant.retail_id for tenant in tenants])
    report = look_up_tenants(source["retailers"], headers.filter(~is_loaded))
    report = report.withColumnRenamed("n_transactions", "n_rejected")
    measures = {
        schemas.TRANSACTION_MASTER: [F.count("*").alias("n_transactions")],
        schemas.MARKET_BASKET: [F.count("*").alias("n_baskets")],
        schemas.TRANSACTION_LINE_ITEM: [
            F.count("*").alias("n_lines"),
            F.sum("net_sales").alias("net_sales"),
        ],
    }
    for spec, agg_exprs in measures.items():
        table_totals = published.table(spec).read().groupBy("retail_id").agg(*agg_exprs)
        report = report.join(table_totals, "retail_id", "left")
    return cast_decimals_to_double(report.fillna(0)).select(
        "retail_id",
        "schema_name",
        is_loaded.alias("loaded"),
        *("n_transactions", "n_baskets", "n_lines", "net_sales", "n_rejected"),
    )


def master_tables_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
    retail_id: int | None = None,
    schema_name: str | None = None,
    dimensions_only: bool = False,
) -> DataFrame:
    """Atomically rebuild a retailer's item, outlet, manufacturer and header tables.

    For each table, `n_superseded` counts the source rows that were old versions or duplicates.
    `schema_name` overrides the schema in the registry. `dimensions_only` skips the headers; use it
    to refresh the dimensions of a retailer that is already loaded.
    """
    source = Extracts(spark, source_dir)
    registered = find_tenant(source["retailers"], retail_id)
    tenant = Tenant(registered.retail_id, schema_name or registered.schema_name)
    target = Warehouse(spark, warehouse_dir, environment).open([tenant])
    if target.follows_changes(tenant) and not dimensions_only:
        raise ValueError("reloading the headers alone would undo their tracked changes")
    tables = schemas.DIMENSIONS if dimensions_only else schemas.MASTER_TABLES
    load_masters(target, source, tables=tables)

    def reconcile_row_counts(spec: TableSpec) -> DataFrame:
        source_counts = source[EXTRACT_BY_TABLE[spec]].groupBy(*spec.key).count()
        joined = target.table(spec).read().join(source_counts, list(spec.key), "left")
        return joined.agg(
            F.lit(spec.name).alias("table_name"),
            total("count").alias("n_source_rows"),
            F.count("*").alias("n_rows"),
            (total("count") - F.count("*")).alias("n_superseded"),
        )

    return union_all(map(reconcile_row_counts, tables))
