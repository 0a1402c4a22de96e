"""Table maintenance: compact small files and list unreferenced folders.

Run these jobs only when there are no concurrent writers. They never delete data. A listed folder
can be removed once no query or catalog view that predates the job still references it.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.access import READABLE_TABLES
from tillworks.plans.arrivals import POSTING_DAYS
from tillworks.plans.labels import ITEM_LABELS, OUTLET_LABELS
from tillworks.plans.schemas import TRADE_TABLES
from tillworks.sources.tables import Table, open_table, list_partitions
from tillworks.sources.warehouse import DEFAULT_ENVIRONMENT, Warehouse

MAX_FOLDERS = 8


def compact_partitions(table: Table, max_folders: int = MAX_FOLDERS) -> None:
    """Rewrite partitions that appends have fragmented across more than `max_folders` folders."""
    if fragmented := list_partitions(table.folders(), min_folders=max_folders + 1):
        table.replace(table.read(fragmented), fragmented)


def tidy_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    environment: str = DEFAULT_ENVIRONMENT,
    max_folders: int = MAX_FOLDERS,
) -> DataFrame:
    """Compact the small files left by incremental loads and list unreferenced folders."""
    warehouse = Warehouse(spark, warehouse_dir, environment)
    for tenant in warehouse.tenants():
        target = warehouse.open([tenant])
        for spec in TRADE_TABLES:
            compact_partitions(target.table(spec), max_folders)
        target.publish()
    specs = (*READABLE_TABLES, ITEM_LABELS, OUTLET_LABELS, POSTING_DAYS)
    return _list_unused_folders(spark, map(warehouse.open([]).table, specs))


def tidy_table(
    spark: SparkSession, schema_dir: str, name: str, max_folders: int = MAX_FOLDERS
) -> DataFrame:
    """Compact one batch or streaming output table and list its unreferenced folders."""
    table = open_table(spark, schema_dir, name)
    compact_partitions(table, max_folders)
    return _list_unused_folders(spark, [table])


def _list_unused_folders(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    unused = [
        (table.spec.name, folder)
        for table in tables
        for folder in table.unused_folders()
    ]
    return spark.createDataFrame(unused, "table_name STRING, unused_folder STRING")
