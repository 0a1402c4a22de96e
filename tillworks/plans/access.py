"""SQL access to a retailer's published tables, through ad hoc queries or the Spark catalog."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.load_checks import LOAD_REPORT
from tillworks.plans.schemas import QUARANTINE_TABLES, TENANT_TABLES
from tillworks.plans.tenants import TENANT_TRANSACTIONS
from tillworks.sources.tables import Table, parse_folder_values
from tillworks.sources.warehouse import DEFAULT_ENVIRONMENT, Warehouse

READABLE_TABLES = (
    *TENANT_TABLES,
    TENANT_TRANSACTIONS,
    LOAD_REPORT,
    *QUARANTINE_TABLES.values(),
)


def get_published_tables(warehouse: Warehouse, retail_id: int) -> list[Table]:
    """Return the retailer's published tables from one consistent snapshot."""
    snapshot = warehouse.open([warehouse.tenant(retail_id)])
    return [table for table in map(snapshot.table, READABLE_TABLES) if table.exists()]


def register_table(table: Table, database: str) -> None:
    """Create or update the catalog view `<database>.<table>` over the committed rows.

    Data folders are registered as partitions of an external table, and the view selects the
    current ones. Replacing the view switches readers to the new data atomically.
    """
    spark, spec = table.spark, table.spec
    view = f"{database}.{spec.name}"
    partition_cols = ", ".join(["write", *spec.partition_by])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {view}_files ({spec.columns}, write STRING)"
        f" USING parquet PARTITIONED BY ({partition_cols}) LOCATION {_sql_literal(table.location())}"
    )
    partitions = [parse_folder_values(folder) for folder in table.folders()]
    if partitions:
        specs = " ".join(
            f"PARTITION ({_partition_spec_sql(values)})" for values in partitions
        )
        spark.sql(f"ALTER TABLE {view}_files ADD IF NOT EXISTS {specs}")
    # IN costs one set lookup per partition, whereas chained predicates would grow with each append.
    paths = ["", *["/".join(filter(None, values.values())) for values in partitions]]
    is_current = (
        f"concat_ws('/', {partition_cols}) IN ({', '.join(map(_sql_literal, paths))})"
    )
    query = (
        f"SELECT {', '.join(spec.schema.names)} FROM {view}_files WHERE {is_current}"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    spark.sql(f"ALTER VIEW {view} AS {query}")


def query_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    retail_id: int,
    sql: str,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Run a Spark SQL query over one retailer's published tables."""
    # A new session isolates this retailer's temp views from the caller and from later queries.
    session = spark.newSession()
    for table in get_published_tables(
        Warehouse(session, warehouse_dir, environment), retail_id
    ):
        table.read().createTempView(table.spec.name)
    return session.sql(sql)


def register_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    retail_id: int,
    database: str,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Register a retailer's tables in a Spark catalog database. Run this after each load.

    Use a separate database for each retailer and environment.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    tables = get_published_tables(
        Warehouse(spark, warehouse_dir, environment), retail_id
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in tables:
        register_table(table, database)
    return (
        spark.sql(f"SHOW VIEWS IN {database}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def _partition_spec_sql(values: dict[str, str | None]) -> str:
    return ", ".join(
        f"{name} = {_sql_literal(value)}" for name, value in values.items()
    )


def _sql_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
