"""Rerun a single warehouse job to repair one table in a loaded retailer's schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import shuffle_if_large
from tillworks.plans import masters, schemas, trade
from tillworks.plans.arrivals import forget_arrivals
from tillworks.plans.dimensions import add_placeholders
from tillworks.plans.first_load import own_headers
from tillworks.plans.labels import Labels
from tillworks.plans.receipts import (
    deduplicate_headers,
    join_headers,
    prefilter_by_receipts,
)
from tillworks.plans.tenants import owned_by
from tillworks.plans.warehouse_load import summarize_tenant
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import (
    DEFAULT_ENVIRONMENT,
    Schemas,
    Tenant,
    UnknownRetailerError,
    Warehouse,
)

INFER_MEMBERS = "infer_members"

_TABLE_BY_JOB = {spec.name: spec for spec in schemas.TENANT_TABLES}


@dataclass(frozen=True)
class _FullLoadBuilder:
    """Builds full-load contents, with one method per table name. None depends on a stored table."""

    target: Schemas
    source: Extracts
    track_changes: bool

    def item_master(self) -> DataFrame:
        return masters.build_items(
            self.source["item_records"], self.source["manufacturer_records"]
        )

    def outlet_master(self) -> DataFrame:
        outlets = masters.build_outlets(
            self.source["outlet_records"], self.source["org_units"]
        )
        return owned_by(outlets, self.target.tenants)

    def manufacturer_master(self) -> DataFrame:
        records = self.source["manufacturer_records"], self.source["item_records"]
        return masters.build_manufacturers(*records)

    def transaction_master(self) -> DataFrame:
        return own_headers(self.target, self.source, self.track_changes)

    def market_basket(self) -> DataFrame:
        return trade.build_baskets(*self._receipts())

    def transaction_line_item(self) -> DataFrame:
        labels = Labels.current(self.source).store(self.target)
        return trade.build_line_items(*self._receipts(), labels)

    def outlets_by_date(self) -> DataFrame:
        return trade.build_daily_outlet_sales(self.market_basket())

    def items_by_date(self) -> DataFrame:
        headers, lines = self._receipts()
        return trade.build_daily_line_sales(join_headers(lines, headers), "item_id")

    def _receipts(self) -> tuple[DataFrame, DataFrame]:
        if self.track_changes:
            headers = self.transaction_master()
        else:
            headers = owned_by(self.source["pos_transactions"], self.target.tenants)
            headers = deduplicate_headers(headers)
        headers = materialize(headers.select(*trade.RECEIPT_KEY))
        return shuffle_if_large(headers), prefilter_by_receipts(
            self.source["pos_lines"], headers
        )


def run_tenant_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    job_name: str,
    retail_id: int,
    schema_name: str | None = None,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Rebuild only one of a loaded retailer's eight tables from a source batch.

    `job_name` is a table name, or `infer_members` to add placeholder rows to the item and outlet
    masters for missing IDs referenced by the stored trade tables. `schema_name` is required only
    if the retailer has multiple schemas. The history flag is preserved. After a trade table is
    rebuilt, the next load reconciles all trade tables against its full source batch to restore
    consistency. Returns the current row count and total amount for each table.
    """
    if job_name not in (valid_jobs := [*_TABLE_BY_JOB, INFER_MEMBERS]):
        raise ValueError(
            f"there is no job {job_name!r}; choose one of {', '.join(valid_jobs)}"
        )
    warehouse = Warehouse(spark, warehouse_dir, environment)
    tenant = (
        Tenant(retail_id, schema_name) if schema_name else warehouse.tenant(retail_id)
    )
    target = warehouse.open([tenant])
    if not target.history_flag(tenant):
        raise UnknownRetailerError(
            f"retailer {retail_id} is not loaded in {tenant.schema_name!r}"
        )

    if spec := _TABLE_BY_JOB.get(job_name):
        builder = _FullLoadBuilder(
            target, Extracts(spark, source_dir), target.follows_changes(tenant)
        )
        target.table(spec).replace(getattr(builder, job_name)())
        if spec in schemas.TRADE_TABLES:
            forget_arrivals(target)
    else:
        _infer_members(target)
    target.publish()
    return summarize_tenant(warehouse, tenant)


def _infer_members(target: Schemas) -> None:
    fact_by_dimension = {
        schemas.ITEM_MASTER: schemas.TRANSACTION_LINE_ITEM,
        schemas.OUTLET_MASTER: schemas.TRANSACTION_MASTER,
    }
    seen_at = F.col("business_date").cast("timestamp_ntz")
    for dimension, fact in fact_by_dimension.items():
        add_placeholders(
            target.table(dimension), target.table(fact).read(), seen_at=seen_at
        )
