"""Test that a tenant's warehouse tables match a fresh full load, regardless of load history."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    TransactionHeader,
    TransactionLine,
    parse_ts,
    write_extracts,
    rows,
)
from tests.odd_rows import EDGE_CASE_EXTRACTS
from tillworks.functions.dates import local_time
from tillworks.plans import schemas, trade
from tillworks.plans.access import query_warehouse, register_warehouse
from tillworks.plans.reruns import run_tenant_job
from tillworks.plans.upkeep import tidy_warehouse
from tillworks.plans.warehouse_load import master_tables_load, retail_warehouse_load
from tillworks.quality.deliveries import validate_warehouse
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import read_table

ARRIVAL_COLUMNS = {
    "pos_transactions": "posted_at",
    "pos_lines": "posted_at",
    "transaction_changes": "changed_at",
    "item_records": "updated_at",
    "outlet_records": "updated_at",
    "manufacturer_records": "updated_at",
}


def get_extracts_as_of(spark, source_dir, cutoff_date):
    source = Extracts(spark, source_dir)
    filtered_extracts = {
        name: source[name].filter(F.col(column) < local_time(cutoff_date))
        for name, column in ARRIVAL_COLUMNS.items()
    }
    return Extracts(spark, source_dir, **filtered_extracts)


def collect_published_tables(warehouse, tenants, specs=schemas.TRADE_TABLES):
    published = warehouse.open(tenants)
    return {spec.name: rows(published.table(spec).read()) for spec in specs}


def raise_storage_error(*_args):
    raise OSError("storage is gone")


@pytest.fixture(scope="module")
def two_months_template(spark, tmp_path_factory):
    template_dir = tmp_path_factory.mktemp("two_months")
    march_timestamps = {
        "sold_at": parse_ts("2024-03-05"),
        "posted_at": parse_ts("2024-03-05"),
    }
    pos_extracts = {
        "pos_transactions": [
            TransactionHeader(1),
            TransactionHeader(2, **march_timestamps),
        ],
        "pos_lines": [
            TransactionLine(1),
            TransactionLine(2, posted_at=parse_ts("2024-03-05")),
        ],
    }
    source_dir = write_extracts(
        template_dir / "inbox", **EDGE_CASE_EXTRACTS | pos_extracts
    )
    retail_warehouse_load(spark, source_dir, str(template_dir / "target"))
    return template_dir


def test_reloading_one_retailer_preserves_other_retailers(spark, odd_dir, target):
    before = rows(
        trade.transactions_by_date(spark, odd_dir, target), "retail_id", "business_date"
    )
    trade.transactions_by_date(spark, odd_dir, target, retail_id=3)
    after = read_table(spark, target, "transactions_by_date")
    assert rows(after, "retail_id", "business_date") == before


def test_initial_load_stays_under_spark_job_limit(spark, odd_dir):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "first load")
    try:
        retail_warehouse_load(spark, odd_dir).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("first load")) < 70
