"""Test that tasks that sort and group receipt lines stay bounded in size as the input grows."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tillworks.operators import skew
from tillworks.plans.receipts import get_sold_lines
from tillworks.plans.trade import items_by_date


@pytest.mark.parametrize("n_lines", [40_000, 160_000])
def test_task_size_stays_bounded_as_line_count_grows(spark, monkeypatch, n_lines):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4000)
    keys = "id DIV 4 AS transaction_id", "id % 4 AS line_number"
    lines = spark.range(n_lines).selectExpr(
        *keys, "1 quantity", "1.0 unit_price", "0.0 discount"
    )
    headers = spark.range(n_lines).selectExpr(
        "id transaction_id", "DATE '2024-01-10' sold_at"
    )
    task_ids = get_sold_lines(headers, lines).select(
        F.spark_partition_id().alias("task")
    )
    task_sizes = task_ids.toArrow()["task"].value_counts().field("counts").to_pylist()
    assert sum(task_sizes) == n_lines and max(task_sizes) < 8000


def test_daily_item_sales_do_not_depend_on_task_count(spark, medium_dir, monkeypatch):
    expected = rows(items_by_date(spark, medium_dir))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4000)
    assert rows(items_by_date(spark, medium_dir)) == expected
