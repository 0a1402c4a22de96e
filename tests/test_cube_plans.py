"""Tests for skew handling in the sales cube: a hot item's sales are spread across tasks."""

from pyspark.sql import functions as F

from tests.helpers import rows
from tillworks.operators import skew
from tillworks.reports.sales import sales_cube


def test_salted_lookup_bounds_partition_size_for_hot_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4000)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    facts_df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS name")
    joined_df = skew.salted_lookup(facts_df, lookup_df, "key", "id", facts_df)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))
    partition_ids = joined_df.withColumn("task", F.spark_partition_id()).toArrow()[
        "task"
    ]
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 10_000


def test_sales_cube_does_not_depend_on_task_count(spark, medium_dir, monkeypatch):
    expected = rows(sales_cube(spark, medium_dir))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4000)
    assert rows(sales_cube(spark, medium_dir)) == expected
