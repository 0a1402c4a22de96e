"""Test the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import parse_ts, rows, settings
from tillworks.operators import joins
from tillworks.operators.joins import lookup, probably_among
from tillworks.operators.ordered import running_totals
from tillworks.operators.skew import has_hot_key
from tillworks.plans import receipts
from tillworks.plans.receipts import get_sold_lines
from tillworks.plans.trade import build_baskets
from tillworks.quality.extracts import constraint_check
from tillworks.reports.sales import same_outlet_growth, top_items_per_outlet
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import TableSpec, store

N_ROWS = 60_000


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 on a third of its rows, with Spark's size thresholds lowered."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with settings(spark, spark_conf):
        yield spark.range(N_ROWS, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def max_task_row_fraction(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    task_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(task_ids.value_counts().field("counts").to_pylist()) / len(task_ids)


def test_lookup_splits_hot_key_across_tasks(skewed):
    dimension = skewed.groupBy("key").count()
    assert max_task_row_fraction(skewed.join(dimension, "key", "left")) > 1 / 3
    assert max_task_row_fraction(lookup(skewed, dimension, "key")) < 0.1


def test_large_receipt_is_split_across_tasks(skewed):
    def add_null_columns(df, **dtypes):
        return df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
        )

    lines = skewed.toDF("line_number", "transaction_id")
    lines = add_null_columns(
        lines, quantity="int", unit_price="decimal", discount="decimal"
    )
    headers = add_null_columns(
        skewed.toDF("transaction_id", "retail_id"), sold_at="timestamp_ntz"
    )
    assert max_task_row_fraction(get_sold_lines(headers, lines)) < 0.1


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(skewed):
    assert has_hot_key(skewed, "key")
    assert not has_hot_key(skewed.withColumn("key", F.col("id") % 5000), "key")
    assert not has_hot_key(skewed.limit(0), "key")


def test_build_baskets_shuffles_lines_and_headers_once_each(
    spark, odd_dir, skewed, plan
):
    source = Extracts(spark, odd_dir)
    headers = receipts.deduplicate_headers(source["pos_transactions"])
    assert (
        plan(build_baskets(headers, source["pos_lines"])).count("hashpartitioning") == 2
    )


def test_running_totals_split_single_group_across_tasks(skewed):
    single_group = skewed.withColumn("shop", F.lit(1))
    assert (
        max_task_row_fraction(running_totals(single_group, ["shop"], ["id"], ["key"]))
        < 0.25
    )


def test_skewed_partition_is_written_by_multiple_tasks(skewed):
    spec = TableSpec("skewed", "id BIGINT, shop BIGINT", partition_by=("shop",))
    stored = store(skewed.withColumn("shop", F.col("key") % 5), spec)
    assert sum("shop=0" in file for file in stored.inputFiles()) >= 4


@pytest.mark.parametrize("n_words", [joins.FILTER_WORDS, 3])
def test_bloom_filter_has_no_false_negatives_or_probe_shuffle_even_when_saturated(
    skewed, plan, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    result = probably_among(skewed, skewed.filter("id % 100 = 0").select("id"), "id")
    assert plan(result).count(
        "hashpartitioning"
    ) == 1 and "hashpartitioning(id" not in plan(result)
    assert result.filter("id % 100 = 0").count() == N_ROWS / 100
    assert n_words == 3 or result.count() < 1.05 * N_ROWS / 100


def test_task_retry_does_not_duplicate_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    numbers = spark.range(N_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id BIGINT"
    )
    stored = store(numbers, TableSpec("numbers", "id BIGINT"))
    assert stored.count() == stored.distinct().count() == N_ROWS


def test_deduplication_preserves_column_pruning(spark, odd_dir, plan):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan(same_outlet_growth(spark, odd_dir))
    )
    assert not re.search("status|customer_id|posted_at", columns)


def test_constraints_of_same_type_share_scans_and_shuffles(spark, odd_dir, plan):
    physical_plan = plan(constraint_check(spark, odd_dir))
    assert len(re.findall(r"Location: .*pos_lines", physical_plan)) <= 3
    assert physical_plan.count("hashpartitioning") <= 5


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(top_items_per_outlet(spark, odd_dir))
    )
