"""Test stored tables: snapshot isolation during writes, and which files a merge rewrites."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, rows
from tillworks.operators import merge
from tillworks.plans.upkeep import tidy_table
from tillworks.session import default_settings
from tillworks.sources.commits import CommitLog
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import materialized, create_scratch_folder
from tillworks.sources.tables import (
    Table,
    TableSpec,
    filter_folders_by_partition,
    read_table,
)

STOCK_SPEC = TableSpec(
    "stock", "id BIGINT, month DATE, version INT", ("id",), ("month",)
)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
INITIAL_ROWS = [(1, JANUARY, 5), (2, JANUARY, 5), (3, MARCH, 5), (4, None, 5)]


@pytest.fixture
def stock(spark, target):
    return Table(spark, STOCK_SPEC, target).replace(
        create_df(spark, STOCK_SPEC.columns, INITIAL_ROWS)
    )


def create_stock_df(table, *records):
    return create_df(table.spark, STOCK_SPEC.columns, records)


def get_partition_folders(table, month):
    return filter_folders_by_partition(table.folders(), [{"month": month}])


def test_rows_are_conformed_to_table_schema(spark, target):
    df = create_df(
        spark, "extra STRING, version INT, month DATE, id INT", [("x", 1, MARCH, 7)]
    )
    Table(spark, STOCK_SPEC, target).replace(df)
    stored = read_table(spark, target, "stock")
    assert stored.dtypes == [("id", "bigint"), ("month", "date"), ("version", "int")]
    assert rows(stored) == to_multiset((7, MARCH, 1))


def test_failed_write_leaves_table_unchanged(stock):
    failing_df = stock.read().withColumn(
        "version", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        stock.replace(failing_df)
    assert rows(stock.read()) == to_multiset(*INITIAL_ROWS)


def test_reader_keeps_snapshot_and_ignores_staged_data(stock):
    snapshot = stock.read()
    staged = stock.stage(create_stock_df(stock, (9, MARCH, 1)))
    assert rows(stock.read()) == to_multiset(*INITIAL_ROWS)
    stock.commit(staged)
    assert rows(stock.read()) == to_multiset((9, MARCH, 1))
    assert rows(snapshot) == to_multiset(*INITIAL_ROWS)
    assert len(stock.unused_folders()) == 3


def test_replace_with_empty_dataframe_clears_partitions(stock):
    stock.replace(create_stock_df(stock), [{"month": MARCH}, {"month": None}])
    assert rows(stock.read()) == to_multiset(*INITIAL_ROWS[:2])


def test_corrupt_commit_raises_instead_of_reading_as_empty_table(stock):
    # Deliberately corrupted for the test.
    Path(stock.path, "_commits", "0000000002.json").write_text('{"folders": [')
    with pytest.raises(ValueError):
        stock.exists()


def test_second_of_two_concurrent_commits_fails(spark, target):
    first, second = (CommitLog(FileSystem(spark, target), target) for _ in range(2))
    for number in range(20):
        first.add({"number": number})
    assert second.latest() == {"number": 19}
    first.add({"number": 20})
    with pytest.raises(FileExistsError):
        second.add({"number": -1})
    assert second.latest() == {"number": 20}


def test_insert_missing_does_not_rewrite_existing_files(stock):
    before = stock.folders()
    for _ in range(2):
        merge.insert_missing(
            stock, create_stock_df(stock, (1, JANUARY, 9), (4, None, 9), (5, None, 9))
        )
    assert rows(stock.read()) == to_multiset(*INITIAL_ROWS, (5, None, 9))
    assert set(before) < set(stock.folders())


def test_upsert_rewrites_only_affected_partitions(stock):
    march_folders = get_partition_folders(stock, MARCH)
    merge.upsert(stock, create_stock_df(stock, (1, JANUARY, 0), (5, None, 0)))
    assert rows(stock.read()) == to_multiset(
        (1, JANUARY, 0), *INITIAL_ROWS[1:], (5, None, 0)
    )
    assert get_partition_folders(stock, MARCH) == march_folders


def test_upsert_newer_moves_rows_between_partitions_and_ignores_stale_versions(stock):
    january_folders = get_partition_folders(stock, JANUARY)
    merge.upsert_newer(
        stock, create_stock_df(stock, (1, MARCH, 4), (3, None, 6)), "version"
    )
    assert rows(stock.read()) == to_multiset(
        *INITIAL_ROWS[:2], (3, None, 6), INITIAL_ROWS[3]
    )
    assert get_partition_folders(stock, JANUARY) == january_folders


def test_tidy_table_compacts_only_fragmented_partitions_and_keeps_metadata(
    spark, stock, target
):
    stock.commit(
        stock.stage(create_stock_df(stock, (5, None, 9))), replacing=[], source="till"
    )
    march_folders = get_partition_folders(stock, MARCH)
    assert tidy_table(spark, target, "stock", max_folders=1).count() == 2
    assert rows(stock.read()) == to_multiset(*INITIAL_ROWS, (5, None, 9))
    assert (
        len(get_partition_folders(stock, None)),
        get_partition_folders(stock, MARCH),
    ) == (1, march_folders)
    assert stock.note("source") == "till"


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert df.count() == 3
    assert not path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    session_value = spark.conf.get("spark.sql.shuffle.partitions")
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == [session_value, "7"]
    assert [spark.conf.get(key, None) for key in defaults] == [session_value, None]
