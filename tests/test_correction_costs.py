"""Tests that applying and validating a few receipt corrections shuffles few unchanged rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import parse_ts, to_multiset, create_df, rows
from tillworks.operators import joins, merge
from tillworks.sources.tables import Table, TableSpec

TOTALS = TableSpec("totals", "id BIGINT, month DATE, n BIGINT", ("id",), ("month",))
JANUARY = date(2024, 1, 1)


@pytest.mark.parametrize("n_words", [joins.FILTER_WORDS, 1])
def test_unchanged_rows_in_large_files_are_carried_over(
    spark, target, monkeypatch, n_words
):
    def make_totals(ids, n):
        return [(id_, JANUARY, n) for id_ in ids]

    table = Table(spark, TOTALS, target)
    carried_over_counts = []
    original_stage = Table.stage
    table.replace(
        create_df(spark, TOTALS.columns, make_totals([None, *range(1000)], 2))
    )

    def stage_spy(self, changed, carried_over):
        carried_over_counts.append(carried_over.count())
        return original_stage(self, changed, carried_over)

    monkeypatch.setattr(Table, "stage", stage_spy)
    monkeypatch.setattr(merge, "SMALL_FILE_BYTES", 1)
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    increments = create_df(spark, TOTALS.columns, make_totals([None, -1], 1))
    decrements = create_df(spark, TOTALS.columns, make_totals(range(10), 2))
    merge.adjust_totals(table, increments, decrements, "n", [{"month": JANUARY}])
    merge.replace_groups(table, spark.range(10, 20).withColumn("month", F.lit(JANUARY)))

    unchanged_rows = make_totals(range(20, 1000), 2)
    assert rows(table.read()) == to_multiset(
        *make_totals([None], 3), *make_totals([-1], 1), *unchanged_rows
    )
    assert n_words == 1 or carried_over_counts == [990, 982]
