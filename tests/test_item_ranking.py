"""Item ranking uses materialized totals and exact decimal sales amounts."""

from decimal import Decimal

from tests.helpers import to_multiset, create_df, rows
from tillworks.operators import ordered
from tillworks.reports import items


def test_ranking_uses_decimal_precision_and_materialized_totals(spark, monkeypatch):
    captured_dfs = []

    def spy_running_totals(totals_df, *args):
        captured_dfs.append(totals_df)
        return ordered.running_totals(totals_df, *args)

    monkeypatch.setattr(items, "running_totals", spy_running_totals)
    sales = [
        (1, item, 10**19 + Decimal(cents) / 100)
        for item, cents in enumerate([1, 2, 2, 0])
    ]
    schema = "retail_id BIGINT, item_id BIGINT, net_sales DECIMAL(22,2)"
    classified_df = items.classify_items(create_df(spark, schema, sales))
    assert rows(classified_df, "item_id", "item_rank") == to_multiset(
        (1, 1), (2, 2), (0, 3), (3, 4)
    )
    assert captured_dfs[0].inputFiles()
