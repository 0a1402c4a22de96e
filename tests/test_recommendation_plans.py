"""Test that recommendations never send data that grows with purchase volume through the driver."""

from tests.helpers import rows
from tillworks.models.recommendations import item_recommendations
from tillworks.operators import joins


def test_slot_and_customer_joins_are_not_broadcast(spark, odd_dir, capsys):
    item_recommendations(spark, odd_dir).explain()
    broadcasts = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not [join for join in broadcasts if "slot" in join or "customer_id" in join]


def test_recommendations_are_unchanged_with_shuffle_joins(
    spark, small_dir, monkeypatch
):
    expected = rows(item_recommendations(spark, small_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert rows(item_recommendations(spark, small_dir)) == expected
