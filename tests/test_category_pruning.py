"""Tests that reusing common-word scores across item names does not change predictions."""

from random import Random

import pytest

from tests.helpers import create_df, rows
from tillworks.models import categories


@pytest.mark.parametrize("limit", [0, 4])
def test_predictions_do_not_depend_on_rare_word_threshold(spark, monkeypatch, limit):
    rng = Random(1)
    words = [f"w{rank}" for rank in range(150)]
    weights = [1 / (rank + 1) for rank in range(150)]
    names = [
        " ".join(rng.choices(words, weights, k=rng.randrange(5))) for _ in range(400)
    ]
    records = [
        (item_id, name, f"c{rng.randrange(12)}") for item_id, name in enumerate(names)
    ]
    items = create_df(
        spark, "item_id BIGINT, item_name STRING, category STRING", records
    )
    training_items = items.filter("item_id < 300")
    expected = rows(categories.predict_categories(training_items, items))
    monkeypatch.setattr(categories, "MAX_CATEGORIES_OF_RARE_WORD", limit)
    assert rows(categories.predict_categories(training_items, items)) == expected
