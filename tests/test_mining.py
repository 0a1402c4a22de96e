"""Tests that validate basket analysis and name matching against brute-force pairwise counts."""

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random
from statistics import mean

import numpy as np
import pytest

from tests.helpers import (
    ItemRecord,
    TransactionLine,
    to_multiset,
    write_extracts,
    create_df,
    rows,
)
from tests.odd_rows import ITEMS
from tillworks.catalog.duplicates import near_duplicate_items
from tillworks.mining import partners
from tillworks.mining.itemsets import basket_itemsets
from tillworks.mining.partners import find_top_partners
from tillworks.operators import joins
from tillworks.quality.receipts import fingerprint_baskets


def baskets_to_lines(baskets):
    return [
        TransactionLine(n, item, item)
        for n, basket in enumerate(baskets)
        for item in basket
    ]


@pytest.mark.parametrize("max_ordinary", [0, 4, 35, 1000])
def test_top_partners_are_exact_for_any_large_basket_threshold(
    spark, monkeypatch, max_ordinary
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 16)
    monkeypatch.setattr(partners, "FIRST_ROUND", 5)
    rng = Random(6)
    popularity = [1 / (rank + 1) for rank in range(90)]
    sizes = [*rng.choices(range(1, 7), k=400), 20, 20, 40, 60]
    baskets = [set(rng.choices(range(90), popularity, k=size)) for size in sizes]
    baskets += [
        set(range(200)),
        set(range(80, 120)),
        set(range(0, 200, 2)),
        set(range(150)),
    ]

    cooccurrences = defaultdict(list)
    for (item, partner), n in Counter(
        p for b in baskets for p in permutations(b, 2)
    ).items():
        if n >= 2:
            cooccurrences[item].append((-n, partner))
    expected = [
        (item, partner, rank, -n)
        for item in cooccurrences
        for rank, (n, partner) in enumerate(sorted(cooccurrences[item])[:3], 1)
    ]

    result_df = find_top_partners(
        create_df(spark, "pos_lines", baskets_to_lines(baskets)), 3, max_ordinary
    )
    assert rows(
        result_df, "item_id", "partner_id", "partner_rank", "n_baskets"
    ) == to_multiset(*expected)


def test_distinct_large_baskets_avoid_pair_explosion(spark, monkeypatch):
    joined_dfs = []

    def spy_join_in_blocks(*args):
        joined_dfs.append(joins.join_in_blocks(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(partners, "join_in_blocks", spy_join_in_blocks)
    rng, n_items = np.random.default_rng(0), 2000
    large_baskets = rng.random((20, n_items)) < 0.7
    large_baskets[:, ::10] = True
    basket_matrix = np.vstack(
        [large_baskets, rng.random((300, n_items)) < 0.002]
    ).astype(np.float32)
    cooccurrences = (basket_matrix.T @ basket_matrix).astype(int)
    np.fill_diagonal(cooccurrences, 0)
    expected = [
        (item, partner, rank, cooccurrences[item, partner])
        for item, top_partners in enumerate(
            np.argsort(-cooccurrences, kind="stable")[:, :5].tolist()
        )
        for rank, partner in enumerate(top_partners, 1)
    ]

    basket_items = map(tuple, np.argwhere(basket_matrix).tolist())
    result_df = find_top_partners(
        create_df(spark, "transaction_id BIGINT, item_id BIGINT", basket_items), 5
    )
    assert rows(
        result_df, "item_id", "partner_id", "partner_rank", "n_baskets"
    ) == to_multiset(*expected)
    assert (
        sum(pairs_df.count() for pairs_df in joined_dfs)
        < (large_baskets.sum(axis=1) ** 2).sum() / 20
    )


def test_items_seen_only_in_one_large_basket_are_pruned_before_pairing(
    spark, monkeypatch
):
    captured_dfs = []
    original_count_pairs = partners._count_pairs
    monkeypatch.setattr(
        partners,
        "_count_pairs",
        lambda df: captured_dfs.append(df) or original_count_pairs(df),
    )
    result_df = find_top_partners(
        create_df(spark, "pos_lines", baskets_to_lines([range(5000), {1, 2}])), 3
    )
    assert rows(result_df, "item_id", "partner_id", "lift") == to_multiset(
        (1, 2, 1), (2, 1, 1)
    )
    assert [df.count() for df in captured_dfs] == [4]


def test_small_baskets_generate_each_pair_once_without_join(spark, capsys):
    basket_items = [(1, 7, 3), (1, 5, 3), (1, 6, 3), (2, 6, 2), (2, 5, 2), (3, 5, 1)]
    schema = "transaction_id BIGINT, item_id BIGINT, basket_size BIGINT"
    pairs_df = partners._count_pairs(create_df(spark, schema, basket_items))
    pairs_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert rows(pairs_df) == to_multiset((5, 6, 2), (5, 7, 1), (6, 7, 1))


def test_min_support_threshold_is_inclusive(spark, inbox):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    baskets = [{2, 10, 11}] * 7 + [{3, 4}] * 6 + [{100 + n} for n in range(87)]
    result_df = basket_itemsets(
        spark,
        write_extracts(inbox, pos_lines=baskets_to_lines(baskets)),
        min_support=0.07,
    )
    expected = ["2", "10", "11", "2,10", "2,11", "10,11", "2,10,11"]
    assert rows(result_df, "items", "freq") == to_multiset(
        *[(items, 7) for items in expected]
    )


def test_near_duplicates_match_brute_force_jaccard_similarity(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 8)
    records = ITEMS + [
        ItemRecord(1000 + n, 1000 + n, "Acme fine rolled oats 500g") for n in range(30)
    ]
    names = {item.item_id: item.item_name or "" for item in sorted(records)}
    normalized = {
        item: name.strip(" ").encode().lower().decode() for item, name in names.items()
    }
    trigrams = {
        item: {*zip(name, name[1:], name[2:])}
        for item, name in normalized.items()
        if name[2:]
    }
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    ]
    result_df = near_duplicate_items(spark, write_extracts(inbox, item_records=records))
    assert rows(result_df) == to_multiset(*[pair for pair in pairs if pair[2] >= 0.8])


def test_fingerprints_ignore_line_order_but_not_duplicates_or_null_position(spark):
    baskets = [
        [(1, 2), (3, 4)],
        [(3, 4), (1, 2)],
        [(1, 4), (3, 2)],
        [(1, 2), (1, 2), (3, 4)],
        [(1, 2), (3, 4), (3, 4)],
        *([pair] for pair in [(None, 1), (1, None), (0, 1), (1, 0), (None, None)]),
    ]
    lines = [
        TransactionLine(n, k, *line)
        for n, basket in enumerate(baskets)
        for k, line in enumerate(basket)
    ]
    actual = fingerprint_baskets(create_df(spark, "pos_lines", lines)).collect()
    fingerprints = {row.transaction_id: row.fingerprint for row in actual}
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == len(baskets) - 1
