"""Test the generic operators against plain Python reference results on skewed input."""

import string
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, rows, settings
from tillworks.operators import joins, ordered
from tillworks.operators.asof import asof_join
from tillworks.operators.ordered import forward_fill, running_totals, top_n_per_group
from tillworks.operators.similarity import find_similar_pairs
from tillworks.operators.versions import latest


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Split even tiny inputs into many partitions, so that groups cross partition boundaries."""
    monkeypatch.setattr(ordered, "has_hot_key", lambda *_: True)
    spark_conf = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf):
        yield


def generate_skewed_series():
    """Return ordered (group, position, value) rows with long runs of null values."""
    rng = Random(1)
    groups = rng.choices(["hot", "warm", "rare", None], weights=[30, 5, 1, 5], k=300)
    return [
        (group, n, rng.choice([None] * 25 + [-3, 5])) for n, group in enumerate(groups)
    ]


def test_running_totals_continue_across_partitions(spark, many_slices):
    series, sums, prefix_sums = generate_skewed_series(), defaultdict(int), []
    series = [(group, position, value or 1) for group, position, value in series]
    for group, position, value in series:
        prefix_sums.append((group, position, sums[group]))
        sums[group] += value

    result = running_totals(
        create_df(spark, "g STRING, p INT, v INT", series), ["g"], ["p"], ["v"]
    )
    expected = to_multiset(*[(*row, sums[row[0]]) for row in prefix_sums])
    assert rows(result, "g", "p", "v_before", "v_total") == expected


@pytest.mark.parametrize("sliced", [True, False])
def test_forward_fill_spans_long_runs_of_nulls(spark, many_slices, monkeypatch, sliced):
    monkeypatch.setattr(ordered, "has_hot_key", lambda *_: sliced)
    series = generate_skewed_series()
    last_non_null = {}
    expected = []
    for group, position, value in series:
        expected.append((position, last_non_null.get(group)))
        if value is not None:
            last_non_null[group] = value

    df = create_df(spark, "g STRING, p INT, v INT", series)
    result = forward_fill(df, ["g"], ["p"], F.col("v"), "previous")
    assert rows(result, "p", "previous") == to_multiset(*expected)


def test_top_n_per_group_breaks_ties_and_keeps_small_groups(spark):
    records = [(1, 1, 5), (1, 2, 9), (1, 3, 5), (None, 4, 0)]
    scores = create_df(spark, "g INT, id INT, score INT", records)
    result = top_n_per_group(scores, ["g"], [F.desc("score"), "id"], 2, "place")
    assert rows(result, "id", "place") == to_multiset((2, 1), (1, 2), (4, 1))


@pytest.mark.parametrize("short_history", [0, 15, 1000])
def test_asof_join_matches_reference_with_either_strategy(
    spark, many_slices, short_history
):
    rng = Random(2)
    keys = [1, 1, 1, 1, 2, 3, None]
    times = [None, *range(20)]
    states = [(rng.choice(keys), rng.choice(times), version) for version in range(60)]
    events = [
        (rng.choice([*keys, 4]), rng.choice(times), number) for number in range(150)
    ]

    def get_version_as_of(key, time):
        if None in (key, time):
            return None
        candidates = [
            (since, v)
            for k, since, v in states
            if k == key and since in range(time + 1)
        ]
        return max(candidates)[1] if candidates else None

    joined = asof_join(
        create_df(spark, "key INT, time INT, number INT", events),
        create_df(spark, "key INT, since INT, version INT", states),
        ["key"],
        ["time", "number"],
        ["since", "version"],
        short_history,
    )
    expected = [(number, get_version_as_of(key, time)) for key, time, number in events]
    assert rows(joined, "number", "state.version") == to_multiset(*expected)


def test_latest_returns_entire_row_including_nulls(spark):
    records = [(1, 1, "old", 5), (1, 2, None, None), (None, 3, "keyless", 7)]
    result = latest(
        create_df(spark, "id INT, row_version INT, name STRING, size INT", records),
        ["id"],
    )
    assert rows(result) == to_multiset(*records[1:])


def test_join_in_blocks_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 4)
    members = [
        (key, size, member) for key, size in [(1, 30), (2, 1)] for member in range(size)
    ]
    df = create_df(spark, "key INT, size INT, a INT", members)
    pairs = joins.join_in_blocks(
        df, df.withColumnRenamed("a", "b"), ["key"], "size", "b"
    )
    expected = [(key, a, b) for key, size, a in members for b in range(size)]
    assert rows(pairs, "key", "a", "b") == to_multiset(*expected)


def test_semi_and_anti_joins_are_null_safe(spark):
    left = create_df(spark, "v INT", [(1,), (2,), (None,)])
    right = create_df(spark, "v INT", [(None,), (None,), (2,)])
    assert rows(joins.semi_join(left, right, ["v"])) == to_multiset((2,), (None,))
    assert rows(joins.anti_join(left, right, ["v"])) == to_multiset((1,))


def test_similar_pairs_has_high_recall_at_threshold_and_no_false_positives(spark):
    rng = Random(9)
    base_texts = ["".join(rng.sample(string.ascii_letters, 22)) for _ in range(100)]
    texts = list(
        enumerate(base[:length] for base in base_texts for length in (22, 18, 14))
    )
    ngrams = {id_: set(zip(text, text[1:], text[2:])) for id_, text in texts}
    similarity = {
        (a, b): len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b])
        for a, b in combinations(ngrams, 2)
    }
    expected = Counter(
        (*pair, value) for pair, value in similarity.items() if value >= 0.8
    )

    actual = rows(
        find_similar_pairs(create_df(spark, "id INT, text STRING", texts), 0.8)
    )
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)
