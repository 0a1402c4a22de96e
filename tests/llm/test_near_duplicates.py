"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    create_documents_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillworks.llm import neighbourhoods, prefix_tree, shingle_order
from tillworks.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillworks.llm.prefix_tree import OrderedSet, build_tree, find_similar_sets


def brute_force_clusters(texts, shingle_size, min_percent):
    sets = [
        set(zip(*(words_of(text)[i:] for i in range(shingle_size)))) for text in texts
    ]
    adjacency = [
        {
            i
            for i, right in enumerate(sets)
            if 100 * len(left & right) >= min_percent * len(left | right)
        }
        for left in sets
    ]
    components = list(range(len(sets)))
    for _ in sets:
        components = [
            min(components[i] for i in neighbours) for neighbours in adjacency
        ]
    return to_multiset(
        *[
            (i, len(shingles), components[i], len(adjacency[i]) - 1)
            for i, shingles in enumerate(sets)
        ]
    )


def collect_clusters(spark, texts, shingle_size, min_percent):
    clusters = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts)), shingle_size, min_percent
    )
    return rows(clusters, "key.doc_id", "n_shingles", "component_id", "n_links")


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_pairs_match_brute_force(monkeypatch, seed):
    monkeypatch.setattr(prefix_tree, "TABLE_BYTES", 1500)
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 4, 60)
    membership = rng.random((40, 60)) < rng.choice([0.6, 0.9, 0.98], (40, 1))
    sizes = membership @ weights + rng.integers(0, 5, 40)
    sets = [
        OrderedSet(np.flatnonzero(row), size) for row, size in zip(membership, sizes)
    ]
    overlaps = (membership * weights) @ membership.T
    pair_mask = rng.random((40, 40)) < 0.9
    expected = pair_mask & (100 * overlaps >= 80 * (sizes[:, None] + sizes - overlaps))
    assert (
        expected.any()
        and (find_similar_sets(sets, sets, weights, 80, pair_mask) == expected).all()
    )


def test_sets_with_common_prefix_share_nodes():
    sets = [
        OrderedSet(np.array(ids), len(ids)) for ids in ([0, 1, 2], [0, 1], [0, 1, 3, 4])
    ]
    (root,) = build_tree(sets, [0, 1, 2], np.ones(5, int))
    assert (root.label.tolist(), root.ending, root.most_remaining) == ([0, 1], [1], 2)
    assert [child.label.tolist() for child in root.children] == [[2], [3, 4]]


def test_blocked_join_of_large_cluster_counts_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "BLOCK_SETS", 16)
    monkeypatch.setattr(shingle_order, "BUCKET_SHINGLES", 2000)
    monkeypatch.setattr(shingle_order, "SCOUTING_RATE", 4)
    texts = [mutate_text(generate_text(100, 1), seed % 4, seed) for seed in range(90)]
    texts += [
        f"{generate_text(30, 2)} {generate_text(seed % 9, seed)}"
        for seed in range(100, 160)
    ]
    Random(0).shuffle(texts)
    assert collect_clusters(spark, texts, 4, 85) == brute_force_clusters(texts, 4, 85)


@pytest.mark.parametrize("first_pass_sets", [1, 6])
def test_clusters_are_unchanged_without_link_counting(
    spark, monkeypatch, first_pass_sets
):
    monkeypatch.setattr(neighbourhoods, "FIRST_PASS_SETS", first_pass_sets)
    monkeypatch.setattr(neighbourhoods, "BLOCK_SETS", 16)
    # Variants with two edits mostly match only the original, a pair the first pass rarely compares.
    texts = [
        generate_text(100, 1),
        *[mutate_text(generate_text(100, 1), 1 + seed % 3, seed) for seed in range(90)],
    ]
    texts += [
        f"{generate_text(30, 2)} {generate_text(seed % 9, seed)}"
        for seed in range(100, 160)
    ]
    Random(0).shuffle(texts)
    clusters = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts)), 4, 85, count_links=False
    )
    expected = [row[:3] for row in brute_force_clusters(texts, 4, 85)]
    assert "n_links" not in clusters.columns
    assert rows(clusters, "key.doc_id", "n_shingles", "component_id") == to_multiset(
        *expected
    )


def test_deduplication_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_map_groups = neighbourhoods.map_groups

    def map_groups_spy(sets, by, func, schema):
        return original_map_groups(
            sets,
            by,
            lambda blocks: n_comparisons.add(len(blocks) ** 2) or func(blocks),
            schema,
        )

    def count_comparisons(n_copies):
        # Append a distinct subset of 16 words so no copies are exact or template duplicates.
        suffixes = [
            [f"w{bit}" for bit in range(16) if n * 40503 >> bit & 1]
            for n in range(n_copies)
        ]
        texts = [" ".join([*map(str, range(200)), *suffix]) for suffix in suffixes]
        n_comparisons.value = 0
        deduped_docs = drop_near_duplicates(
            create_documents_df(spark, enumerate(texts)), shingle_words=1
        )
        assert rows(deduped_docs, "doc_id") == to_multiset((0,))
        return n_comparisons.value

    monkeypatch.setattr(neighbourhoods, "map_groups", map_groups_spy)
    monkeypatch.setattr(neighbourhoods, "FIRST_PASS_SETS", 32)
    assert count_comparisons(2000) < 6 * count_comparisons(500)


def test_template_variants_link_directly_transitively_or_stay_separate(spark):
    def make_template_variants(seed, n_unique_words):
        suffixes = [
            " ".join(f"{seed}-{variant}-{i}" for i in range(n_unique_words))
            for variant in range(3)
        ]
        return [f"{generate_text(100, seed)} {suffix}" for suffix in suffixes]

    texts = [
        *make_template_variants(1, 3) * 2,
        *make_template_variants(2, 12),
        generate_text(100, 2),
        *make_template_variants(3, 12) * 2,
    ]
    actual = collect_clusters(spark, texts, 4, 85)
    assert (
        actual == brute_force_clusters(texts, 4, 85)
        and len({row[2] for row in actual}) == 5
    )


def test_many_template_variants_cluster_without_pairwise_comparison(spark):
    text = F.concat(F.lit(f"{generate_text(60, 1)} number"), "doc_id")
    docs = spark.range(50_000).toDF("doc_id").withColumn("text", text)
    assert rows(cluster_near_duplicates(docs), "component_id", "n_links") == {
        (0, 49_999): 50_000
    }


def test_chain_of_small_edits_forms_one_cluster(spark):
    words = generate_text(400, 3).split(" ")
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    Random(0).shuffle(texts)
    actual = collect_clusters(spark, texts, 5, 80)
    assert actual == brute_force_clusters(texts, 5, 80) and {
        row[2] for row in actual
    } == {0}


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(map(str, range(*bounds)))
        for bounds in [(0, 20), (0, 17), (100, 120), (100, 116)]
    ]
    assert collect_clusters(spark, texts, 1, 85) == to_multiset(
        (0, 20, 0, 1), (1, 17, 0, 1), (2, 20, 2, 0), (3, 16, 3, 0)
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text_a = generate_text(200, 1)
    text_b = generate_text(200, 2)
    text_c = generate_text(200, 3)
    records = [
        (3, text_a),
        (3, text_a, "fr", "web"),
        (5, mutate_text(text_a, 1, 0)),
        (None, text_a),
    ]
    records += [
        (7, text_b),
        (7, mutate_text(text_b, 1, 0)),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, records))
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert rows(deduped_docs, "doc_id", "lang") == to_multiset(
        *[(doc_id, "en") for doc_id in (3, 7, None, 8, 9)]
    )
