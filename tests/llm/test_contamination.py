"""Test MinHash contamination detection against a brute-force reference."""

import re

import pytest

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    mutate_text,
    generate_text,
)
from tillworks.llm import contamination
from tillworks.llm.contamination import drop_contaminated, find_leaks
from tillworks.llm.documents import read_table
from tillworks.llm.queries import benchmark_leaks
from tillworks.operators import joins


def get_shingles(text, shingle_size):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[i:] for i in range(shingle_size))))


def brute_force_leaks(texts, items):
    leaks = []
    for item_id, item in enumerate(items):
        shingle_size = min(5, len(item.split()))
        item_shingles = get_shingles(item, shingle_size)
        for doc_id, text in enumerate(texts):
            n_shared = len(item_shingles & get_shingles(text, shingle_size))
            if 100 * n_shared >= 80 * len(item_shingles):
                leaks.append((doc_id, item_id, len(item_shingles), n_shared))
    return to_multiset(*leaks)


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_finds_exact_edited_and_truncated_items_of_varying_length(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = [
        generate_text(size, size) for size in (3, 5, 9, 14, 20, 21, 36, 37, 70, 150)
    ]
    quotes = [
        mutate_text(item, n_edits, n_edits) for item in items for n_edits in range(5)
    ]
    quotes += [
        item.rsplit(" ", n_dropped)[0].upper()
        for item in items
        for n_dropped in (1, 2, 3, 7)
    ]
    texts = [
        f"{generate_text(40, -i)} “{quote}”, {generate_text(i, 500)}"
        for i, quote in enumerate(quotes, 200)
    ]
    texts += [f"{generate_text(20_000, 1000)} {items[3]} {items[4]}"]
    benchmark = create_df(spark, "item_id BIGINT, text STRING", enumerate(items))
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark)
    actual = rows(leaks, "key.doc_id", "item_id", "n_shingles", "n_shared")
    assert actual == brute_force_leaks(texts, items)
    assert any(5 * n_shared == 4 * n_shingles for _, _, n_shingles, n_shared in actual)


def test_shared_question_template_does_not_cause_candidate_explosion(
    spark, monkeypatch
):
    hit_counts = []
    original_fn = contamination._candidates
    monkeypatch.setattr(
        contamination,
        "_candidates",
        lambda hits: hit_counts.append(hits.count()) or original_fn(hits),
    )
    template = generate_text(20, 1)
    items = [f"{template} {generate_text(25, seed)}" for seed in range(100, 160)]
    texts = [f"{generate_text(30, seed)} {template}" for seed in range(200, 260)] + [
        items[7]
    ]
    benchmark = create_df(spark, "item_id BIGINT, text STRING", enumerate(items))
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark)
    actual = rows(leaks, "key.doc_id", "item_id", "n_shingles", "n_shared")
    assert actual == brute_force_leaks(texts, items) == to_multiset((60, 7, 41, 41))
    assert hit_counts[0] < len(texts)


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_corpus):
    actual = rows(
        benchmark_leaks(spark, odd_corpus), "doc_id", "item_id", "containment"
    )
    assert actual == to_multiset((4, None, 1.0), (5, None, 1.0), (2**62, 1, 1.0))


def test_finds_no_leaks_when_documents_or_benchmark_are_empty(
    spark, odd_corpus, empty_corpus
):
    docs, empty_docs = [
        read_table(spark, path, "documents") for path in (odd_corpus, empty_corpus)
    ]
    items, empty_items = [
        read_table(spark, path, "benchmark") for path in (odd_corpus, empty_corpus)
    ]
    assert find_leaks(empty_docs, items).isEmpty()
    clean_docs = drop_contaminated(docs, empty_items)
    assert clean_docs.dtypes == docs.dtypes and clean_docs.count() == len(
        EDGE_CASE_DOCUMENTS
    )
