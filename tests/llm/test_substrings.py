"""Tests for seed-and-extend substring deduplication against a brute-force sliding window."""

from random import Random

import pytest

from tests.helpers import to_multiset, rows
from tests.llm.corpora import create_documents_df, mutate_text, generate_text, words_of
from tillworks.llm.substrings import remove_duplicate_spans


def brute_force_substring_dedup(texts, window_size):
    seen, expected = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), deduplicated_text))
        seen.update(windows)
    return to_multiset(*expected)


def collect_deduplicated_texts(spark, texts, *window_sizes):
    result = remove_duplicate_spans(
        create_documents_df(spark, enumerate(texts)), *window_sizes
    )
    return rows(result, "key.doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize("min_words, anchor_words", [(12, 3), (9, 9), (10, 1)])
def test_handles_ties_and_partial_matches_in_two_word_vocabulary(
    spark, min_words, anchor_words
):
    rng = Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(50)]
    assert collect_deduplicated_texts(
        spark, texts, min_words, anchor_words
    ) == brute_force_substring_dedup(texts, min_words)


def test_deduplicates_common_passage_and_its_edited_copies(spark):
    passage = generate_text(130, 0)
    texts = [
        f"{generate_text(n, n)} {mutate_text(passage, n % 3, n)} {generate_text(9, -n)}"
        for n in range(1, 80)
    ]
    assert collect_deduplicated_texts(spark, texts) == brute_force_substring_dedup(
        texts, 50
    )


def test_duplicate_spans_are_maximal_and_meet_minimum_length(spark):
    words = generate_text(200, 1).split(" ")
    partial_copy = " ".join([*words[:49], "x", *words[60:110], "y", *words[120:]])
    result = remove_duplicate_spans(
        create_documents_df(spark, [(2, partial_copy), (1, " ".join(words))])
    )
    assert rows(result, "key.doc_id", "repeats") == to_multiset(
        (1, ()), (2, ((50, 100), (101, 181)))
    )
