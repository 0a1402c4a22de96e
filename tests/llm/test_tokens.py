"""Tests that token IDs and counts match the tokenizer libraries' output on unsplit texts."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import to_multiset, rows
from tillworks.llm import vocabulary
from tillworks.llm.documents import read_table
from tillworks.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
)
from tillworks.llm.tokenizer import SharedTokenizer

FRAGMENTS = [
    *"  \n\r\t\x0b\x0c\x1c\x85\xa0 ▁́.,;!$*'-<|éÉßµªİΣ中😀7",
    *[
        "the",
        "Word",
        "'s",
        "ing",
        "<s>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " ",
        " ",
        " ",
    ],
]


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, n_pre_tokens",
    [(COUNTING_TOKENIZER, 2), (TRAINING_TOKENIZER, 2), ("byte_bpe_50k.json", 1)],
)
def test_pre_tokenized_encoding_matches_reference(spark, name, n_pre_tokens):
    rng = Random(0)
    reference_encode = load_reference_encoder(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer = SharedTokenizer(spark, name).load()
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts]).slice(1), end_id=1)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*reference_encode(text), 1] for text in texts]
    assert len(tokenizer.split(pa.array(["two words"])).values) == n_pre_tokens


@pytest.mark.parametrize(
    "corpus, n_frequent",
    [
        ("small_dir", 500),
        ("odd_corpus", 0),
        ("odd_corpus", 10**6),
        ("empty_corpus", 500),
    ],
)
def test_token_counts_do_not_depend_on_broadcast_term_limit(
    spark, request, monkeypatch, corpus, n_frequent
):
    monkeypatch.setattr(vocabulary, "MAX_FREQUENT_TERMS", n_frequent)
    corpus_dir = request.getfixturevalue(corpus)
    reference_encode = load_reference_encoder(COUNTING_TOKENIZER)
    expected = []
    for doc_id, text in (
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        n_tokens = len(reference_encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096))
    assert rows(document_token_counts(spark, corpus_dir)) == to_multiset(*expected)


def test_filter_most_frequent_respects_limit_with_ties(spark):
    counts = spark.createDataFrame([(100,), (7,), (7,), (7,), (1,)], "n BIGINT")
    assert [
        vocabulary.filter_most_frequent(counts, limit).count() for limit in (0, 3, 4, 9)
    ] == [0, 1, 4, 5]


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        SharedTokenizer(spark, "vocabulary.txt")
