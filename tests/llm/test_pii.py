"""Tests for the PII rules, the tagger and its LSTM-CRF math. All personal data is synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillworks.llm import crf, pii
from tillworks.llm.documents import read_table
from tillworks.llm.lstm import Lstm
from tillworks.llm.pii_labels import label_passages
from tillworks.llm.pii_rules import Span, match_rules
from tillworks.llm.queries import personal_data_spans
from tillworks.llm.tagger import STRIDE


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return pii.fit_tagger(pii.label_corpus(read_table(spark, small_dir, "documents")))


@pytest.fixture(scope="module")
def unseen_texts(spark, medium_dir):
    return [row.text for row in read_table(spark, medium_dir, "documents").collect()]


def get_rule_matches(text):
    return [(kind, text[start:end]) for kind, start, end in match_rules(text)]


def path_score(emissions, transitions, path):
    return (
        emissions[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 éa.b@c-d.org. x@y", [("email", "a.b@c-d.org")]),
        ("1.2.3.4.5 1.2.3.256 999.1.2.3.4", [("ip", "1.2.3.4")]),
        ("4111-1111 1111-1111, 4111111111111112", [("card", "4111-1111 1111-1111")]),
        ("4111111111111111 4111111111111111", []),
        (
            "+1 (555) 555-0100. +12345678 +1234567890123456",
            [("phone", "+1 (555) 555-0100")],
        ),
        pytest.param("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1", [], id="long"),
    ],
)
def test_rules_match_expected_pii(text, expected):
    assert get_rule_matches(text) == expected


def test_linear_time_patterns_match_naive_regexes():
    rng = Random(0)
    for _ in range(3000):
        text = "".join(
            rng.choices(["a", "@", ".", "1.", "1.", "2_", "-", " ", "a."], k=16)
        )
        emails = re.findall(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text
        )
        ips = re.findall(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)
        assert [value for _, value in get_rule_matches(text)] == emails + ips


def test_lstm_and_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Lstm(*[param.astype(float) * 3 for param in Lstm.random(4, 3, 2, 3, rng)])
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(4, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))
    paths = np.array([*product(range(3), repeat=4)])

    def loss():
        return sum(
            np.logaddexp.reduce(
                [path_score(scores, transitions, path) for path in paths]
            )
            - path_score(scores, transitions, true_tags)
            for scores, true_tags in zip(
                network.scores(symbols).transpose(2, 0, 1), tags.T
            )
        )

    trace = []
    score_grads, transition_grads = crf.gradients(
        network.scores(symbols, trace), transitions, tags
    )
    gradients = [*network.gradients(symbols, trace, score_grads), transition_grads]
    for weights, gradient in zip([*network, transitions], gradients):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = loss()
        weights += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_best_path_and_tags_pruned_positions_as_outside(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 3, (10, 3))
    transitions = rng.normal(size=(3, 3))
    tags = crf.viterbi_decode(emissions, transitions, np.array([3, 1, 6]))
    for segment, decoded in zip(np.split(emissions, [3, 4]), np.split(tags, [3, 4])):
        paths = [
            np.array([0, *path, 0]) for path in product(range(3), repeat=len(segment))
        ]
        padded = np.pad(segment, ((1, 1), (0, 0)))
        best_path = max(paths, key=lambda path: path_score(padded, transitions, path))
        assert decoded.tolist() == best_path[1:-1].tolist()
    assert not tags[crf.must_be_outside(emissions[:, :, None], transitions)[:, 0]].any()


def test_precision_and_recall_on_held_out_passages(tagger, unseen_texts):
    rng = Random(1)
    passages, labels = zip(
        *[example for text in unseen_texts for example in label_passages(text, 2, rng)]
    )
    expected, predicted = [
        {(i, span) for i, spans in enumerate(spans_by_passage) for span in spans}
        for spans_by_passage in (labels, tagger.find(passages))
    ]
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_no_false_positives_on_clean_documents(tagger, unseen_texts):
    clean_texts = [
        text for text in unseen_texts if not match_rules(text, checksums=False)
    ]
    assert len(clean_texts) > 800 and not any(
        tagger.find([text for text in clean_texts if "@" not in text])
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    card_number = "4111 1111 1111 1112"
    starts = range(3 * STRIDE - 25, 3 * STRIDE + 5)
    texts = [
        f"{generate_text(400, 1)[: start - 1]} {card_number} {generate_text(20, 2)}"
        for start in starts
    ]
    assert tagger.find(texts) == [
        [Span("card", start, start + len(card_number))] for start in starts
    ]


def test_masks_both_rule_and_tagger_matches(spark, tagger):
    text = "Ask ann@example.org or bob [at] example [dot] com and call (555) 555-0100 today."
    masked = "Ask [EMAIL] or [EMAIL] and call [PHONE] today."
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, text), (None, "+4222222222222"), (2, None)])
    )
    result = pii.mask_personal_data(docs, tagger)
    assert result.dtypes == docs.dtypes
    assert rows(result, "text", "n_chars") == to_multiset(
        (masked, len(masked)), ("[PHONE]", 7), (None, 0)
    )


def test_tagger_learns_custom_entity_types_from_labels(spark):
    rng = Random(0)
    codes = [f"#{rng.randrange(10**7, 10**8)}" for _ in range(200)]
    records = [
        (f"case {code} {generate_text(9, i)}", [("case", 5, 14)])
        for i, code in enumerate(codes)
    ]
    records += [
        (None, None),
        ("odd labels", [None, ("case", None, 3), ("other", 0, 3)]),
    ]
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    tagger = pii.fit_tagger(create_df(spark, schema, records), kinds=["case"], steps=80)
    assert tagger.find(["on case #12345678 and so on"]) == [[Span("case", 8, 17)]]


def test_returns_spans_for_every_edge_case_document(spark, odd_corpus):
    start = dict(row[:2] for row in EDGE_CASE_DOCUMENTS)[12].index("ann.lee")
    spans_by_doc_id = {12: f"email:{start}:{start + 19}"}
    expected = [
        (row[0], spans_by_doc_id.get(row[0], "")) for row in EDGE_CASE_DOCUMENTS
    ]
    assert rows(personal_data_spans(spark, odd_corpus)) == to_multiset(
        *[
            (doc_id, bool(spans), 0, 0, 0, sha256(spans.encode()).hexdigest(), spans)
            for doc_id, spans in expected
        ]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert personal_data_spans(spark, empty_corpus).collect() == []
