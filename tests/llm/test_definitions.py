"""Test queries against their reference SQL on typical, edge-case and empty corpora."""

import pytest

from tests.compare import assert_tables_equal
from tests.llm.corpora import run_sql
from tillworks.llm import definitions, queries

CASES = [
    (queries.similar_documents, definitions.SIMILAR_DOCUMENTS),
    (queries.repeated_passages, definitions.REPEATED_PASSAGES),
    (queries.quality_verdicts, definitions.QUALITY_COUNTS),
    (queries.document_likelihoods, definitions.UNIGRAM_SCORES),
]


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, request, corpus, query, statement):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(corpus_dir, statement)
    assert_tables_equal(
        query(spark, corpus_dir).toArrow().select(expected.column_names), expected
    )
