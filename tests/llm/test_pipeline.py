"""Integration tests that each corpus pipeline stage's output is used by downstream stages."""

import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import to_multiset, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tillworks.llm.documents import read_table
from tillworks.llm.stages import resume_stages


def test_each_stage_processes_previous_stage_output(spark, odd_corpus, tmp_path):
    expected_ids = {
        "quality_rules": [6, 6, 6, 7, None, None, 11, 12, 2**62],
        "near_duplicates": [6, 6, None, 11, 12, 2**62],
        "decontamination": [6, 6, None, 11, 12],
        "personal_data": [6, 6, None, 11, 12],
    }
    docs = source_docs = read_table(spark, odd_corpus, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, odd_corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == source_docs.dtypes
        assert rows(docs, "doc_id") == to_multiset(
            *[(doc_id,) for doc_id in expected_ids[name]]
        )


def test_packed_token_ids_match_masked_text(spark, odd_corpus, encode):
    chunks = corpus_pipeline.run(spark, odd_corpus).collect()
    assert {chunk.doc_id for chunk in chunks} == {6, None, 11, 12}
    masked_text = dict(row[:2] for row in EDGE_CASE_DOCUMENTS)[12].replace(
        "ann.lee@example.org", "[EMAIL]"
    )
    (ids,) = [chunk.ids for chunk in chunks if chunk.doc_id == 12]
    assert [token for (token,) in struct.iter_unpack("<I", ids)] == encode(masked_text)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus, empty_corpus, target
):
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda spark, docs, corpus_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    first = make_filter_stage("first", "doc_id > 9")
    second = make_filter_stage("second", "doc_id < 12")
    failing = make_filter_stage("second", F.assert_true(F.col("doc_id") < 12).isNull())
    with pytest.raises(PySparkException):
        resume_stages(spark, [first, failing], odd_corpus, target)
    result = resume_stages(spark, [first, second], odd_corpus, target)
    assert rows(result, "doc_id") == to_multiset((10,), (11,))
    assert started_stages == ["first", "second", "second"]
    for stages, corpus in [([first, second], empty_corpus), ([second], odd_corpus)]:
        with pytest.raises(ValueError, match="was made from"):
            resume_stages(spark, stages, corpus, target)
