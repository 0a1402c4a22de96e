"""Shared corpus and tokenizer fixtures for the LLM tests."""

import os
from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.helpers import create_df
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tillworks.llm.queries import TRAINING_TOKENIZER


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case corpus: nulls, empty and very long texts, duplicates and column name conflicts."""
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, " ?! "),
        (None, "one"),
    ]
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_DOCUMENTS, items
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(scope="session")
def encode():
    """Reference encoder that calls `tokenizers` directly and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _write_corpus(
    spark: SparkSession, corpus_dir: Path, docs: Iterable[tuple], items: list[tuple]
) -> str:
    tables = {
        "documents": create_documents_df(spark, docs),
        "benchmark": create_df(spark, "item_id BIGINT, text STRING", items),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)
