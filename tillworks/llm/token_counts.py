"""Count tokens per document without materializing token ids."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, map_slices
from tillworks.llm.documents import select_key_and_text
from tillworks.llm.tokenizer import SharedTokenizer
from tillworks.llm.vocabulary import count_terms, sum_over_terms
from tillworks.llm.words import Words
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import Workspace


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the exact token count `n_tokens` for every row.

    Each distinct pre-token in the corpus is tokenized once. Its subword count is joined to the
    pre-token's frequency in each document, and the products are summed.

    BOS and EOS tokens are not counted and nothing is truncated. A null or empty text has 0 bytes
    and 0 tokens. Duplicate rows and rows with a null id are counted like any other.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def pre_tokenize(texts: pa.Array) -> Words:
        return tokenizer.load().split(texts)

    def count_subwords(batch: pa.RecordBatch) -> Columns:
        n_pieces = tokenizer.load().count(batch["term"])
        return {"term": batch["term"], "n": batch["n"], "n_pieces": n_pieces}

    texts = select_key_and_text(docs)
    schema = "term STRING, n BIGINT, n_pieces BIGINT"
    with Workspace(docs.sparkSession) as workspace:
        vocabulary = workspace.keep(
            map_slices(count_terms(texts, pre_tokenize), count_subwords, schema, "term")
        )
    token_counts = sum_over_terms(texts, pre_tokenize, vocabulary, ["n_pieces"])
    byte_counts = texts.select(
        "key", F.octet_length("text").cast("long").alias("n_bytes")
    )
    n_tokens = F.col("n_pieces").cast("long").alias("n_tokens")
    return lookup(byte_counts, token_counts, "key").select(
        "key.doc_id", "n_bytes", n_tokens
    )
