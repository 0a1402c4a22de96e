"""Queries that run each operator on a full corpus table with production settings.

A corpus directory contains the Parquet tables `documents`, `pages` and `benchmark`. Large outputs
are reduced to digests so that runs can be compared; the operators return the full texts and ids.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    contamination,
    language_model,
    near_duplicates,
    packing,
    pages,
    pii,
    quality,
    substrings,
    token_counts,
    token_files,
)
from tillworks.llm.batches import (
    lengths_to_offsets,
    add_package_to_worker_path,
    to_numpy,
)
from tillworks.llm.documents import read_table
from tillworks.llm.pii_rules import PII_KINDS
from tillworks.sources.scratch import materialize, create_scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest of the rule matches."""
    pii_df = pii.detect_pii(read_table(spark, corpus_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *[count_rule_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 85%.
    """
    docs_df = read_table(spark, corpus_dir, "documents")
    clusters_df = near_duplicates.cluster_near_duplicates(
        docs_df, shingle_words=4, min_percent=85
    )
    return clusters_df.select("key.doc_id", "n_shingles", "component_id", "n_links")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = pages.extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_template_lines")


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs_df = read_table(spark, corpus_dir, "documents")

    def is_held_out(id_col: str) -> Column:
        return (F.crc32(F.col(id_col).cast("string")) % 7).eqNullSafe(2)

    model = language_model.fit_language_model(docs_df.filter(~is_held_out("doc_id")))
    return language_model.score_documents(docs_df, model).select(
        "key.doc_id",
        is_held_out("key.doc_id").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate 50-word spans, keeping the first occurrence.

    Return each document's total and removed word counts, and a digest of the remaining text.
    """
    deduplicated_df = substrings.remove_duplicate_spans(
        read_table(spark, corpus_dir, "documents")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("key.doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return quality.evaluate_quality(read_table(spark, corpus_dir, "documents")).select(
        "key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains 80%+ of the item."""
    tables = [
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    ]
    return contamination.find_leaks(*tables).select("key.doc_id", "*").drop("key")


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs_df = read_table(spark, corpus_dir, "documents")
    counts_df = token_counts.count_tokens(docs_df, COUNTING_TOKENIZER)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of every document chunk in the packed training sequences."""
    docs_df = read_table(spark, corpus_dir, "documents")
    pieces_df = packing.tokenize_into_pieces(
        docs_df, TRAINING_TOKENIZER, SEQUENCE_TOKENS, END_ID
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums_df, SEQUENCE_TOKENS)


def stored_token_ids(
    spark: SparkSession, corpus_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, read them back, and return offsets, counts and checksums."""
    output_dir = target_dir or f"{create_scratch_folder(spark)}/token_ids"
    docs_df = read_table(spark, corpus_dir, "documents")
    token_files.write_token_files(docs_df, output_dir, TRAINING_TOKENIZER, END_ID)
    add_package_to_worker_path(spark)
    crc32 = F.arrow_udf(_token_checksums, "long")("token_ids").alias("ids_crc32")
    tokens_df = token_files.read_token_files(spark, output_dir)
    summary_df = materialize(tokens_df.select("doc_id", "position", "n_tokens", crc32))
    return token_files.with_start_offsets(summary_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _token_checksums(token_ids: pa.Array) -> pa.Array:
    ids = to_numpy(token_ids.flatten()).astype(packing.TOKEN_ID_DTYPE)
    offsets = lengths_to_offsets(to_numpy(token_ids.value_lengths()))
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
