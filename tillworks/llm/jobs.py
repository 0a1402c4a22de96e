"""CLI jobs that each run an operator on a corpus directory and return its full output.

Jobs that filter or rewrite documents preserve all columns, so their output can be used as the
`documents.parquet` in the next job's corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.cli import Program
from tillworks.llm import (
    contamination,
    language_model,
    model_files,
    near_duplicates,
    packing,
    pii,
    quality,
    queries,
    substrings,
    token_counts,
    token_files,
)
from tillworks.llm.documents import read_table
from tillworks.llm.queries import (
    COUNTING_TOKENIZER,
    END_ID,
    SEQUENCE_TOKENS,
    TRAINING_TOKENIZER,
)


def sketch_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build quality signal sketches per language and source, as a baseline for later crawls."""
    return quality.sketch_signals(
        quality.measure_quality(_read_documents(spark, corpus_dir))
    )


def drop_low_quality(
    spark: SparkSession,
    corpus_dir: str,
    reach: float = 3.0,
    sketches_dir: str | None = None,
) -> DataFrame:
    """Drop documents that are quality outliers for their language and source.

    `sketches_dir` holds `sketch_quality` output from earlier crawls to include in the baseline.
    """
    prior_sketches = spark.read.parquet(sketches_dir) if sketches_dir else None
    return quality.drop_low_quality(
        _read_documents(spark, corpus_dir), reach, earlier=prior_sketches
    )


def drop_near_duplicates(
    spark: SparkSession, corpus_dir: str, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    docs = _read_documents(spark, corpus_dir)
    return near_duplicates.drop_near_duplicates(docs, shingle_words, min_percent)


def drop_contaminated(
    spark: SparkSession,
    corpus_dir: str,
    benchmark_dir: str | None = None,
    min_percent: int = 80,
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Items are read from `benchmark.parquet` in `benchmark_dir`, which defaults to `corpus_dir`.
    """
    docs = _read_documents(spark, corpus_dir)
    benchmark = read_table(spark, benchmark_dir or corpus_dir, "benchmark")
    return contamination.drop_contaminated(docs, benchmark, min_percent=min_percent)


def cut_repeats(spark: SparkSession, corpus_dir: str, min_words: int = 50) -> DataFrame:
    """Remove text spans that already appear in an earlier document."""
    return substrings.strip_duplicate_spans(
        _read_documents(spark, corpus_dir), min_words
    )


def mask_personal_data(
    spark: SparkSession, corpus_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Replace PII with placeholders, using a saved tagger or training one if none is given."""
    tagger = model_files.load_tagger(spark, model_dir) if model_dir else None
    return pii.mask_personal_data(_read_documents(spark, corpus_dir), tagger)


def train_tagger(
    spark: SparkSession, corpus_dir: str, model_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Train and save a PII tagger, and return labelled span counts by kind.

    `labels_dir` is Parquet with `text` and `spans`. If omitted, corpus passages are labelled by rules.
    """
    if labels_dir:
        labelled = spark.read.parquet(labels_dir)
    else:
        labelled = pii.label_corpus(_read_documents(spark, corpus_dir))
    model_files.save_tagger(spark, pii.fit_tagger(labelled), model_dir)
    return (
        labelled.select(F.inline("spans"))
        .groupBy("kind")
        .agg(F.count("*").alias("n_spans"))
    )


def train_language_model(
    spark: SparkSession, corpus_dir: str, model_dir: str
) -> DataFrame:
    """Train a language model on all documents, save it, and return its word counts."""
    model = language_model.fit_language_model(_read_documents(spark, corpus_dir))
    model_files.save_language_model(model, model_dir)
    return model.vocabulary


def score_documents(spark: SparkSession, corpus_dir: str, model_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a saved model."""
    model = model_files.load_language_model(spark, model_dir)
    scores = language_model.score_documents(_read_documents(spark, corpus_dir), model)
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scores.select("key.doc_id", "n_tokens", "n_known", "score", perplexity)


def count_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Count each document's bytes and tokens."""
    return token_counts.count_tokens(_read_documents(spark, corpus_dir), tokenizer)


def pack_sequences(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents' token ids into training sequences."""
    pieces = packing.tokenize_into_pieces(
        _read_documents(spark, corpus_dir), tokenizer, capacity, end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def write_token_files(
    spark: SparkSession,
    corpus_dir: str,
    target_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    end_id: int = END_ID,
) -> DataFrame:
    """Write all documents' token ids as ORC to a new directory, and return their token counts."""
    token_files.write_token_files(
        _read_documents(spark, corpus_dir), target_dir, tokenizer, end_id
    )
    return token_files.read_token_files(spark, target_dir).select("doc_id", "n_tokens")


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents")


PROGRAM = Program(
    "tillworks.llm",
    "Spark jobs that prepare a text corpus for training language models.",
    {
        "Cleaning": [
            queries.page_texts,
            drop_low_quality,
            drop_near_duplicates,
            drop_contaminated,
            cut_repeats,
            mask_personal_data,
        ],
        "Models": [sketch_quality, train_tagger, train_language_model, score_documents],
        "Tokens": [count_tokens, pack_sequences, write_token_files],
        "Audits": [
            queries.quality_verdicts,
            queries.similar_documents,
            queries.benchmark_leaks,
            queries.repeated_passages,
            queries.personal_data_spans,
        ],
    },
)
