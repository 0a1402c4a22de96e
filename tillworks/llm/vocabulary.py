"""Count the terms in a corpus, and sum per-term values for each document.

The vocabulary grows with the corpus and is too large to broadcast, while a shuffle join would be
skewed by its most frequent terms. So a bounded number of frequent terms is broadcast for a map-side
lookup, and only the remaining rare terms are shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, map_slices, to_numpy
from tillworks.llm.documents import KEY_TYPE
from tillworks.llm.words import Words

# Together these cap the size of the broadcast part of the vocabulary.
MAX_FREQUENT_TERMS = 2**17
MAX_FREQUENT_TERM_BYTES = 64

type Splitter = Callable[[pa.Array], Words]


def count_terms(texts: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct `term` in the `text` column, with its occurrence count `n`."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        terms, counts = split(batch["text"]).values.value_counts().flatten()
        return {"term": terms, "n": counts}

    partial_counts = map_slices(
        texts.select("text"), count_batch, "term STRING, n BIGINT"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep rows whose count `n` exceeds a threshold chosen to leave at most `limit` rows.

    The threshold comes from a histogram of a few hundred bins, which avoids a global sort.
    """
    count_bin = F.floor(F.log2("n") * 8)
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, cumulative_sizes)
            if total > limit
        ),
        -1,
    )
    return counts.filter(count_bin > cutoff_bin)


def collect_frequent_terms(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the rows of at most `limit` frequent, short terms to the driver, sorted by term."""
    short_terms = vocabulary.filter(F.octet_length("term") <= MAX_FREQUENT_TERM_BYTES)
    return filter_most_frequent(short_terms, limit).toArrow().sort_by("term")


def sum_over_terms(
    texts: DataFrame, split: Splitter, vocabulary: DataFrame, values: list[str]
) -> DataFrame:
    """For each `key` in `texts`, sum each of the `values` columns over all terms in its text.

    `vocabulary` must be materialized, with `term`, `n` and the numeric columns named in `values`.
    Out-of-vocabulary terms contribute 0. Sums are doubles. Rows with the same key are deduplicated.
    """
    frequent_terms = collect_frequent_terms(vocabulary, MAX_FREQUENT_TERMS)
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(frequent_terms)

    def aggregate_batch(batch: pa.RecordBatch) -> Columns:
        return _aggregate_term_batch(
            batch["key"], split(batch["text"]), broadcast_terms.value, values
        )

    subtotal_schema = ", ".join(f"frequent_{name} DOUBLE" for name in values)
    partials = map_slices(
        texts,
        aggregate_batch,
        f"key {KEY_TYPE}, term STRING, times INT, {subtotal_schema}",
    )
    # Subtotal rows have a null term, so salt the join key to avoid skew. Their `times` is 0, so an
    # accidental match adds nothing.
    partials = partials.withColumn(
        "term", F.coalesce("term", F.xxhash64("key").cast("string"))
    )
    sums = [
        F.sum(F.col(f"frequent_{name}") + F.col("times") * F.zeroifnull(name)).alias(
            name
        )
        for name in values
    ]
    n_rows = F.col("n_rows")
    key_cols = ["doc_id", "text_hash"]
    return (
        partials.select("key.*", "*")
        .join(vocabulary.select("term", *values), "term", "left")
        .groupBy(*key_cols)
        .agg(F.count_if(F.col("times") == 0).alias("n_rows"), *sums)
        .select(
            F.struct(*key_cols).alias("key"),
            *[(F.col(name) / n_rows).alias(name) for name in values],
        )
    )


def _aggregate_term_batch(
    keys: pa.Array, terms: Words, frequent_terms: pa.Table, values: list[str]
) -> Columns:
    """Return one row of frequent-term subtotals per text, then one row per (text, rare term)."""
    frequent_indices = pc.index_in(
        terms.distinct, frequent_terms["term"].combine_chunks()
    )
    is_rare = to_numpy(frequent_indices.is_null())[terms.codes]
    pairs = terms.owners[is_rare] << 32 | terms.codes[is_rare]
    pairs, counts = np.unique(pairs, return_counts=True)
    null_terms = pa.nulls(len(keys), terms.distinct.type)
    columns = {
        "key": pa.concat_arrays([keys, keys.take(pairs >> 32)]),
        "term": pa.concat_arrays([null_terms, terms.distinct.take(pairs & 0xFFFFFFFF)]),
        "times": np.pad(counts, (len(keys), 0)),
    }
    for name in values:
        term_values = to_numpy(frequent_terms[name].take(frequent_indices).fill_null(0))
        columns[f"frequent_{name}"] = np.pad(
            terms.total(term_values[terms.codes]), (0, len(pairs))
        )
    return columns
