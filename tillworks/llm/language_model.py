"""Document scoring with a log-bilinear language model trained on the corpus itself.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The network
predicts units: the end token, each word in a shortlist of the most frequent words, and classes that
bucket all other words by their last two characters. Within a class, a word's probability is
proportional to its add-one smoothed count, and out-of-vocabulary words share a single count, so
word probabilities sum to 1 for any context. Every word frequent enough to train on gets its own
context embedding, with no cap on their number; rarer words fall back to their class embedding.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    to_list_array,
    map_slices,
    map_partition_slices,
    to_numpy,
)
from tillworks.llm.documents import KEY_TYPE, select_key_and_text
from tillworks.llm.log_bilinear import LogBilinear
from tillworks.llm.vocabulary import count_terms, collect_frequent_terms, sum_over_terms
from tillworks.llm.words import Words, hash_strings, split_lower_words
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import Workspace

END_UNIT_ID = 0

# Training runs for one epoch over 16 hash buckets, split into steps at these boundaries. In each
# step all tasks start from the same model and their results are averaged. Early steps are short
# because the replicas would otherwise diverge.
TRAINING_STEPS = (0, 1, 3, 8, 16)


class UnitEncoder(NamedTuple):
    """Maps words to output unit ids, ordered as end token, shortlist words, then classes.

    When used as context, `context_words` get their own ids after the units instead of a class id.
    """

    shortlist: pa.Array
    n_classes: int
    context_words: pa.Array = pa.array([], pa.string())

    @property
    def size(self) -> int:
        return 1 + len(self.shortlist) + self.n_classes

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
        class_ids = hash_strings(suffixes.dictionary) % np.uint64(self.n_classes)
        class_ids = class_ids.astype(np.int32)[to_numpy(suffixes.indices)]
        shortlist_indices = to_numpy(pc.index_in(words, self.shortlist).fill_null(-1))
        return 1 + np.where(
            shortlist_indices >= 0, shortlist_indices, len(self.shortlist) + class_ids
        )

    def in_context(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (the preceding `width` word or unit ids) and target unit id."""
        n_texts = len(words.counts)
        padded = np.full(
            len(words.values) + (n_texts + 1) * width, END_UNIT_ID, np.int32
        )
        positions = np.arange(len(words.values)) + (words.owners + 1) * width
        padded[positions] = self.of(words.distinct)[words.codes]
        end_positions = words.offsets[1:] + np.arange(1, n_texts + 1) * width
        word_ids = _lookup_indices(words.distinct, self.context_words)[words.codes]
        input_ids = padded.copy()
        input_ids[positions] = np.where(
            word_ids >= 0, self.size + word_ids, padded[positions]
        )
        positions = np.insert(positions, words.offsets[1:], end_positions)
        return (
            input_ids[positions[:, None] - np.arange(1, width + 1)],
            padded[positions],
        )


class LanguageModel(NamedTuple):
    """A trained network and its training corpus counts. `vocabulary` has columns `term` and `n`."""

    network: LogBilinear
    units: UnitEncoder
    unit_masses: np.ndarray
    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    shortlist_words: int = 319,
    n_classes: int = 192,
    context_units: int = 3,
    dimensions: int = 16,
    min_count: int = 16,
) -> LanguageModel:
    """Build the vocabulary and train on all tokens. Null or empty text yields only the end token.

    Each task trains on its own partition, so the network depends slightly on the partitioning.
    Empty input produces a uniform distribution over units.

    A word gets its own context embedding if it occurs at least `min_count` times, by default once
    per embedding dimension. Every task holds all of these embeddings in memory.
    """
    texts = select_key_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        vocabulary = workspace.keep(count_terms(texts, split_lower_words))
    shortlist = collect_frequent_terms(vocabulary, shortlist_words)[
        "term"
    ].combine_chunks()
    context_words = (
        vocabulary.filter(F.col("n") >= min_count).select("term").toArrow()["term"]
    )
    context_words = (
        context_words.filter(pc.invert(pc.is_in(context_words, shortlist)))
        .combine_chunks()
        .sort()
    )
    encoder = UnitEncoder(shortlist, n_classes, context_words)
    counts, n_words = _unit_totals(vocabulary, encoder)
    counts[END_UNIT_ID] = n_texts = docs.count()
    unit_masses = counts + n_words + (np.arange(encoder.size) > len(encoder.shortlist))
    unit_masses[END_UNIT_ID] = 1

    network = LogBilinear.untrained(
        counts, context_units, dimensions, encoder.of(context_words)
    )
    bucket = F.pmod(F.xxhash64("key"), F.lit(TRAINING_STEPS[-1]))
    for start, end in pairwise(TRAINING_STEPS):
        network = _train_network(
            network, encoder, texts.filter((bucket >= start) & (bucket < end)), start
        )
    n_distinct = int(n_words.sum()) + (n_texts > 0)
    return LanguageModel(
        network,
        encoder,
        unit_masses,
        vocabulary,
        n_texts,
        int(counts.sum()),
        n_distinct,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `key`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` per row.

    Both scores are log10 probabilities of the full text: `score` under the model, and `base_score`
    under an add-one smoothed unigram baseline. Null or empty text is scored as the end token.
    Duplicate rows and rows with null ids are scored like any other.
    """
    texts = select_key_and_text(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model[:3])

    def score_batch(batch: pa.RecordBatch) -> Columns:
        network, encoder, unit_masses = broadcast_model.value
        words = split_lower_words(batch["text"])
        contexts, targets = encoder.in_context(words, network.context_units)
        log_probs = (
            network.log10_probabilities(contexts, targets)
            - np.log10(unit_masses)[targets]
        )
        unit_scores = np.add.reduceat(
            log_probs, words.offsets[:-1] + np.arange(len(batch))
        )
        return {
            "key": batch["key"],
            "n_tokens": words.counts + 1,
            "unit_score": unit_scores,
        }

    scores = map_slices(
        texts, score_batch, f"key {KEY_TYPE}, n_tokens BIGINT, unit_score DOUBLE"
    )
    term_cols = {"known": F.lit(1), "log_count": F.log10(F.col("n") + 1)}
    term_sums = sum_over_terms(
        texts, split_lower_words, model.vocabulary.withColumns(term_cols), [*term_cols]
    )
    return lookup(scores, term_sums, "key").select(
        "key",
        "n_tokens",
        (F.col("known").cast("long") + int(model.n_texts > 0)).alias("n_known"),
        _base_score(model).alias("base_score"),
        (F.col("unit_score") + F.col("log_count")).alias("score"),
    )


def _lookup_indices(distinct_words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1, without a hash table of the large vocabulary."""
    matches = to_numpy(pc.index_in(vocabulary, distinct_words).fill_null(-1))
    indices = np.full(len(distinct_words), -1, np.int32)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def _base_score(model: LanguageModel) -> Column:
    log_end_count = log10(model.n_texts + 1)
    log_total = log10(model.n_tokens + model.n_distinct + 1)
    return F.col("log_count") + log_end_count - F.col("n_tokens") * log_total


def _unit_totals(
    vocabulary: DataFrame, encoder: UnitEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and distinct word count for each unit."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"unit": encoder.of(batch["term"]), "n": batch["n"]}

    totals = np.zeros((encoder.size, 2), np.int64)
    encoded_terms = map_slices(vocabulary, encode_batch, "unit INT, n BIGINT", "term")
    for unit, *sums in (
        encoded_terms.groupBy("unit").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[unit] = sums
    return totals[:, 0], totals[:, 1]


def _train_network(
    network: LogBilinear, encoder: UnitEncoder, texts: DataFrame, seed: int
) -> LogBilinear:
    """Train one replica per partition and average the replicas, weighted by token count."""
    broadcast_network = texts.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        replica = broadcast_network.value.with_parameters(
            broadcast_network.value.parameters
        )
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            contexts, targets = encoder.in_context(
                split_lower_words(batch["text"]), replica.context_units
            )
            replica.learn(contexts, targets, rng)
            n_tokens += len(targets)
        if n_tokens:
            yield {"word": [-1], "n_tokens": [n_tokens], "values": [replica.parameters]}
            deltas = replica.word_offsets - broadcast_network.value.word_offsets
            updated_ids = np.flatnonzero(deltas.any(axis=1))
            values = to_list_array(
                deltas[updated_ids].ravel(),
                np.arange(len(updated_ids) + 1) * replica.dimensions,
            )
            yield {
                "word": updated_ids,
                "n_tokens": np.full(len(updated_ids), float(n_tokens)),
                "values": values,
            }

    schema = "word INT, n_tokens DOUBLE, values ARRAY<FLOAT>"
    with Workspace(texts.sparkSession) as workspace:
        trained = _average_replicas(
            network,
            workspace.store(
                map_partition_slices(texts.select("text"), train_partition, schema)
            ),
        )
    broadcast_network.destroy()
    return trained


def _average_replicas(network: LogBilinear, replicas: DataFrame) -> LogBilinear:
    """Average the replicas. Each has a delta row per updated `word` and its parameters at word -1."""
    word, n_tokens = F.col("word"), F.col("n_tokens")
    parameters = replicas.filter(word < 0).select(
        n_tokens, F.posexplode("values").alias("place", "value")
    )
    weighted_mean = (F.sum(F.col("value") * n_tokens) / F.sum(n_tokens)).alias("mean")
    means = (
        parameters.groupBy("place")
        .agg(weighted_mean, F.sum(n_tokens).alias("total"))
        .toArrow()
    )
    if not len(means):
        return network
    averaged = network.with_parameters(to_numpy(means.sort_by("place")["mean"]))
    weight = n_tokens / means["total"][0].as_py()
    weighted_sums = [
        F.sum(F.col("values")[dim] * weight).cast("float")
        for dim in range(network.dimensions)
    ]
    word_ids, *deltas = map(
        to_numpy, replicas.filter(word >= 0).groupBy(word).agg(*weighted_sums).toArrow()
    )
    averaged.word_offsets[word_ids] += np.column_stack(deltas)
    return averaged
