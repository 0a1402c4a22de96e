"""Sort the shingles of all texts into one global order, by ascending document frequency.

Shingles are hash-partitioned into buckets and counted per bucket. Most occur in only one text,
cannot contribute to any overlap and are dropped. Shingles that occur in exactly the same texts
would be adjacent in all of their sets, so they are merged into one weighted element: two long
texts that differ in a few words are reduced to a handful of elements each.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_numpy,
)
from tillworks.llm.vocabulary import filter_most_frequent
from tillworks.llm.words import mix_hashes, split_lower_words

BUCKET_SHINGLES = 2**19

# Very common shingles would skew their buckets, so they are detected up front by sampling one in
# `SCOUTING_RATE` texts. They are spread across all buckets and ordered by estimated frequency; any
# order yields the same matching pairs, as long as all sets use the same one.
SCOUTING_RATE = 256
MIN_SAMPLE_OCCURRENCES = 6
MAX_COMMON_SHINGLES = 2**20


class CommonShingles(NamedTuple):
    """Shingle hashes in ascending order, with their estimated document frequencies."""

    hashes: np.ndarray
    frequencies: np.ndarray

    def estimate(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each shingle, or 0 if it is not common."""
        if not len(self.hashes):
            return np.zeros_like(shingles)
        indices = np.searchsorted(self.hashes, shingles).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == shingles, self.frequencies[indices], 0)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the text index of each hash.

    A text with fewer than `shingle_words` words has one shingle; a text with no words has none.
    """
    words = split_lower_words(texts)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingles = words.hashes(
        concat_ranges(words.offsets[:-1], n_shingles), widths[text_indices]
    )
    for text_shingles in np.split(shingles, np.cumsum(n_shingles)):
        text_shingles.sort()
    run_starts = find_run_offsets(text_indices, shingles)[:-1]
    return shingles[run_starts], text_indices[run_starts]


def build_ordered_elements(sets: DataFrame, shingle_words: int) -> DataFrame:
    """Return the globally ordered `elements` of each `set_id` that shares at least one shingle.

    `sets` must be materialized, with `set_id`, a distinct `text` and its shingle count in `size`.
    Each element has a `frequency`, a `label`, a `weight`, and `remaining`, the total weight of this
    element and all later ones in the set.
    """
    n_buckets = ceil((sets.agg(F.sum("size")).first()[0] or 1) / BUCKET_SHINGLES)
    common = sets.sparkSession.sparkContext.broadcast(
        _estimate_common_shingles(sets, shingle_words)
    )

    def assign_buckets(batch: pa.RecordBatch) -> Columns:
        shingles, text_indices = hash_shingles(batch["text"], shingle_words)
        return _bucket_shingles(
            shingles, to_numpy(batch["set_id"])[text_indices], common.value, n_buckets
        )

    bucketed = map_slices(
        sets.select("set_id", "text"),
        assign_buckets,
        "bucket INT, shingles ARRAY<LONG>, gaps ARRAY<LONG>",
    )
    shingle_counts = map_groups(
        bucketed,
        ["bucket"],
        lambda bucket: _count_shared_shingles(bucket, common.value),
        "set_id BIGINT, frequency BIGINT, label BIGINT, weight INT",
    )
    descending_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), F.desc("label")
    )
    element = F.struct("frequency", "label", "weight", "remaining")
    return (
        shingle_counts.repartition("set_id")
        .groupBy("set_id", "frequency", "label")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(descending_window))
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(element)).alias("elements"))
    )


def _estimate_common_shingles(sets: DataFrame, shingle_words: int) -> CommonShingles:
    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        return {"shingle": hash_shingles(batch["text"], shingle_words)[0]}

    sample = sets.filter(F.xxhash64("set_id") % SCOUTING_RATE == 0).select("text")
    counts = map_slices(sample, extract_shingles, "shingle BIGINT").groupBy("shingle")
    counts = counts.agg(F.count("*").alias("n")).filter(
        F.col("n") >= MIN_SAMPLE_OCCURRENCES
    )
    common = (
        filter_most_frequent(counts, MAX_COMMON_SHINGLES).toArrow().sort_by("shingle")
    )
    return CommonShingles(
        to_numpy(common["shingle"]), to_numpy(common["n"]) * SCOUTING_RATE
    )


def _bucket_shingles(
    shingles: np.ndarray, set_ids: np.ndarray, common: CommonShingles, n_buckets: int
) -> Columns:
    """Group shingles into one row per bucket. Set ids are delta-encoded so they compress well."""
    buckets = (
        np.where(common.estimate(shingles) > 0, mix_hashes(set_ids), shingles)
        % n_buckets
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    buckets, set_ids = buckets[order], set_ids[order]
    run_offsets = find_run_offsets(buckets)
    deltas = np.diff(set_ids, prepend=0)
    deltas[run_offsets[:-1]] = set_ids[run_offsets[:-1]]
    return {
        "bucket": buckets[run_offsets[:-1]],
        "shingles": to_list_array(shingles[order], run_offsets),
        "gaps": to_list_array(deltas, run_offsets),
    }


def _count_shared_shingles(bucket: pa.RecordBatch, common: CommonShingles) -> Columns:
    """Count a bucket's shared shingles, labelled by a hash of the sets that contain them."""
    lengths = to_numpy(bucket["gaps"].value_lengths())
    prefix_sums = lengths_to_offsets(to_numpy(bucket["gaps"].flatten()))
    set_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    shingles = to_numpy(bucket["shingles"].flatten())
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]

    run_offsets = find_run_offsets(shingles)
    run_starts = run_offsets[:-1]
    n_sets = np.diff(run_offsets)
    estimates = common.estimate(shingles[run_starts])
    labels = np.where(
        estimates > 0,
        shingles[run_starts],
        np.add.reduceat(mix_hashes(set_ids), run_starts),
    )
    labels = np.repeat(labels, n_sets)
    frequencies = np.repeat(np.where(estimates > 0, estimates, n_sets), n_sets)

    shared_indices = np.flatnonzero(frequencies > 1)
    shared_indices = shared_indices[
        np.lexsort((labels[shared_indices], set_ids[shared_indices]))
    ]
    run_offsets = find_run_offsets(set_ids[shared_indices], labels[shared_indices])
    run_starts = shared_indices[run_offsets[:-1]]
    return {
        "set_id": set_ids[run_starts],
        "frequency": frequencies[run_starts],
        "label": labels[run_starts],
        "weight": np.diff(run_offsets),
    }
