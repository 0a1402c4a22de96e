"""Text similarity search using MinHash LSH with banding to avoid an all-pairs comparison.

See Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import join_in_blocks, lookup
from tillworks.sources.scratch import materialize

N_BANDS = 32

# False negative rate for pairs exactly at the threshold; it is much lower for more similar pairs.
MISS_RATE = 0.005


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams, each packed losslessly into a 64-bit integer."""

    def pack(trigram: Column) -> Column:
        return sum(
            F.ascii(trigram.substr(i + 1, 1)).cast("long") * 2 ** (21 * i)
            for i in range(3)
        )

    matches = F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)
    return F.array_distinct(F.transform(matches, pack))


def find_similar_pairs(texts: DataFrame, threshold: float, seed: int = 0) -> DataFrame:
    """Return id pairs `a` < `b` whose trigram Jaccard `similarity` is at least `threshold`.

    `texts` must have a unique `id` and a `text` of at least three characters. LSH is used only to
    generate candidates; each similarity is computed exactly from the full texts.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    keys = _band_keys(trigrams("text"), threshold, seed).alias("keys")
    signatures = materialize(
        texts.select("id", F.size(trigrams("text")).alias("size"), keys)
    )
    bands = signatures.select("*", F.posexplode("keys").alias("band", "key"))
    bucket_key = ["band", "key"]
    collisions = bands.groupBy(*bucket_key).count().filter(F.col("count") > 1)
    members = lookup(
        bands.select("id", *bucket_key), collisions, bucket_key, "inner"
    ).join(signatures, "id")
    members = materialize(members.withColumn("keys", F.slice("keys", 1, F.col("band"))))
    left, right = [
        members.withColumnsRenamed(
            {"id": side, "size": f"{side}_size", "keys": f"{side}_keys"}
        )
        for side in "ab"
    ]
    # Prune pairs by set size ratio, and deduplicate by keeping only their first matching band.
    passes_size_filter = (
        F.least("a_size", "b_size") / F.greatest("a_size", "b_size") >= threshold
    )
    is_first_match = ~F.arrays_overlap("a_keys", "b_keys")
    candidates = join_in_blocks(left, right, bucket_key, "count", "b")
    candidates = candidates.filter(
        (F.col("a") < F.col("b")) & passes_size_filter & is_first_match
    )

    intersection_size = F.size(F.array_intersect("a_set", "b_set"))
    similarity = intersection_size / (
        F.size("a_set") + F.size("b_set") - intersection_size
    )
    trigram_sets = texts.join(members.select("id").distinct(), "id", "left_semi")
    trigram_sets = materialize(
        trigram_sets.select("id", trigrams("text").alias("trigrams"))
    )
    return (
        candidates.select("a", "b")
        .join(trigram_sets.toDF("a", "a_set"), "a")
        .join(trigram_sets.toDF("b", "b_set"), "b")
        # The explode blocks filter pushdown, which would compute the similarity twice.
        .select("a", "b", F.explode(F.array(similarity)).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _band_keys(elements: Column, threshold: float, seed: int) -> Column:
    """Return one LSH bucket key per band, with as many hashes per band as `MISS_RATE` allows."""
    band_match_probability = 1 - MISS_RATE ** (1 / N_BANDS)
    shape = (N_BANDS, max(1, math.floor(math.log(band_match_probability, threshold))))
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        offsets = hashed_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((len(multipliers), len(starts)), np.uint64)
        for key, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                key += np.minimum.reduceat(hashes * multiplier, starts)
        keys_per_set = pa.FixedSizeListArray.from_arrays(
            keys.T.ravel().view(np.int64), len(keys)
        )
        return keys_per_set.cast(pa.list_(pa.int64()))

    return compute_band_keys(F.transform(elements, lambda element: F.xxhash64(element)))
