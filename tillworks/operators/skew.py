"""Detection and handling of key skew that would overload a task during a shuffle."""

from dataclasses import dataclass, field
from functools import lru_cache
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.operators.joins import lookup
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import materialize

SAMPLE_FRACTION = 0.001

# Per-key counts below this threshold may be sampling noise.
MIN_SAMPLED_ROWS = 8

# Sorting and grouping this many narrow rows takes about 100-200 MB per task.
ROWS_PER_TASK = 250_000

# Salt buckets are hash-partitioned, so they must be small enough for several to share a task.
PARTS_PER_TASK = 8


def has_hot_key(df: DataFrame, *key: str) -> bool:
    """Return whether any value of `key` has more rows than half an average shuffle partition.

    Scans the key columns and counts a sample, cached per application, query plan and input files.
    This is an estimate, so use it only to choose between plans that produce the same result.
    """
    max_count, n_sampled = _get_sample_counts(df.select(*key))
    return max_count >= max(
        MIN_SAMPLED_ROWS, n_sampled / get_shuffle_partitions(df.sparkSession) / 2
    )


def estimate_row_count(df: DataFrame, *key: str) -> float:
    """Estimate the row count from the same sample of `key` that `has_hot_key` uses."""
    return _get_sample_counts(df.select(*key))[1] / SAMPLE_FRACTION


def repartition_by_size(df: DataFrame, n_rows: float, *key: str) -> DataFrame:
    """Repartition by `key`, using the estimate `n_rows` to bound the number of rows per task.

    With the session's fixed partition count, memory per task would grow with the input. Inputs
    that need at most one task per core are returned unchanged.
    """
    n_partitions = _required_partitions(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *key) if n_partitions else df


def salted_lookup(
    facts: DataFrame, dimension: DataFrame, on: str, salt_by: str, source: DataFrame
) -> DataFrame:
    """Run a salted `lookup` that bounds the fact rows per task, even for hot and null keys.

    A hot key's facts are hashed into salt buckets on `salt_by`, which must not be skewed itself,
    and the dimension row is replicated to each bucket. `source` has roughly the same distribution
    of both columns as `facts`, but is cheaper to sample.
    """
    n_partitions = _required_partitions(
        facts.sparkSession, estimate_row_count(source, salt_by)
    )
    if not n_partitions:
        return lookup(facts, dimension, on)
    key_counts = source.select(on).sample(SAMPLE_FRACTION, seed=0).groupBy(on).count()
    required_salts = F.ceil(
        F.col("count") / SAMPLE_FRACTION / ROWS_PER_TASK * PARTS_PER_TASK
    )
    # Safe to broadcast: there are fewer than `PARTS_PER_TASK` hot keys per task.
    hot_keys = F.broadcast(
        materialize(
            key_counts.filter(required_salts > 1).select(
                on, required_salts.alias("_n_parts")
            )
        )
    )
    n_salts = F.coalesce("_n_parts", F.when(F.isnull(on), n_partitions), F.lit(1))
    facts = facts.join(hot_keys, on, "left").withColumn(
        "_part", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_dim = (
        dimension.join(hot_keys, on, "left").withColumn("_part", salts).drop("_n_parts")
    )
    facts = facts.drop("_n_parts").repartition(n_partitions, on, "_part")
    return facts.join(salted_dim.hint("merge"), [on, "_part"], "left").drop("_part")


def _required_partitions(spark: SparkSession, n_rows: float) -> int | None:
    n_partitions = ceil(n_rows / ROWS_PER_TASK)
    if n_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return None
    # A join would reshuffle this side if it had fewer partitions than the other side.
    return max(n_partitions, get_shuffle_partitions(spark))


def _get_sample_counts(keys: DataFrame) -> tuple[int, int]:
    application_id = keys.sparkSession.sparkContext.applicationId
    files_hash = hash(frozenset(keys.inputFiles()))
    return _count_sample(_Sample(application_id, keys.semanticHash(), files_hash, keys))


@dataclass(frozen=True)
class _Sample:
    application: str
    plan: int
    files: int
    keys: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _count_sample(sample: _Sample) -> tuple[int, int]:
    """Return the sampled row count of the most frequent key and the total sample size."""
    key_counts = (
        sample.keys.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(*sample.keys.columns)
        .count()
    )
    return key_counts.agg(F.zeroifnull(F.max("count")), total("count")).first()
