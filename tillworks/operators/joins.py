"""Skew-tolerant and null-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import get_shuffle_partitions

BLOCK_ROWS = 256

# With a few numeric columns per row, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

# Bloom filter size in 64-bit words. Effective for up to about 30 million keys.
FILTER_WORDS = 2**21
FILTER_BITS_PER_KEY = 3


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed facts to a dimension of any size.

    Spark broadcasts the dimension if it is small at runtime. Otherwise it splits the skewed
    partitions, but only if both sides come directly from the join's own shuffle. A dimension that
    was just aggregated by the join key would skip that shuffle; the rebalance hint prevents this.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small.

    Otherwise fall back to a shuffle join whose skewed partitions Spark can split, as in `lookup`.
    """
    return (
        F.broadcast(rows)
        if rows.count() <= MAX_BROADCAST_ROWS
        else rows.hint("rebalance")
    )


def shuffle_if_large(rows: DataFrame) -> DataFrame:
    """Count a materialized DataFrame and hint a sort-merge join if it is too large to broadcast.

    Spark estimates size from the files, where a numeric row can compress to just a byte or two.
    """
    return rows if rows.count() <= MAX_BROADCAST_ROWS else rows.hint("merge")


def join_in_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: str, salt_by: str
) -> DataFrame:
    """Run a salted many-to-many inner join whose output is much larger than its inputs.

    Both sides need the `size` column, the key's row count on the right side. Right-side rows are
    hashed on `salt_by` into blocks of about `BLOCK_ROWS`, and each block is joined independently.
    """
    n_blocks = F.ceil(F.col(size) / BLOCK_ROWS)
    left = left.withColumn("_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    # Repartition explicitly, or Spark would coalesce the small input into a few tasks.
    left = left.repartition(get_shuffle_partitions(left.sparkSession), *on, "_block")
    right = right.withColumn("_block", F.pmod(F.xxhash64(salt_by), n_blocks))
    return left.join(right.drop(size), [*on, "_block"]).drop("_block")


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows with a match in `other`, using null-safe equality on the join keys."""
    return _null_safe_filter_join(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows with no match in `other`, using null-safe equality on the join keys."""
    return _null_safe_filter_join(rows, other, on, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a range predicate from the min and max of a numeric column in `rows`.

    On the large side of a join, it is pushed down to the scan and skips whole files.
    """
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(min_value, max_value)


def probably_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return all rows whose `column` is in `keys`, plus a few false positives.

    Use as a prefilter for an exact join that would otherwise shuffle most rows only to drop them.
    The keys are aggregated into a broadcast Bloom filter of at most `FILTER_WORDS` rows, so `rows`
    is not shuffled. Too many keys only raise the false positive rate.
    """
    return _bloom_join(rows, keys, column, "left_semi")


def surely_not_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the exact complement of `probably_among`, also without shuffling `rows`."""
    return _bloom_join(rows, keys, column, "left_anti")


def _bloom_join(rows: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    key_hash = F.xxhash64(F.col(column).cast("long"))
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    shifts = [
        F.shiftright(key_hash, 32 + 6 * i).cast("int")
        for i in range(FILTER_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, shift) for shift in shifts]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _null_safe_filter_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    other = other.select(*[F.col(name).alias(f"_other_{name}") for name in on])
    return rows.join(
        other, [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in on], how
    )
