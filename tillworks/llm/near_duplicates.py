"""Find near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Identical texts are deduplicated into one set, and all shingles are sorted in a global order
   (`shingle_order`). Sets of equal size that differ only in shingles unique to them, such as
   filled-in copies of a form, are equivalent: they have the same links, so one represents them all.
2. Prefix filtering: two similar sets share an element early in that order, within their prefixes.
   The leader of a prefix element is the first set that contains it, and each set is assigned to the
   neighbourhoods of its prefix's leaders. Similar sets therefore always share a neighbourhood, and
   each set is replicated only a few times in the shuffle, not once per shingle.
3. Each neighbourhood is self-joined using a prefix tree (`prefix_tree`), in blocks that fit in a
   task (`neighbourhoods`).
4. The connected components of the resulting links are the clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import make_batched_udf
from tillworks.llm.documents import select_key_and_text, row_key
from tillworks.llm.neighbourhoods import all_links, find_set_components, spanning_links
from tillworks.llm.shingle_order import build_ordered_elements, hash_shingles
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import Workspace


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets are at least `min_percent` similar, and cluster them.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Returns one row per input row, with its `key`,
    `n_shingles`, `n_links` (the number of other rows linked to it) and `component_id` (the smallest
    id in its cluster). `is_first` flags the rows with that id; if their texts differ, it flags only
    the rows with one of those texts.

    If `count_links` is false, `n_links` is omitted. The clusters are the same, but members of a
    large cluster are no longer compared once they are known to be connected.

    Null texts and texts without words have no links. Duplicate rows are linked to each other. Rows
    with a null id are included and sort last; a cluster of only such rows has a null id.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the percentage must be above 0 and at most 100"
        )
    texts = select_key_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        sets = workspace.store(_distinct_shingle_sets(texts, shingle_words))
        profiles = workspace.store(
            _build_prefix_profiles(sets, shingle_words, min_percent)
        )
        set_groups = workspace.store(_group_equivalent_sets(profiles))
        members = workspace.store(
            set_groups.join(_leaders(set_groups), "set_id").drop("prefix", "family")
        )
        find_links = all_links if count_links else spanning_links
        links = find_links(
            members.withColumn("leader", F.explode("leaders")), min_percent, workspace
        )
        links = workspace.store(
            _summarize_set_links(profiles, set_groups, links, min_percent)
        )
        clusters = workspace.keep(_assign_clusters(sets.drop("text"), links))
    is_empty = F.col("size") == 0
    doc_id = F.col("key.doc_id")
    is_first = F.col("is_first_text") & doc_id.eqNullSafe(F.col("component_id"))
    result = lookup(texts.select("key", _text_digest()), clusters, "digest").select(
        "key",
        F.col("size").alias("n_shingles"),
        F.when(is_empty, doc_id).otherwise(F.col("component_id")).alias("component_id"),
        F.when(is_empty, 0).otherwise(F.col("n_links")).alias("n_links"),
        (is_empty | is_first).alias("is_first"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first row of each cluster from `cluster_near_duplicates`, with all its columns.

    Rows with the same id and text are deduplicated, using their other columns as a tiebreaker.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, min_percent, count_links=False
    )
    canonical_keys = clusters.filter("is_first").select("key")
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        docs.select(row_key(), F.struct("*").alias("row"))
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .filter(F.col("copy") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.md5("text")).alias("digest")


def _distinct_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def count_shingles(batch: pa.Array) -> np.ndarray:
        return np.bincount(hash_shingles(batch, shingle_words)[1], minlength=len(batch))

    size = make_batched_udf(texts.sparkSession, count_shingles, "BIGINT")("text").alias(
        "size"
    )
    aggregates = [F.count("*").alias("n_copies"), F.min("key.doc_id").alias("first_id")]
    set_id = F.monotonically_increasing_id().alias("set_id")
    return (
        texts.groupBy("text").agg(*aggregates).select("*", _text_digest(), size, set_id)
    )


def _build_prefix_profiles(
    sets: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the sets with enough shared shingles to have a link, with their `prefix` labels.

    At least `min_percent` of a set's size must remain from its first shared element onward.
    """

    def is_in_prefix(element: Column) -> Column:
        return 100 * element["remaining"] >= min_percent * F.col("size")

    return (
        build_ordered_elements(sets, shingle_words)
        .join(sets.select("set_id", "size", "n_copies"), "set_id")
        .filter(is_in_prefix(F.col("elements")[0]))
        .select(
            "set_id",
            "size",
            "n_copies",
            "elements.frequency",
            "elements.label",
            "elements.weight",
            F.filter("elements", is_in_prefix)["label"].alias("prefix"),
            F.col("elements")[0]["remaining"].alias("n_shared"),
            F.unhex(F.md5(F.to_json(F.struct("size", "elements.label")))).alias(
                "family"
            ),
        )
    )


def _group_equivalent_sets(profiles: DataFrame) -> DataFrame:
    """Return the first set of each `family` of equivalent sets, with the group's total `n_copies`."""
    aggregates = F.min("set_id").alias("set_id"), F.sum("n_copies").alias("n_copies")
    representatives = profiles.groupBy("family").agg(*aggregates).drop("family")
    return profiles.drop("n_copies", "n_shared").join(representatives, "set_id")


def _leaders(profiles: DataFrame) -> DataFrame:
    entries = profiles.select("set_id", F.explode("prefix").alias("label"))
    label_leaders = entries.groupBy("label").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n")
    )
    set_leaders = lookup(
        entries, label_leaders.filter(F.col("n") > 1), "label", "inner"
    )
    return set_leaders.groupBy("set_id").agg(F.collect_set("leader").alias("leaders"))


def _summarize_set_links(
    profiles: DataFrame, set_groups: DataFrame, links: DataFrame, min_percent: int
) -> DataFrame:
    """Return `component` and `n_links` for each linked set, including links to equivalent sets."""
    set_groups = (
        set_groups.join(find_set_components(links), "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .select(
            "family",
            F.coalesce("component", "set_id").alias("component"),
            F.zeroifnull("n_links").alias("n_outside"),
            F.col("n_copies").alias("n_in_family"),
        )
    )
    n_shared = F.col("n_shared")
    is_group_similar = 100 * n_shared >= min_percent * (2 * F.col("size") - n_shared)
    n_group_links = F.when(
        is_group_similar, F.col("n_in_family") - F.col("n_copies")
    ).otherwise(0)
    return (
        lookup(profiles, set_groups, "family")
        .select(
            "set_id", "component", (F.col("n_outside") + n_group_links).alias("n_links")
        )
        .filter(F.col("n_links") > 0)
    )


def _assign_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    canonical_sets = (
        sets.join(links, "set_id")
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"))
    )
    sets = sets.join(links, "set_id", "left")
    sets = sets.withColumn("component", F.coalesce("component", "set_id"))
    return lookup(sets, canonical_sets, "component").select(
        "digest",
        "size",
        F.coalesce("first.first_id", "first_id").alias("component_id"),
        (F.coalesce("first.digest", "digest") == F.col("digest")).alias(
            "is_first_text"
        ),
        (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
    )
