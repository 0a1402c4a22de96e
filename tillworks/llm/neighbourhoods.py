"""Similarity joins within neighbourhoods of sets, which may be far too large for a single task.

Each neighbourhood is partitioned into blocks, and a task joins two blocks using a prefix tree.
Instead of emitting all pairs, it reports `n_links` and one `connected_to` set for each `set_id`.

`members` has one row per set and neighbourhood `leader`, with all of the set's `leaders`, its
`size` and `n_copies`, and its elements' `frequency`, `label` and `weight`.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, map_groups, find_run_offsets, to_numpy
from tillworks.llm.prefix_tree import OrderedSet, find_similar_sets
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup
from tillworks.session import get_shuffle_partitions
from tillworks.sources.scratch import Workspace

# Approximate limits on the sets and elements per block, so that it fits in a task's memory.
BLOCK_SETS = 1024
BLOCK_ELEMENTS = 2**18

# Smaller blocks would cost more to shuffle than to join.
MIN_BLOCK_SETS = 48

# The first pass of `spanning_links` compares each set with about three blocks of this size.
FIRST_PASS_SETS = 128


def all_links(members: DataFrame, min_percent: int, space: Workspace) -> DataFrame:
    """Join every pair of blocks in each neighbourhood, counting each link exactly once."""
    return space.store(
        _join_non_core_pairs(members.withColumn("in_core", F.lit(False)), min_percent)
    )


def spanning_links(members: DataFrame, min_percent: int, space: Workspace) -> DataFrame:
    """Find enough links to form the same components as `all_links`. `n_links` is not a true count.

    The first pass arranges the blocks as a binary tree and joins each with itself and its parent,
    which takes linear work and connects most of a near-duplicate cluster. The largest component of
    a neighbourhood is its core, within which any further link would be redundant. The second pass
    compares only the sets outside the core, with each other and with the core.
    """
    block = F.col("block")
    n_blocks = F.col("n_blocks")
    block_counts = members.groupBy("leader").agg(
        _n_blocks(F.lit(True), FIRST_PASS_SETS).alias("n_blocks")
    )
    block_counts = space.store(block_counts)
    assigned = lookup(members, block_counts, "leader", "inner").withColumn(
        "block", _assign_block(n_blocks)
    )
    adjacent_blocks = F.array_distinct(
        F.array(F.floor(block / 2), block, 2 * block, 2 * block + 1)
    )
    adjacent_blocks = F.filter(adjacent_blocks, lambda other: other < n_blocks)
    links = space.store(_join_blocks(assigned, adjacent_blocks, min_percent))

    pending_leaders = block_counts.filter(n_blocks > 2)
    if pending_leaders.isEmpty():
        return links
    components = find_set_components(links)
    remaining = lookup(members, pending_leaders, "leader", "left_semi").join(
        components, "set_id", "left"
    )
    new_links = _join_non_core_pairs(
        _flag_core_members(space.store(remaining), space), min_percent
    )
    known_links = components.withColumn("n_links", F.lit(1)).toDF(*links.columns)
    return space.store(new_links.unionByName(known_links))


def find_set_components(links: DataFrame) -> DataFrame:
    """Map each linked `set_id` to its `component`: the smallest set id reachable from it."""
    edges = links.select("set_id", "connected_to").toDF("a", "b")
    return connected_components(edges).toDF("set_id", "component")


def _flag_core_members(members: DataFrame, space: Workspace) -> DataFrame:
    """Replace `component` with `in_core`, which flags the neighbourhood's largest component."""
    sizes = (
        members.filter(F.isnotnull("component")).groupBy("leader", "component").count()
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("core")
    cores = space.store(sizes.groupBy("leader").agg(largest))
    in_core = F.coalesce(F.col("component") == F.col("core"), F.lit(False))
    return (
        lookup(members, cores, "leader")
        .withColumn("in_core", in_core)
        .drop("component", "core")
    )


def _join_non_core_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Join every pair of blocks in each neighbourhood, unless both contain `in_core` sets."""
    in_core = F.col("in_core")
    n_outer = F.col("n_outer")
    n_core = F.col("n_core")
    block_size = _sets_per_block(members)
    block_counts = members.groupBy("leader").agg(
        _n_blocks(~in_core, block_size).alias("n_outer"),
        _n_blocks(in_core, block_size).alias("n_core"),
    )
    block = F.when(in_core, n_outer + _assign_block(n_core)).otherwise(
        _assign_block(n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    assigned = lookup(
        members, block_counts.filter(n_outer > 0), "leader", "inner"
    ).withColumn("block", block)
    return _join_blocks(assigned, other_blocks, min_percent)


def _sets_per_block(members: DataFrame) -> float:
    """Choose a block size so that a block pair needs at most half an average task's comparisons."""
    n_pairs = (F.count("*") ** 2 - F.count_if("in_core") ** 2).alias("square")
    total_pairs = (
        members.groupBy("leader").agg(n_pairs).agg(F.sum("square")).first()[0] or 0
    )
    comparisons_per_task = (
        total_pairs / 2 / get_shuffle_partitions(members.sparkSession)
    )
    return min(BLOCK_SETS, max(MIN_BLOCK_SETS, (comparisons_per_task / 2) ** 0.5))


def _n_blocks(condition: Column, block_size: float) -> Column:
    n_elements = F.sum(F.when(condition, F.size("weight")))
    return F.ceil(
        F.greatest(F.count_if(condition) / block_size, n_elements / BLOCK_ELEMENTS)
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), n_blocks)


def _join_blocks(
    assigned: DataFrame, other_blocks: Column, min_percent: int
) -> DataFrame:
    """Join each set's `block` with its `other_blocks`. The pairing must be symmetric."""
    block, other = F.col("block"), F.col("other")
    replicated = assigned.withColumn("other", F.explode(other_blocks)).select(
        *[
            "leader",
            "block",
            "set_id",
            "size",
            "n_copies",
            "frequency",
            "label",
            "weight",
        ],
        F.filter("leaders", lambda leader: leader < F.col("leader")).alias("leaders"),
        F.least(block, other).alias("low"),
        F.greatest(block, other).alias("high"),
    )
    return map_groups(
        replicated,
        ["leader", "low", "high"],
        lambda batch: _find_block_links(batch, min_percent),
        "set_id BIGINT, connected_to BIGINT, n_links BIGINT",
    )


def _find_block_links(batch: pa.RecordBatch, min_percent: int) -> Columns:
    """Join two blocks of a neighbourhood, or self-join a single block."""
    set_ids, n_copies, block = [
        to_numpy(batch[name]) for name in ("set_id", "n_copies", "block")
    ]
    build_rows, probe_rows = [
        np.flatnonzero(block == batch[name][0].as_py()) for name in ("low", "high")
    ]
    sets, weights = _build_ordered_sets(batch)
    candidate_mask = ~_shares_earlier_leader(batch["leaders"])[
        np.ix_(build_rows, probe_rows)
    ]
    if np.array_equal(build_rows, probe_rows):
        candidate_mask = np.triu(candidate_mask, 1)
    sides = [[sets[i] for i in side] for side in (build_rows, probe_rows)]
    links = find_similar_sets(*sides, weights, min_percent, candidate_mask)

    n_links = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for row in np.flatnonzero(links.any(axis=1)):
        build_row = build_rows[row]
        matches = probe_rows[links[row]]
        n_links[build_row] += n_copies[matches].sum()
        n_links[matches] += n_copies[build_row]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[build_row]
    min_set_ids = set_ids.copy()
    np.minimum.at(min_set_ids, roots, set_ids)
    is_linked = n_links > 0
    return {
        "set_id": set_ids[is_linked],
        "connected_to": min_set_ids[roots[is_linked]],
        "n_links": n_links[is_linked],
    }


def _build_ordered_sets(batch: pa.RecordBatch) -> tuple[list[OrderedSet], np.ndarray]:
    """Return the sets, with elements ranked from 0 in the global order, and the element weights."""
    frequencies, labels, weights = [
        to_numpy(batch[name].flatten()) for name in ("frequency", "label", "weight")
    ]
    order = np.lexsort((labels, frequencies))
    run_offsets = find_run_offsets(frequencies[order], labels[order])
    ranks = np.empty_like(order)
    ranks[order] = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    elements = np.split(ranks, np.cumsum(to_numpy(batch["label"].value_lengths())))
    sizes = to_numpy(batch["size"]).tolist()
    return list(map(OrderedSet, elements, sizes)), weights[order[run_offsets[:-1]]]


def _shares_earlier_leader(leaders: pa.ListArray) -> np.ndarray:
    """Flag pairs of sets that share an earlier leader. Their link is counted in that neighbourhood."""
    rows_by_leader = defaultdict(list)
    row_indices = np.repeat(np.arange(len(leaders)), to_numpy(leaders.value_lengths()))
    for leader, row in zip(to_numpy(leaders.flatten()).tolist(), row_indices.tolist()):
        rows_by_leader[leader].append(row)
    shares_leader = np.zeros((len(leaders), len(leaders)), bool)
    for rows in rows_by_leader.values():
        if len(rows) > 1:
            shares_leader[np.ix_(rows, rows)] = True
    return shares_leader
