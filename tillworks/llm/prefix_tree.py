"""Jaccard similarity join between two blocks of sets, using a prefix tree.

Each set is a sorted array of element ids from a global ordering. An element's weight is the number
of shingles it represents. A set's size may exceed the total weight of its elements, because
shingles unique to that set can be omitted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillworks.llm.batches import lengths_to_offsets

# Probes traverse the tree in batches, sized so that the membership table fits in this many bytes.
TABLE_BYTES = 32 * 1024**2

# Maximum edge length near the root, kept short so that probes that cannot match are pruned early.
FIRST_EDGE_LENGTH = 16


class OrderedSet(NamedTuple):
    elements: np.ndarray
    size: int


@dataclass(slots=True)
class Node:
    """A trie node whose `members` are the sets prefixed by the labels on its path from the root."""

    label: np.ndarray
    members: list[int]
    ending: list[int]
    smallest_size: int
    most_remaining: int
    children: list["Node"] = field(default_factory=list)


def find_similar_sets(
    indexed_sets: Sequence[OrderedSet],
    probes: Sequence[OrderedSet],
    weights: np.ndarray,
    min_percent: int,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Return a mask of the candidate pairs with a Jaccard similarity of at least `min_percent`.

    Both `candidate_mask` and the result have one row per indexed set and one column per probe.
    """
    matches = np.zeros_like(candidate_mask)
    roots = build_tree(
        indexed_sets, np.flatnonzero(candidate_mask.any(axis=1)).tolist(), weights
    )
    probe_ids = np.flatnonzero(candidate_mask.any(axis=0))
    batch_size = max(1, TABLE_BYTES // max(1, len(weights)))
    for start in range(0, len(probe_ids), batch_size):
        batch_ids = probe_ids[start : start + batch_size]
        batch = _ProbeBatch([probes[i] for i in batch_ids], weights)
        matches[:, batch_ids] = _traverse(
            roots, indexed_sets, batch, min_percent, candidate_mask[:, batch_ids]
        )
    return matches


def build_tree(
    sets: Sequence[OrderedSet], members: list[int], weights: np.ndarray
) -> list[Node]:
    """Build a path-compressed trie and return its top-level nodes.

    `members` lists the indices of the sets to insert. Each of those sets must be non-empty.
    """
    prefix_sums = {i: lengths_to_offsets(weights[sets[i].elements]) for i in members}
    members = sorted(members, key=lambda i: sets[i].elements.astype(">u4").tobytes())
    roots: list[Node] = []
    stack = [(roots, members, 0)]
    while stack:
        siblings, members, depth = stack.pop()
        for _, branch in groupby(members, key=lambda i: sets[i].elements[depth]):
            branch = list(branch)
            edge_slice = slice(depth, max(FIRST_EDGE_LENGTH, 4 * depth))
            label = _common_prefix(
                *[sets[i].elements[edge_slice] for i in (branch[0], branch[-1])]
            )
            end = depth + len(label)
            node = Node(
                label,
                branch,
                ending=[i for i in branch if len(sets[i].elements) == end],
                smallest_size=min(sets[i].size for i in branch),
                most_remaining=max(
                    prefix_sums[i][-1] - prefix_sums[i][end] for i in branch
                ),
            )
            siblings.append(node)
            stack.append((node.children, branch[len(node.ending) :], end))
    return roots


class _ProbeBatch:
    """A batch of probe sets with vectorized lookups of edge overlap and remaining weight."""

    def __init__(self, sets: Sequence[OrderedSet], weights: np.ndarray):
        elements = np.concatenate([probe.elements for probe in sets])
        lengths = np.array([len(probe.elements) for probe in sets])
        probe_ids = np.repeat(np.arange(len(sets)), lengths)
        self.sizes = np.array([probe.size for probe in sets], np.int64)
        self._weights = weights.astype(np.int32)
        self._holds = np.zeros((len(weights), len(sets)), np.uint8)
        self._holds[elements, probe_ids] = 1
        self._places = probe_ids * len(weights) + elements
        self._passed = lengths_to_offsets(weights[elements])
        self._ends = self._passed[np.cumsum(lengths)]

    def overlap(self, active_ids: np.ndarray, label: np.ndarray) -> np.ndarray:
        if 8 * len(active_ids) < len(self.sizes):
            return self._weights[label] @ self._holds[np.ix_(label, active_ids)]
        return np.einsum("e,ep->p", self._weights[label], self._holds[label])[
            active_ids
        ]

    def remaining(self, active_ids: np.ndarray, element: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._places, active_ids * len(self._weights) + element, side="right"
        )
        return self._ends[active_ids] - self._passed[suffix_starts]


def _traverse(
    roots: list[Node],
    sets: Sequence[OrderedSet],
    probes: _ProbeBatch,
    min_percent: int,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Traverse the tree once for all probes, reusing each edge's overlap for all sets below it.

    Additional overlap is bounded by the smaller of the probe's and the subtree's remaining weights.
    A probe is pruned from a subtree if, even with that upper bound, it would miss the similarity
    threshold against the subtree's smallest set.
    """

    def meets_threshold(
        overlap: np.ndarray, size: int, active_ids: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (
            size + probes.sizes[active_ids] - overlap
        )

    matches = np.zeros_like(candidate_mask)
    probe_ids = np.arange(len(probes.sizes))
    stack = [(node, probe_ids, np.zeros_like(probe_ids)) for node in roots]
    while stack:
        node, active_ids, overlap = stack.pop()
        overlap = overlap + probes.overlap(active_ids, node.label)
        max_extra_overlap = np.minimum(
            node.most_remaining, probes.remaining(active_ids, node.label[-1])
        )
        can_match = meets_threshold(
            overlap + max_extra_overlap, node.smallest_size, active_ids
        )
        can_match &= candidate_mask[node.members].any(axis=0)[active_ids]
        active_ids, overlap = active_ids[can_match], overlap[can_match]
        if len(active_ids):
            for i in node.ending:
                matches[i, active_ids] = meets_threshold(
                    overlap, sets[i].size, active_ids
                )
            stack.extend((child, active_ids, overlap) for child in node.children)
    return matches & candidate_mask


def _common_prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    length = min(len(first), len(second))
    differences = np.flatnonzero(first[:length] != second[:length])
    return first[: differences[0] if len(differences) else length]
