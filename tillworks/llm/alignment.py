"""Longest common subsequence (LCS) alignment of two sequences in linear space."""

import numpy as np


def align(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of one longest common subsequence in each sequence.

    Uses Hirschberg's algorithm after filtering out values that occur in only one sequence.
    """
    left_candidates = np.flatnonzero(np.isin(left, right))
    right_candidates = np.flatnonzero(np.isin(right, left))
    left_matches = [left_candidates[:0]]
    right_matches = [right_candidates[:0]]
    stack = [(left_candidates, right_candidates)] if len(left_candidates) else []
    while stack:
        left_idx, right_idx = stack.pop()
        prefix_len = _common_prefix_length(left[left_idx], right[right_idx])
        left_matches.append(left_idx[:prefix_len])
        right_matches.append(right_idx[:prefix_len])
        left_idx = left_idx[prefix_len:]
        right_idx = right_idx[prefix_len:]
        if len(left_idx) == 1:
            matches = right_idx[right[right_idx] == left[left_idx[0]]][:1]
            left_matches.append(left_idx[: len(matches)])
            right_matches.append(matches)
        elif len(left_idx) and len(right_idx):
            head_idx, tail_idx = np.array_split(left_idx, 2)
            forward_lengths = _lcs_lengths(left[head_idx], right[right_idx])
            backward_lengths = _lcs_lengths(
                left[tail_idx[::-1]], right[right_idx[::-1]]
            )[::-1]
            split = np.argmax(forward_lengths + backward_lengths)
            stack += [(tail_idx, right_idx[split:]), (head_idx, right_idx[:split])]
    return np.concatenate(left_matches), np.concatenate(right_matches)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmin(np.append(left[:length] == right[:length], False)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value)), out=row[1:]
        )
    return row
