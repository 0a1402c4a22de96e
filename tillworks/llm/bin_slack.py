"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of item lengths.

Runtime depends on the bin capacity and very little on the number of items, because each best-fit
combination of lengths is reused for as many bins as the remaining items allow.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern of `n_bins` bins, each holding `contents[length]` items of each length."""

    contents: Counter[int]
    n_bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[BinPattern]:
    """Yield patterns that pack exactly `histogram[length]` items of each length (1 to `capacity`).

    Each bin starts with the longest remaining item, since long items are the hardest to place
    last, and is then filled with the combination of remaining items that minimizes slack.
    """
    counts = {
        length: histogram[length]
        for length in sorted(+Counter(histogram), reverse=True)
    }
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        contents = Counter([longest]) + solve_subset_sum(counts, capacity - longest)
        counts[longest] += 1
        n_bins = min(
            counts[length] // n_per_bin for length, n_per_bin in contents.items()
        )
        for length, n_per_bin in contents.items():
            counts[length] -= n_per_bin * n_bins
            if not counts[length]:
                del counts[length]
        yield BinPattern(contents, n_bins)


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the items with the largest total length within `capacity` (bounded subset sum).

    Bit `s` of the `reachable` bitset is set if a subset of the items seen so far sums to `s`. Items
    of equal length are added in groups of 1, 2, 4 and so on (binary splitting). Ties are broken in
    favor of the combination that uses the fewest items from later entries in `counts`.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, available in counts.items():
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
