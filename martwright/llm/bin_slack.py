"""Minimum bin slack (MBS) bin packing over a histogram of item lengths.

Implements the heuristic of Gupta and Ho (1999) with two refinements by Fleszar and Hindi (2002):
each bin is seeded with the longest remaining item, and additional runs allow a small amount of
slack. Running time depends on the bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_TOLERATED_SLACKS = (0, 1, 2, 3, 4, 6, 8, 12, 16)


class BinPattern(NamedTuple):
    """``bins`` identical bins, each with ``items[length]`` items per length, longest first."""

    items: dict[int, int]
    bins: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return the plan with the fewest bins, breaking ties by the lowest slack tolerance.

    Allowing slack can save bins, because packing tightly may use up short items needed later.
    """
    min_bins = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans_by_bin_count = {}
    for slack_tolerance in _TOLERATED_SLACKS:
        plan = list(minimum_slack_patterns(histogram, capacity, slack_tolerance))
        plans_by_bin_count.setdefault(sum(pattern.bins for pattern in plan), plan)
        if min_bins in plans_by_bin_count:
            break
    return plans_by_bin_count[min(plans_by_bin_count)]


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int, slack_tolerance: int = 0
) -> Iterator[BinPattern]:
    """Greedily yield minimum-slack bin patterns until all items are packed.

    The best combination stays the best while its items last, so it is repeated until they run out.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    available = +Counter(dict(sorted(histogram.items(), reverse=True)))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        items = find_fullest_combination(available, capacity - longest, slack_tolerance)
        available[longest] += 1
        items[longest] += 1

        num_bins = min(available[length] // count for length, count in items.items())
        for length, count in items.items():
            available[length] -= count * num_bins
            if not available[length]:
                del available[length]
        yield BinPattern(dict(sorted(items.items(), reverse=True)), num_bins)


def find_fullest_combination(
    available: Mapping[int, int], capacity: int, slack_tolerance: int = 0
) -> Counter:
    """Return the items whose total length is closest to ``capacity`` without exceeding it.

    Solves subset sum with a bitset: bit ``s`` is set if a subset of the items so far sums to ``s``.
    Ties go to the combination that ends earliest in ``available``, so listing long items first
    saves the short ones for later bins. The search stops early once a sum is within
    ``slack_tolerance`` of the capacity.
    """
    capacity_mask = (1 << (capacity + 1)) - 1
    reachable_sums, steps = 1, []
    for length, count in _iter_binary_bundles(available, capacity):
        steps.append((reachable_sums, length, count))
        reachable_sums |= reachable_sums << (length * count) & capacity_mask
        if reachable_sums >> max(capacity - slack_tolerance, 0):
            break

    selected = Counter()
    total = reachable_sums.bit_length() - 1
    for previous_sums, length, count in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _iter_binary_bundles(
    available: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable items into bundles of 1, 2, 4, ..., which can form any count."""
    for length, count in available.items():
        remaining = min(count, capacity // length)
        bundle_size = 1
        while remaining > 0:
            yield length, min(bundle_size, remaining)
            remaining = remaining - bundle_size
            bundle_size = bundle_size * 2
