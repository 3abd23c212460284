"""Plan sequence packing from a histogram of piece lengths using column generation (Gilmore and Gomory, 1961).

The problem size depends only on the sequence length, not on the corpus size.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 256
OPTIMALITY_GAP = 2e-4
MAX_PRICING_ROUNDS = 400
_EPSILON = 1e-9


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in [``first_rank``, ``end_rank``).

    ``address`` is a token offset from the start of sequence 0. Pieces are placed in contiguous groups of
    ``side_by_side``: the first group at ``address``, and each subsequent group one sequence later.
    """

    length: int
    first_rank: int
    end_rank: int
    address: int
    side_by_side: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Slot]:
    """Assign every piece to a slot, given the piece count for each length up to ``capacity``.

    Pieces left over after rounding, or whose pattern's padding fraction would exceed ``max_padding``,
    are concatenated after the patterns and may span sequence boundaries.
    """
    slots, placed, address = [], Counter(), 0
    for pattern, repeats in _exact_patterns(histogram, capacity):
        if (
            sum(length * count for length, count in pattern)
            < (1 - max_padding) * capacity
        ):
            continue
        offset = 0
        for length, count in pattern:
            slots.append(
                Slot(
                    length,
                    placed[length],
                    placed[length] + count * repeats,
                    address + offset,
                    count,
                )
            )
            placed[length] += count * repeats
            offset += length * count
        address += repeats * capacity
    for length in sorted(histogram, reverse=True):
        if remaining := histogram[length] - placed[length]:
            slots.append(
                Slot(length, placed[length], histogram[length], address, remaining)
            )
            address += length * remaining
    return slots


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest sequences that meet demand; return patterns (rows) and fractional counts.

    Runs the revised simplex method from single-size patterns. A knapsack subproblem uses the dual prices
    to generate improving patterns until the sequence count is provably within ``OPTIMALITY_GAP``.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb each demand by a different amount to prevent cycling on degenerate pivots.
    usage = basis_inv @ (
        demand / demand.sum() + _EPSILON * np.sqrt(2 + np.arange(len(sizes)))
    )
    for _ in range(MAX_PRICING_ROUNDS):
        prices = basis_inv.sum(axis=0)
        candidates = _best_patterns(sizes, prices, capacity)
        gains = candidates @ prices - 1
        waste = 1 - usage @ (patterns @ sizes) / (capacity * usage.sum())
        if min(gains.max(), waste) < OPTIMALITY_GAP:
            break
        for _ in sizes:
            entering = candidates[gains.argmax()]
            direction = basis_inv @ entering
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[(usage[eligible] / direction[eligible]).argmin()]
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            basis_inv -= np.outer(direction, pivot_row)
            patterns[leaving], usage[leaving], basis_inv[leaving] = (
                entering,
                step,
                pivot_row,
            )
            gains = candidates @ basis_inv.sum(axis=0) - 1
            if gains.max() < OPTIMALITY_GAP:
                break
    return patterns, np.maximum(basis_inv @ demand, 0)


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value pattern containing each size. ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)))
    for budget in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, budget, "right")
        totals = best_value[budget - sizes[:num_feasible]] + prices[:num_feasible]
        choice = totals.argmax()
        if totals[choice] > 0:
            best_value[budget], best_pattern[budget] = (
                totals[choice],
                best_pattern[budget - sizes[choice]],
            )
            best_pattern[budget, choice] += 1
    return best_pattern[capacity - sizes] + np.eye(len(sizes))


def _round_pattern_counts(
    patterns: np.ndarray, usage: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Round pattern counts down, then round up by largest remainder while enough pieces remain."""
    counts = np.zeros(len(usage), np.int64)
    remaining = demand.copy()
    floored = np.floor(usage + 1e-6).astype(np.int64)
    for target in (floored, floored + 1):
        for index in np.argsort(floored - usage, kind="stable"):
            in_pattern = patterns[index] > 0
            increment = min(
                target[index] - counts[index],
                (remaining[in_pattern] // patterns[index, in_pattern]).min(),
            )
            counts[index] += increment
            remaining -= increment * patterns[index]
    return counts


def _exact_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Solve with lengths rounded up into buckets, then expand each pattern into exact (length, count) pairs."""
    if not histogram:
        return
    bucket_width = math.ceil(capacity / LENGTH_CLASSES)
    scaled_capacity = capacity // bucket_width
    remaining = dict(histogram)
    buckets = defaultdict(list)
    for length in sorted(histogram):
        buckets[min(math.ceil(length / bucket_width), scaled_capacity)].append(length)
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in buckets.values()]
    )
    patterns, usage = solve_relaxation(np.array(list(buckets)), demand, scaled_capacity)

    def take_pieces(lengths: list[int], needed: int) -> Iterator[tuple[int, int]]:
        while needed:
            length = lengths[-1]
            taken = min(needed, remaining[length])
            needed -= taken
            remaining[length] -= taken
            if not remaining[length]:
                lengths.pop()
            yield length, taken

    for pattern, repeats in zip(
        patterns.tolist(), _round_pattern_counts(patterns, usage, demand).tolist()
    ):
        requirements = [
            (lengths, count)
            for lengths, count in zip(buckets.values(), pattern)
            if count
        ][::-1]
        while repeats:
            num_identical = max(
                1,
                min(
                    repeats,
                    *(
                        remaining[lengths[-1]] // count
                        for lengths, count in requirements
                    ),
                ),
            )
            pieces = [
                pair
                for lengths, count in requirements
                for pair in take_pieces(lengths, count * num_identical)
            ]
            yield [
                (length, taken // num_identical) for length, taken in pieces
            ], num_identical
            repeats -= num_identical
