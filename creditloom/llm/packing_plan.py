"""Plan sequence packing from a histogram of chunk sizes (Krell et al., 2021).

Enumerate all combinations of a few sizes that fill a sequence exactly, then use non-negative least
squares (NNLS) to find the repeat counts that best reproduce the histogram. Repeat counts are rounded
and the remaining chunks are packed greedily. The cost depends only on the sequence length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_STEPS_PER_SIZE = 8
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A sequence layout used ``repeats`` times, where ``sizes`` maps each chunk size to its count per sequence."""

    sizes: Counter[int]
    repeats: int


class Placement(NamedTuple):
    """An assignment of same-size chunks ranked in ``[first_rank, end_rank)`` to consecutive sequences."""

    size: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int


def plan_placements(
    length_counts: np.ndarray, num_sizes: int, max_depth: int
) -> Iterator[Placement]:
    """Yield placements that cover every chunk exactly once.

    ``length_counts[length]`` is the number of chunks of that length; the last index is the sequence length.
    For NNLS, lengths are rounded up to one of ``num_sizes`` evenly spaced sizes, and chunks within a size are
    ranked longest first. The shortest lose the most to rounding, so they form the remainder packed by exact length.
    """
    size_by_length = -(
        -np.arange(len(length_counts)) * num_sizes // (len(length_counts) - 1)
    )
    histogram = np.bincount(size_by_length, length_counts).astype(np.int64)
    next_sequence = 0

    def place_patterns(
        patterns: Iterable[PackingPattern],
        size_by_key: Sequence[int],
        ranks: np.ndarray,
    ) -> Iterator[Placement]:
        nonlocal next_sequence
        for pattern in patterns:
            for key, count in pattern.sizes.items():
                first_rank = int(ranks[key])
                ranks[key] += count * pattern.repeats
                yield Placement(
                    int(size_by_key[key]),
                    first_rank,
                    int(ranks[key]),
                    next_sequence,
                    count,
                )
            next_sequence += pattern.repeats

    placed_counts = np.zeros_like(histogram)
    yield from place_patterns(
        fit_patterns(histogram, max_depth), range(num_sizes + 1), placed_counts
    )
    end_ranks = (
        np.cumsum(histogram)[size_by_length] - np.cumsum(length_counts) + length_counts
    )
    remaining = np.clip(end_ranks - placed_counts[size_by_length], 0, length_counts)
    yield from place_patterns(
        pack_greedily(remaining), size_by_length, end_ranks - remaining
    )


def fit_patterns(histogram: np.ndarray, max_depth: int) -> list[PackingPattern]:
    """Return the exact-fill patterns selected by NNLS, with repeats rounded and capped by the available chunks."""
    remaining = histogram.copy()
    combinations = enumerate_exact_fills(len(histogram) - 1, max_depth)
    combinations = combinations[
        ((combinations == 0) | (remaining[combinations] > 0)).all(axis=1)
    ]
    repeats = np.rint(solve_repeats(combinations, histogram)).astype(np.int64)
    patterns = [
        _allocate_pattern(
            remaining,
            Counter(filter(None, combinations[index].tolist())),
            int(repeats[index]),
        )
        for index in np.flatnonzero(repeats)
    ]
    return [pattern for pattern in patterns if pattern.repeats]


def pack_greedily(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns built from the largest chunks that fit, repeating each while enough chunks remain."""
    remaining = histogram.copy()
    available_sizes = np.flatnonzero(histogram).tolist()
    while available_sizes:
        size_counts = Counter()
        free_space = len(remaining) - 1
        index = len(available_sizes)
        while index := bisect_right(available_sizes, free_space, hi=index):
            index -= 1
            size = available_sizes[index]
            size_counts[size] = min(int(remaining[size]), free_space // size)
            free_space -= size_counts[size] * size
        yield _allocate_pattern(remaining, size_counts, int(remaining.max()))
        for size in size_counts:
            if not remaining[size]:
                available_sizes.remove(size)


def enumerate_exact_fills(capacity: int, max_depth: int) -> np.ndarray:
    """Return all combinations of up to ``max_depth`` sizes that sum to ``capacity``, ascending with leading zeros."""
    rows = np.zeros((1, 1), np.int64)
    for remaining_slots in range(max_depth, 1, -1):
        num_choices = (capacity - rows.sum(axis=1)) // remaining_slots - rows[:, -1] + 1
        rows = np.repeat(rows, num_choices, axis=0)
        increments = np.arange(len(rows)) - np.repeat(
            np.cumsum(num_choices) - num_choices, num_choices
        )
        rows = np.column_stack([rows, rows[:, -1] + increments])
    return np.column_stack([rows[:, 1:], capacity - rows.sum(axis=1)])


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram (Lawson and Hanson, 1974).

    Residuals are weighted by size, so the remainder is mostly small chunks, which are easy to pack.
    The solution uses no more combinations than there are sizes, so rounding has little effect.
    """
    weights = np.arange(len(histogram), dtype=float)
    target = weights * histogram
    sizes_by_slot = np.ascontiguousarray(combinations.T)
    active = np.empty(0, int)
    coeffs = np.empty(0)
    columns = np.empty((0, len(histogram)))
    for _ in range(_STEPS_PER_SIZE * len(histogram)):
        gains = (weights * (target - coeffs @ columns))[sizes_by_slot].sum(axis=0)
        if gains.max(initial=0) <= _TOLERANCE * weights[-1] * target.max():
            break
        best = gains.argmax()
        active = np.append(active, best)
        coeffs = np.append(coeffs, 0.0)
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(combinations[best], minlength=len(histogram)),
            ]
        )
        while (
            solution := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until a coefficient reaches zero, then drop that coefficient.
            steps = np.divide(
                coeffs,
                coeffs - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            keep = np.arange(len(solution)) != steps.argmin()
            active = active[keep]
            coeffs = (coeffs + steps.min() * (solution - coeffs))[keep]
            columns = columns[keep]
        coeffs = solution
    repeats = np.zeros(len(combinations))
    repeats[active] = coeffs
    return repeats


def _allocate_pattern(
    remaining: np.ndarray, size_counts: Counter[int], max_repeats: int
) -> PackingPattern:
    repeats = min(
        max_repeats,
        *(int(remaining[size]) // count for size, count in size_counts.items()),
    )
    for size, count in size_counts.items():
        remaining[size] -= count * repeats
    return PackingPattern(size_counts, repeats)
