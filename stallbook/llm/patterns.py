"""Plan sequence packing from a length histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021).

A pattern is a combination of up to three piece lengths that fills a sequence exactly. Non-negative least squares finds
the pattern counts that best reproduce the histogram. The counts are rounded down and capped by the available pieces,
and the remaining pieces are packed with best-fit decreasing. The cost depends on the sequence length, not on the
number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The pieces of one sequence as (length, count) pairs, longest first.
Layout = tuple[tuple[int, int], ...]

# Many sets of pattern counts fit equally well. A small L2 penalty makes the solution unique.
_RIDGE = 1e-3
_MAX_NEWTON_STEPS = 50


def plan_sequences(histogram: np.ndarray) -> Counter[Layout]:
    """Return the number of sequences per layout. `histogram[n]` counts pieces of length n, up to the maximum length."""
    remaining, plan = histogram.tolist(), Counter()
    patterns = find_exact_patterns(histogram)
    pattern_counts = (
        fit_pattern_counts(patterns, histogram) * (1 + _RIDGE) + _RIDGE
    ).astype(np.int64)
    order = np.argsort(-pattern_counts, kind="stable")[
        : np.count_nonzero(pattern_counts)
    ]
    for pattern, fitted_count in zip(
        patterns[order].tolist(), pattern_counts[order].tolist()
    ):
        layout = tuple(Counter(length for length in pattern if length).items())
        plan[layout] = count = min(
            fitted_count,
            *(remaining[length] // num_pieces for length, num_pieces in layout),
        )
        for length, num_pieces in layout:
            remaining[length] -= count * num_pieces
    return plan + pack_best_fit_decreasing(remaining)


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all non-increasing triples of observed lengths that fill a sequence exactly. Zero marks an unused slot."""
    capacity = len(histogram) - 1
    present = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(present):
        remaining = capacity - first
        second = np.arange((remaining + 1) // 2, min(first, remaining) + 1)
        second = second[present[second] & present[remaining - second]]
        patterns.append(
            np.column_stack([np.full(len(second), first), second, remaining - second])
        )
    return np.vstack(patterns)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram using non-negative least squares.

    Solves the dual problem, which has only one variable per length: a pattern's count is the sum of its lengths' dual
    variables, clipped at zero. Newton's method on the dual variables stops when the active set (the patterns with a
    positive count) no longer changes.
    """
    size, columns = len(histogram), patterns.T.copy()

    def compute_counts(duals: np.ndarray) -> np.ndarray:
        return np.maximum(sum(duals.take(column) for column in columns), 0)

    def compute_loss(duals: np.ndarray) -> float:
        return (
            np.square(compute_counts(duals)).sum() + _RIDGE * duals @ duals
        ) / 2 - histogram @ duals

    duals = np.zeros(size)
    for _ in range(_MAX_NEWTON_STEPS):
        is_active = compute_counts(duals) > 0
        active = columns[:, is_active]
        gram_matrix = np.bincount(
            (active[:, None] * size + active).ravel(), minlength=size * size
        ).reshape(size, size)
        candidate = np.append(
            0,
            np.linalg.solve(
                gram_matrix[1:, 1:] + _RIDGE * np.eye(size - 1), histogram[1:]
            ),
        )
        if np.array_equal(compute_counts(candidate) > 0, is_active):
            return compute_counts(candidate)
        step, best_loss = 1.0, compute_loss(candidate)
        while (
            half_step_loss := compute_loss(duals + step / 2 * (candidate - duals))
        ) < best_loss:
            step, best_loss = step / 2, half_step_loss
        duals = duals + step * (candidate - duals)
    return compute_counts(duals)


def pack_best_fit_decreasing(histogram: list[int]) -> Counter[Layout]:
    """Run best-fit decreasing bin packing, processing sequences with identical layouts as a group."""
    capacity = len(histogram) - 1
    bins_by_space, free_spaces = defaultdict(list), []

    def add_bins(layout: Layout, count: int, free_space: int) -> None:
        if count:
            bins_by_space[free_space].append((layout, count))
            insort(free_spaces, free_space)

    add_bins((), sum(histogram), capacity)
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            layout, count = bins_by_space[free_space].pop()
            pieces_per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // pieces_per_bin)
            add_bins(layout, count - bins_used, free_space)
            add_bins(
                (*layout, (length, pieces_per_bin)),
                bins_used,
                free_space - length * pieces_per_bin,
            )
            remaining -= bins_used * pieces_per_bin
    plan = Counter()
    for layout, count in (
        group for groups in bins_by_space.values() for group in groups if group[0]
    ):
        plan[layout] += count
    return plan
