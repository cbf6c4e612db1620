"""Plan sequence packing using only the histogram of piece lengths.

Follows Krell, Kosec, Perez and Fitzgibbon (2021): enumerate short patterns of lengths that fill a
sequence exactly, fit their repeat counts by non-negative least squares, round, and pack the
remainder by best fit. Runtime and plan size are bounded by sequence length, not corpus size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]
"""The lengths of the pieces in one sequence, longest first."""

_GOLDEN_RATIO = (5**0.5 - 1) / 2


def enumerate_patterns(
    histogram: np.ndarray, max_pieces: int, branching: int = 2
) -> np.ndarray:
    """Return patterns of observed lengths that fill a sequence exactly, as zero-padded rows.

    Exhaustive enumeration is infeasible. Instead, each length starts a partial pattern, which is
    either completed with the missing length or extended in ``branching`` ways, using evenly spaced
    quantiles of the lengths that still fit. Common lengths therefore appear in many patterns.
    """
    capacity = len(histogram) - 1
    cumulative = np.cumsum(histogram)
    partial = np.flatnonzero(histogram)[:, None]
    patterns = []
    for size in range(2, max_pieces + 1):
        gaps = capacity - partial.sum(axis=1)
        complete = np.column_stack([partial, gaps])[(histogram[gaps] > 0) | (gaps == 0)]
        patterns.append(np.pad(complete, ((0, 0), (0, max_pieces - size))))

        n_candidates = cumulative[np.maximum(gaps - 1, 0)]
        partial = partial[n_candidates > 0]
        n_candidates = n_candidates[n_candidates > 0]
        phase = (np.arange(1, len(partial) + 1) * _GOLDEN_RATIO % 1)[:, None]
        quantiles = (np.arange(branching) + phase) / branching
        next_lengths = cumulative.searchsorted(
            quantiles * n_candidates[:, None], "right"
        )
        partial = np.column_stack(
            [np.repeat(partial, branching, axis=0), next_lengths.ravel()]
        )
    return np.unique(-np.sort(-np.concatenate(patterns), axis=1), axis=0)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Residuals are weighted by length because a long leftover piece is harder to place than a short
    one. The solver uses accelerated projected gradient descent on the sparse system.
    """
    columns = np.ascontiguousarray(patterns.T)
    weights = np.arange(len(histogram)) / len(histogram)

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        used = sum(np.bincount(lengths, repeats, len(histogram)) for lengths in columns)
        return ((used - target) * weights)[columns].sum(axis=0)

    # The row sums of a non-negative Hessian dominate it, which makes these step sizes safe.
    step_sizes = 1 / gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(steps):
        prev, repeats = repeats, np.maximum(
            lookahead - step_sizes * gradient(lookahead, histogram), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - prev)
    return repeats


def _fill_sequences(remaining: np.ndarray, pattern: Pattern, limit: float) -> int:
    """Fill up to ``limit`` sequences, decrementing ``remaining`` in place, and return the count."""
    required = Counter(pattern)
    repeats = int(
        min(limit, *(remaining[length] // count for length, count in required.items()))
    )
    for length, count in required.items():
        remaining[length] -= repeats * count
    return repeats


def _best_fit_pattern(remaining: np.ndarray) -> Pattern:
    """Build a pattern from the longest piece, greedily adding the best-fitting piece or pair."""
    remaining, gap, pattern = remaining.copy(), len(remaining) - 1, []
    while len(candidates := np.flatnonzero(remaining[: gap + 1])):
        length = candidates[-1]
        if pattern and length < gap:
            paired = candidates[remaining[gap - candidates] > (2 * candidates == gap)]
            length = paired[len(paired) // 2] if len(paired) else length
        pattern.append(int(length))
        remaining[length] -= 1
        gap -= length
    return tuple(sorted(pattern, reverse=True))


def plan_patterns(histogram: np.ndarray, max_pieces: int = 6) -> Counter[Pattern]:
    """Return a repeat count per pattern such that every piece is used exactly once.

    ``histogram[n]`` is the number of pieces of length n, for n from 0 to the sequence length.
    ``histogram[0]`` must be 0.
    """
    patterns = enumerate_patterns(histogram, max_pieces)
    # Round the cumulative sum so that the many small fractional counts don't all round to zero.
    rounded = np.diff(
        np.rint(np.cumsum(fit_repeat_counts(patterns, histogram))), prepend=0
    )

    plan, remaining = Counter(), histogram.copy()
    for row in np.flatnonzero(rounded)[::-1]:
        pattern = tuple(length for length in patterns[row].tolist() if length)
        plan[pattern] += _fill_sequences(remaining, pattern, rounded[row])
    while remaining.any():
        pattern = _best_fit_pattern(remaining)
        plan[pattern] += _fill_sequences(remaining, pattern, np.inf)
    return +plan
