"""Linear model with one random effect per group, fitted by maximum likelihood from sums per group.

With the ratio of the two variances given, the best coefficients and the likelihood follow from every group's number of
rows and sums of terms, so the rows are read once and the search over the ratio works on sums alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class GroupSums:
    """Sums over training rows: products of terms over all rows, and rows, terms and targets per group."""

    terms: np.ndarray
    targets: np.ndarray
    squares: float
    rows: np.ndarray
    group_terms: np.ndarray
    group_targets: np.ndarray


@dataclass(frozen=True)
class MixedFit:
    coefficients: np.ndarray
    group_variance: float
    row_variance: float
    mean_residuals: np.ndarray
    effects: np.ndarray


def _solve(sums: GroupSums, ratio: float) -> tuple[float, np.ndarray, float]:
    """Log-likelihood, coefficients and row variance for a given ratio of group to row variance."""
    weights = ratio / (1 + sums.rows * ratio)
    left = sums.terms - (sums.group_terms.T * weights) @ sums.group_terms
    right = sums.targets - sums.group_terms.T @ (weights * sums.group_targets)
    coefficients = np.linalg.lstsq(left, right, rcond=1e-12)[0]
    total = sums.rows.sum()
    rest = sums.squares - weights @ sums.group_targets**2 - coefficients @ right
    variance = max(float(rest) / total, 1e-300)
    return -0.5 * (total * np.log(variance) + np.log1p(sums.rows * ratio).sum()), coefficients, variance


def fit_group_effects(sums: GroupSums) -> MixedFit:
    """Fit coefficients, both variances and each group's expected effect, which is pulled to 0 the fewer rows it has."""
    grid = np.linspace(-18, 14, 129)
    heights = [_solve(sums, np.exp(x))[0] for x in grid]
    top = int(np.argmax(heights))
    low, high = grid[max(top - 1, 0)], grid[min(top + 1, len(grid) - 1)]
    golden = (np.sqrt(5) - 1) / 2
    while high - low > 1e-9:
        left, right = high - golden * (high - low), low + golden * (high - low)
        if _solve(sums, np.exp(left))[0] >= _solve(sums, np.exp(right))[0]:
            high = right
        else:
            low = left
    ratio = float(np.exp((low + high) / 2))
    if _solve(sums, 0.0)[0] >= _solve(sums, ratio)[0]:
        ratio = 0.0
    _, coefficients, variance = _solve(sums, ratio)
    means = (sums.group_targets - sums.group_terms @ coefficients) / sums.rows
    return MixedFit(coefficients, ratio * variance, variance, means, means * sums.rows * ratio / (1 + sums.rows * ratio))
