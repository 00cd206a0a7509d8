"""Isotonic calibration: a monotonic mapping from raw scores to probabilities."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing curve through the points ``(scores[i], probabilities[i])``."""

    scores: tuple[float, ...]
    probabilities: tuple[float, ...]

    @classmethod
    def constant(cls, probability: float) -> Self:
        """Create a calibration that returns the same probability for every score."""
        return cls((0.0,), (probability,))

    @classmethod
    def fit(cls, scores: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> Self:
        """Fit ``targets`` in [0, 1] by weighted least squares, using pool adjacent violators."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        positives = np.bincount(inverse, weights * targets)
        totals = np.bincount(inverse, weights)
        pools = []
        for high, positive, total in zip(
            unique_scores.tolist(), positives.tolist(), totals.tolist()
        ):
            low = high
            while pools and pools[-1][2] * total >= positive * pools[-1][3]:
                low, _, prev_positive, prev_total = pools.pop()
                positive, total = positive + prev_positive, total + prev_total
            pools.append((low, high, positive, total))
        points = {
            bound: min(pos_weight / total, 1.0)
            for *bounds, pos_weight, total in pools
            for bound in bounds
        }
        return cls(tuple(points), tuple(points.values()))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        """Interpolate probabilities for ``scores``, clipping scores to the fitted range."""
        return np.interp(scores, self.scores, self.probabilities)
