"""Sequence distance measures, vectorised over the pairs compared within a task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Process pairs in batches of about this many points to keep intermediate arrays in the CPU cache.
_MAX_BATCH_POINTS = 120_000


def batch_slices(num_items: int, points_per_item: int) -> list[slice]:
    """Return slices that split ``num_items`` items into batches with a bounded number of points."""
    batch_size = max(1, _MAX_BATCH_POINTS // points_per_item)
    return [
        slice(start, start + batch_size) for start in range(0, num_items, batch_size)
    ]


@dataclass(frozen=True)
class Euclidean:
    """Euclidean (L2) distance, defined as infinite for sequences of different lengths."""

    def comparable(self, n: int, m: int) -> bool:
        """Check whether sequences of lengths ``n`` and ``m`` have a finite distance."""
        return n == m

    def lower_bounds(
        self, paths: np.ndarray, shapes: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return zeros, since no useful lower bound is cheaper to compute than the distance itself."""
        return np.zeros((len(paths), sum(map(len, shapes))))

    def distances(
        self, paths: np.ndarray, shapes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute row-wise distances between ``paths`` and ``shapes``, summing sequentially in point order."""
        return np.sqrt(np.square(paths - shapes).cumsum(axis=1)[:, -1])


@dataclass(frozen=True)
class DynamicTimeWarping:
    """Band-constrained dynamic time warping (Sakoe and Chiba, 1978) with a time offset penalty.

    Matching point ``i`` of ``n`` with point ``j`` of ``m`` costs their absolute difference times
    ``1 + |i/n - j/m|``. The band radius ``r`` is ``percent`` percent of the shorter length, rounded down. ``j`` may be
    up to ``r`` steps behind ``i`` and ``r - 1`` steps ahead, so the distance is asymmetric unless ``symmetric`` is set.
    """

    percent: float = 10
    symmetric: bool = False

    @property
    def billionths(self) -> int:
        """The band fraction in integer parts per billion, to avoid floating-point error when rounding down."""
        return round(self.percent * 10**7)

    def band(self, n, m):
        """Return the maximum number of steps that ``j`` may be behind and ahead of ``i``."""
        radius = np.minimum(n, m, dtype=np.int64) * self.billionths // 10**9
        return radius, radius if self.symmetric else radius - 1

    def comparable(self, n: int, m: int) -> bool:
        """Check whether both endpoints of sequences of lengths ``n`` and ``m`` can be aligned within the band."""
        behind, ahead = self.band(n, m)
        return ahead >= 0 and -behind <= m - n <= ahead

    def lower_bounds(
        self, paths: np.ndarray, shapes: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute LB_Keogh, the path's total distance from the shape's envelope, for every path and shape.

        This is a lower bound because each point is matched at least once with a weight of at least 1 (Keogh and
        Ratanamahatana, 2005). ``shapes`` contains one matrix per length.
        """
        n = paths.shape[1]
        windows = []
        for matrix in shapes:
            behind, ahead = self.band(n, matrix.shape[1])
            padded = matrix[
                :, np.arange(-behind, n + ahead).clip(0, matrix.shape[1] - 1)
            ]
            windows.append(sliding_window_view(padded, n, axis=1))
        lower = np.concatenate([window.min(axis=1) for window in windows])
        upper = np.concatenate([window.max(axis=1) for window in windows])
        batches = (
            paths[batch_slice, None]
            for batch_slice in batch_slices(len(paths), lower.size)
        )
        return np.concatenate(
            [
                np.abs(batch - np.minimum(np.maximum(batch, lower), upper)).sum(axis=2)
                for batch in batches
            ]
        )

    def distances(
        self, paths: np.ndarray, shapes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute row-wise distances between ``paths`` and the first ``lengths`` points of each row of ``shapes``.

        Cost matrix cells with the same ``i + j`` are independent, so each anti-diagonal is vectorised over all
        pairs, and only three anti-diagonals are kept in memory.
        """
        (num_pairs, n), max_len = paths.shape, int(lengths.max())
        behind, ahead = self.band(n, lengths)
        max_behind = int(behind.max())
        max_ahead = int(ahead.max())
        offsets = np.arange(max_ahead, -max_behind - 1, -1)[:, None]
        band_penalty = np.where((offsets < -behind) | (offsets > ahead), np.inf, 0.0)
        a = np.ascontiguousarray(paths.T)
        a_time = np.arange(1, n + 1)[:, None] / n
        b = np.ascontiguousarray(shapes.T[max_len - 1 :: -1])
        b_time = np.arange(max_len, 0, -1)[:, None] / lengths

        prev2, prev, current = np.full((3, n + 2, num_pairs), np.inf)
        prev2[0] = 0
        result = np.full(num_pairs, np.inf)
        for diagonal in range(2, n + max_len + 1):
            low = max(1, diagonal - max_len, (diagonal - max_ahead + 1) // 2)
            high = min(n, diagonal - 1, (diagonal + max_behind) // 2)
            i = slice(low - 1, high)
            j = slice(max_len - diagonal + low, max_len - diagonal + high + 1)
            cost = np.abs(a[i] - b[j]) * (1 + np.abs(a_time[i] - b_time[j]))
            cost += band_penalty[max_ahead - diagonal + 2 * low :: 2][: len(cost)]
            current[low : high + 1] = cost + np.minimum(
                np.minimum(prev[i], prev[low : high + 1]), prev2[i]
            )
            current[low - 1] = current[high + 1] = np.inf
            if high == n:
                np.copyto(result, current[n], where=lengths == diagonal - n)
            prev2, prev, current = prev, current, prev2
        return result


DistanceMeasure = Euclidean | DynamicTimeWarping
