"""Sort keys that order vectors along randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62


@dataclass(frozen=True)
class ShiftedCurves:
    """Hilbert curves, each defined by a shift and a projection of centred vectors onto a few unit-variance axes."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> ShiftedCurves:
        """Generate random curves. The sample determines only their centre and scale."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        num_axes = min(num_axes, sample.shape[1], _KEY_BITS)
        projections = np.linalg.qr(
            rng.normal(size=(num_curves, sample.shape[1], num_axes))
        ).Q
        stds = ((sample - centre) @ projections).std(axis=1, keepdims=True)
        return cls(
            centre,
            projections / np.where(stds > 0, stds, 1),
            rng.uniform(-0.5, 0.5, (num_curves, num_axes)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (vectors, curves) array of keys. The grid is finer near the centre, where vectors are dense."""
        bits = min(_KEY_BITS // self.shifts.shape[1], 31)
        centred = vectors - self.centre
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            normalised = (np.tanh(0.8 * (centred @ projection + shift)) + 1) / 2
            keys.append(
                hilbert_index(
                    np.minimum((normalised * 2**bits).astype(np.int64), 2**bits - 1),
                    bits,
                )
            )
        return np.column_stack(keys)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = -((axis >> level) & 1)
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~invert_mask
            axes[0] ^= swap_mask | (low_bits_mask & invert_mask)
            axis ^= swap_mask

    index = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index
