"""Hilbert orderings of randomly projected and shifted vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Extra grid width, as a fraction of the data range, to allow for each curve's random shift.
_SHIFT_MARGIN = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert indices of grid cells, given one array of coordinates per axis.

    Uses the transform of Skilling (2004). The number of axes times ``bits`` must be less than 64.
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            should_reflect = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(should_reflect, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros_like(axes[0]), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with a standardised low-dimensional projection and per-axis shifts."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> HilbertCurves:
        """Generate random orthogonal projections. The sample is used only for centring and scaling."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        num_axes = min(num_axes, sample.shape[1])
        directions = np.linalg.qr(
            rng.standard_normal((num_curves, sample.shape[1], num_axes))
        ).Q
        std = ((sample - centre) @ directions).std(axis=1, keepdims=True)
        return cls(
            centre,
            directions / np.where(std > 0, std, 1),
            rng.uniform(0, _SHIFT_MARGIN, (num_curves, 1, num_axes)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of ``vectors``, with one row per curve."""
        bits = min(20, 63 // self.shifts.shape[2])
        # Approximate the normal CDF so that cells fill evenly and outliers stay within the grid.
        quantiles = (
            1
            + np.tanh(0.85 * np.nan_to_num((vectors - self.centre) @ self.projections))
        ) / 2
        return hilbert_keys(
            np.moveaxis(
                (quantiles + self.shifts) / (1 + _SHIFT_MARGIN) * 2**bits, 2, 0
            ),
            bits,
        )
