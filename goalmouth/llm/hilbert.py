"""Hilbert curve sort keys for randomly projected vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Width of each curve's grid in standard deviations. The grid has 256 cells per axis.
_GRID_WIDTH = 8.0


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of 8-bit grid coordinates as big-endian bytes.

    Uses the transform of Skilling (2004): undo the rotations at each level, then Gray-encode.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    bit_masks = [np.uint8(1 << bit) for bit in range(7, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = axis & mask != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    axes ^= np.bitwise_xor.reduce(
        [np.where(axes[-1] & mask, mask - 1, 0) for mask in bit_masks]
    )
    bits = np.unpackbits(axes.T[:, np.newaxis, :], axis=1)
    return np.packbits(bits.reshape(len(cells), 8 * len(axes)), axis=1)


@dataclass(frozen=True)
class ShiftedCurves:
    """A set of Hilbert curves, each with its own random projection and grid shift.

    Nearby vectors split by a cell boundary on one curve are likely to stay close on another.
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @staticmethod
    def fit(
        sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> ShiftedCurves:
        """Generate random projections and shifts, and scale the grids to the sample vectors."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        shape = (num_curves, dimensions, min(num_axes, dimensions))
        bases = np.linalg.qr(rng.standard_normal(shape)).Q
        max_std = (sample @ bases).std(axis=1).max(axis=1)
        scale = 1 / (_GRID_WIDTH * np.where(max_std > 0, max_std, 1))
        shifts = 0.5 + rng.uniform(-0.5, 0.5, (num_curves, shape[2])) / _GRID_WIDTH
        return ShiftedCurves(sample.mean(axis=0), bases * scale[:, None, None], shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return key bytes indexed by vector and curve. Outliers are clipped to the grid's edge."""
        coords = (vectors - self.centre) @ self.projections + self.shifts[:, None, :]
        cells = np.clip(256 * coords, 0, 255).astype(np.uint8)
        return np.stack([hilbert_keys(curve_cells) for curve_cells in cells], axis=1)
