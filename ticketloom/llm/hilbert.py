"""Randomly rotated and shifted Hilbert curves over the high-variance directions of vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = np.array(cells.T, dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1) == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(cells), dtype=np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for step in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> step
    return gray


@dataclass(frozen=True)
class HilbertCurve:
    """Maps vectors to Hilbert indices by projecting onto half of each grid axis, plus a ``shift``.

    Shifts are random, so nearby points split by a cell boundary on one curve are rarely split on
    the others.
    """

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(_KEY_BITS // len(self.shift), 20)
        projected = np.clip(
            np.nan_to_num((vectors - self.centre) @ self.projection), -1, 1
        )
        return hilbert_keys(((projected + 1) / 4 + self.shift) * (2**bits - 1), bits)


def fit_curves(
    sample: np.ndarray, n_curves: int, n_axes: int, seed: int
) -> list[HilbertCurve]:
    """Fit curves on random axes biased towards the sample's directions of highest variance."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    centred = sample - centre
    scatter, curves = centred.T @ centred, []
    for _ in range(n_curves):
        axes = np.linalg.qr(scatter @ rng.normal(size=(len(centre), n_axes))).Q
        scale = np.quantile(np.abs(centred @ axes), 0.999) or 1.0
        curves.append(
            HilbertCurve(centre, axes / scale, rng.uniform(0, 0.5, axes.shape[1]))
        )
    return curves
