"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, ``A - shift * I = L D L^T`` has as many positive pivots as ``A`` has
eigenvalues above the shift. Bisecting on that count isolates one eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify its index.
"""

from typing import NamedTuple

import numpy as np

from ticketloom.errors import NotConvergedError

_EPSILON = np.finfo(float).eps
# Every step bisects or converges, so this limit is reached only on numerical breakdown.
_MAX_STEPS = 200


class Eigenpair(NamedTuple):
    """An eigenvalue, its unit eigenvector, and the number of Rayleigh quotient ``steps`` taken."""

    value: float
    vector: np.ndarray
    steps: int


class Spectrum:
    """The eigenvalues of a symmetric matrix, indexed from 1 in descending order."""

    def __init__(self, matrix: np.ndarray) -> None:
        # Scale the eigenvalues into [-1, 1] so that tolerances can be absolute.
        self._scale = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
        self._matrix = matrix / self._scale
        self._diagonal, self._beside = _tridiagonal_form(self._matrix)
        self._noise = 8 * max(len(matrix), 4) * _EPSILON

    @property
    def rank(self) -> int:
        """The number of eigenvalues that are positive beyond rounding error."""
        return self._above(16 * self._noise)

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues greater than ``shift``."""
        return self._above(shift / self._scale)

    def leading(self, count: int) -> list[Eigenpair]:
        """Return the ``count`` largest eigenpairs.

        Repeated eigenvalues get orthogonal eigenvectors. The largest-magnitude entry of each
        eigenvector is positive.
        """
        pairs = []
        basis = np.empty((0, len(self._matrix)))
        for index in range(1, count + 1):
            value, vector, steps = self._converge(index, *self._isolate(index), basis)
            vector = vector * np.sign(vector[np.abs(vector).argmax()])
            basis = np.vstack([basis, vector])
            pairs.append(Eigenpair(value * self._scale, vector, steps))
        return pairs

    def _above(self, shift: float) -> int:
        """Count the shifted matrix's positive pivots. Tridiagonal form needs no row exchanges."""
        n_positive, pivot = 0, 1.0
        for diagonal, subdiagonal in zip(self._diagonal, self._beside):
            pivot = diagonal - shift - subdiagonal * subdiagonal / pivot
            if abs(pivot) < _EPSILON**2:
                pivot = -(_EPSILON**2)
            n_positive += pivot > 0
        return int(n_positive)

    def _isolate(self, index: int) -> tuple[float, float]:
        """Bisect to an interval containing only this eigenvalue and any numerically equal ones."""
        low = -2.0
        high = 2.0
        n_above_low = len(self._matrix)
        n_above_high = 0
        while n_above_low - n_above_high > 1 and high - low > self._noise:
            middle = (low + high) / 2
            n_above = self._above(middle)
            if n_above >= index:
                low, n_above_low = middle, n_above
            else:
                high, n_above_high = middle, n_above
        return low, high

    def _converge(
        self, index: int, low: float, high: float, basis: np.ndarray
    ) -> Eigenpair:
        """Run Rayleigh quotient iteration, bisecting whenever the quotient leaves the interval."""
        vector = np.random.default_rng(index).normal(size=len(self._matrix))
        shift, residual_norm = (low + high) / 2, np.inf
        for step in range(1, _MAX_STEPS + 1):
            # A shift exactly on a repeated eigenvalue would arbitrarily favour one eigenvector.
            vector = self._solve_shifted(shift + self._noise / 4, vector)
            for _ in range(2):
                vector = vector - basis.T @ (basis @ vector)
                vector /= np.linalg.norm(vector)
            matvec = self._matrix @ vector
            quotient = float(vector @ matvec)
            # Project out earlier eigenvectors, since iterating cannot remove their rounding error.
            residual = matvec - quotient * vector - basis.T @ (basis @ matvec)
            prev_norm = residual_norm
            residual_norm = np.linalg.norm(residual)
            if max(prev_norm, residual_norm) <= 2 * self._noise and self._has_number(
                quotient, index
            ):
                return Eigenpair(quotient, vector, step)
            low, high = (shift, high) if self._above(shift) >= index else (low, shift)
            shift = quotient if low < quotient < high else (low + high) / 2
        raise NotConvergedError(f"eigenvalue {index} could not be certified")

    def _has_number(self, value: float, index: int) -> bool:
        tolerance = 8 * self._noise
        return self._above(value + tolerance) < index <= self._above(value - tolerance)

    def _solve_shifted(self, shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            return np.linalg.solve(self._matrix - shift * np.eye(len(vector)), vector)
        except np.linalg.LinAlgError:
            # The shift is an eigenvalue to machine precision; a perturbed shift works just as well.
            return self._solve_shifted(shift + 2 * _EPSILON, vector)


def _tridiagonal_form(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Return the diagonal and subdiagonal (with a leading 0) after Householder tridiagonalisation.

    The reflections preserve the inertia at every shift and make each factorisation linear-time.
    """
    diagonal = []
    subdiagonal = [0.0]
    submatrix = matrix.copy()
    while len(submatrix):
        column = submatrix[1:, 0].copy()
        diagonal.append(float(submatrix[0, 0]))
        subdiagonal.append(float(np.linalg.norm(column)))
        submatrix = submatrix[1:, 1:]
        if subdiagonal[-1] > _EPSILON**2:
            column[0] += np.copysign(subdiagonal[-1], column[0])
            normal = column / np.linalg.norm(column)
            matvec = submatrix @ normal
            update = np.outer(normal, 2 * (matvec - (normal @ matvec) * normal))
            submatrix -= update + update.T
    return diagonal, subdiagonal[:-1]
