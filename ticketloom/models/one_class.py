"""A one-class SVM (Schölkopf et al., 2001) that scales linearly with the row count.

The RBF kernel uses a Nystrom approximation with a fixed number of landmarks (Williams and Seeger,
2001), plus an exact diagonal, which is all that matters for isolated points. The model is then a
small vector, fitted by Newton's method. Each iteration runs one distributed sum and solves the
Newton system in the final reduce step, so executors return only model-sized vectors to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.errors import NotConvergedError
from ticketloom.functions.arrays import (
    iter_block_slices,
    stack_vectors,
    column_to_numpy,
)
from ticketloom.functions.distances import squared_distances
from ticketloom.operators.points import AggregationPass, sample_weighted, score_vectors
from ticketloom.operators.scaling import Population
from ticketloom.runtime import materialize

# Smoothing schedule: a point's weight rises from 0 to its cap over a band of scores this wide.
# Wide bands converge easily and warm-start the next solve; the last adds negligible smoothing.
_BANDS = (1.0, 0.1, 0.01, 0.002)
# Landmarks sampled per pass, and the kernel residual tolerance below which a point is skipped.
_LANDMARKS_PER_PASS, _NEGLIGIBLE = 48, 1e-6


@dataclass(frozen=True)
class OneClassSettings:
    """SVM hyperparameters. ``outlier_share`` bounds the fraction of points outside the boundary."""

    outlier_share: float = 0.05
    landmarks: int = 384
    max_steps: int = 200
    seed: int = 42


def support_values(
    population: Population, settings: OneClassSettings = OneClassSettings()
) -> DataFrame:
    """Fit the SVM and return each member's ``support_value``; lower values are more anomalous."""
    points = population.distinct
    if points.size == 0:
        return population.to_members(
            points.rows.selectExpr("id", "0D AS support_value")
        )
    # Standardized features have variance 1 or 0, so this counts the non-constant features.
    mean_squared_norm = F.expr("avg(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
    gamma = 1 / max(round(population.members.rows.agg(mean_squared_norm).first()[0]), 1)

    landmarks = points.fit(partial(_choose_landmarks, gamma=gamma, settings=settings))
    cap_per_copy = 1 / (settings.outlier_share * population.size)
    problem = _PrimalProblem(
        gamma, *_orthonormalize(landmarks, gamma), cap_per_copy, _BANDS[-1]
    )

    def solve(over_all: AggregationPass) -> np.ndarray:
        model = np.append(np.zeros(len(problem.basis)), settings.outlier_share)
        for band in _BANDS:
            loss_terms = partial(_batch_loss_terms, replace(problem, band=band))
            model = _minimize(loss_terms, model, settings.max_steps, over_all)
        return model

    model = points.fit(solve)

    def score(rows: np.ndarray) -> np.ndarray:
        return problem.support(rows[:, :-1], rows[:, -1], model)

    score_col = score_vectors(
        score, F.array_append("vector", F.col("copies").cast("double"))
    )
    scores_df = materialize(points.rows.select("id", score_col.alias("support_value")))
    return population.to_members(scores_df)


@dataclass(frozen=True)
class _PrimalProblem:
    """The primal SVM problem. A ``model`` is the hyperplane's normal followed by its offset."""

    gamma: float
    landmarks: np.ndarray
    basis: np.ndarray
    cap_per_copy: float
    band: float

    def loss_terms(
        self, vectors: np.ndarray, counts: np.ndarray, model: np.ndarray
    ) -> np.ndarray:
        """Return these points' loss, gradient and Hessian contributions as one flat array."""
        loss = 0.0
        gradient = np.zeros(len(model))
        hessian = np.zeros((len(model), len(model)))
        for block in iter_block_slices(len(vectors), 4096):
            kernel = self._kernel(vectors[block])
            is_outside = kernel @ (self.basis @ model[:-1]) < model[-1]
            features = kernel[is_outside] @ self.basis
            caps = counts[block][is_outside] * self.cap_per_copy
            violation, smoothing, weight = self._weigh(features, caps, model)
            jacobian = np.column_stack([-features, np.ones(len(features))])
            hessian_factor = jacobian[weight < caps] / np.sqrt(
                smoothing[weight < caps, None]
            )
            loss += weight @ (violation - smoothing * weight / 2)
            gradient += weight @ jacobian
            hessian += hessian_factor.T @ hessian_factor
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def support(
        self, vectors: np.ndarray, counts: np.ndarray, model: np.ndarray
    ) -> np.ndarray:
        """Return the weighted kernel sum at each point, including the point's own weight."""
        features = self._kernel(vectors) @ self.basis
        _, _, weight = self._weigh(features, counts * self.cap_per_copy, model)
        return features @ model[:-1] + _kernel_residual(features) * weight

    def _kernel(self, vectors: np.ndarray) -> np.ndarray:
        return np.exp(-self.gamma * squared_distances(vectors, self.landmarks))

    def _weigh(
        self, features: np.ndarray, caps: np.ndarray, model: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        violation = model[-1] - features @ model[:-1]
        smoothing = _kernel_residual(features) + self.band / caps
        return violation, smoothing, np.clip(violation / smoothing, 0, caps)


def _kernel_residual(features: np.ndarray) -> np.ndarray:
    """Return the error of the landmark approximation on the kernel diagonal."""
    return (1 - np.einsum("ij,ij->i", features, features)).clip(min=0)


def _batch_loss_terms(
    problem: _PrimalProblem, model: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return problem.loss_terms(
        stack_vectors(batch["vector"]), column_to_numpy(batch, "copies"), model
    )


def _choose_landmarks(
    over_all: AggregationPass, gamma: float, settings: OneClassSettings
) -> np.ndarray:
    """Select landmarks from all points by block randomly pivoted Cholesky (Chen et al., 2022)."""

    def residual_weights(
        landmark_basis: tuple | None, batch: pa.RecordBatch
    ) -> np.ndarray:
        if landmark_basis is None:
            return np.ones((1, batch.num_rows))
        kernel = np.exp(
            -gamma
            * squared_distances(stack_vectors(batch["vector"]), landmark_basis[0])
        )
        residual = _kernel_residual(kernel @ landmark_basis[1])
        return np.where(residual > 2 * _NEGLIGIBLE, residual, 0)[None]

    landmark_basis = None
    for offset in range(0, settings.landmarks, _LANDMARKS_PER_PASS):
        count = min(_LANDMARKS_PER_PASS, settings.landmarks - offset)
        (sample,) = sample_weighted(
            over_all,
            partial(residual_weights, landmark_basis),
            count,
            settings.seed + offset,
        )
        landmark_basis = _orthonormalize(
            (
                sample
                if landmark_basis is None
                else np.vstack([landmark_basis[0], sample])
            ),
            gamma,
        )
        if len(sample) < count:
            break
    return landmark_basis[0]


def _orthonormalize(
    candidates: np.ndarray, gamma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidates linearly independent in kernel space, and their orthonormal basis."""
    factor = np.zeros((len(candidates), len(candidates)))
    residual = np.ones(len(candidates))
    pivots: list[int] = []
    for pivot, candidate in enumerate(candidates):
        if residual[pivot] > _NEGLIGIBLE:
            partial_factor = factor[: len(pivots)]
            kernel_row = np.exp(-gamma * ((candidates - candidate) ** 2).sum(axis=1))
            projection = np.einsum("i,ij", partial_factor[:, pivot], partial_factor)
            factor[len(pivots)] = (kernel_row - projection) / np.sqrt(residual[pivot])
            residual -= factor[len(pivots)] ** 2
            pivots.append(pivot)
    return (
        candidates[pivots],
        _forward_substitute(factor[: len(pivots), pivots].T, np.eye(len(pivots))).T,
    )


def _solve_positive_definite(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system, given the lower triangle of its matrix.

    NumPy's ``inv`` and ``solve`` must not be used at this size: their threaded LU factorization can
    deadlock in OpenBLAS 0.3.30 once the process has forked, and starting a Spark session forks it.
    """
    lower = np.linalg.cholesky(matrix)
    return _forward_substitute(
        lower.T[::-1, ::-1], _forward_substitute(lower, rhs)[::-1]
    )[::-1]


def _forward_substitute(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a lower triangular system by forward substitution."""
    solution = np.zeros(rhs.shape)
    for row, coefficients in enumerate(lower):
        partial_sum = np.einsum("i,i...", coefficients[:row], solution[:row])
        solution[row] = (rhs[row] - partial_sum) / coefficients[row]
    return solution


def _evaluate_objective(
    loss_terms: Callable[..., np.ndarray],
    model: np.ndarray,
    over_all: AggregationPass | None,
) -> np.ndarray:
    """Return the objective, gradient and Newton step at ``model`` as one flat array."""
    n_params, normal = len(model), model[:-1]

    def pack_terms(*batch: pa.RecordBatch) -> np.ndarray:
        loss_and_gradient, hessian = np.split(loss_terms(model, *batch), [n_params + 1])
        return np.append(
            loss_and_gradient, hessian[np.tri(n_params, dtype=bool).ravel()]
        )

    def newton_step(terms: np.ndarray) -> np.ndarray:
        objective = normal @ normal / 2 - model[-1] + terms[0]
        gradient = np.append(normal, -1) + terms[1 : n_params + 1]
        hessian = np.diag(np.append(np.ones(n_params - 1), 1e-2))
        hessian[np.tri(n_params, dtype=bool)] += terms[n_params + 1 :]
        return np.concatenate(
            [[objective], gradient, _solve_positive_definite(hessian, gradient)]
        )

    return (
        newton_step(pack_terms())
        if over_all is None
        else over_all(pack_terms, finish=newton_step)
    )


def _minimize(
    loss_terms: Callable[..., np.ndarray],
    model: np.ndarray,
    max_steps: int,
    over_all: AggregationPass | None = None,
) -> np.ndarray:
    """Minimize ``|normal|^2 / 2 - offset + loss`` by Newton's method with backtracking line search.

    With ``over_all``, ``loss_terms`` takes a batch after the model and is summed over all batches.
    """
    n_params = len(model)
    best_objective = np.inf
    step = np.zeros(n_params)
    expected_decrease = 0.0
    step_size = 1.0
    for _ in range(max_steps):
        candidate = model - step_size * step
        evaluation = _evaluate_objective(loss_terms, candidate, over_all)
        (objective,), gradient, next_step = np.split(evaluation, [1, n_params + 1])
        if objective > best_objective - 1e-4 * step_size * expected_decrease:
            step_size /= 4
            continue
        model = candidate
        best_objective = objective
        step_size = 1.0
        step = next_step
        expected_decrease = gradient @ step
        if expected_decrease < 1e-7:
            return model
    raise NotConvergedError(
        f"the one-class model is still moving after {max_steps} steps"
    )
