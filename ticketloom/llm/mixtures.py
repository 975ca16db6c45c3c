"""Fit mixtures by expectation-maximisation (EM) and select components by penalised likelihood.

Fitting is vectorised across documents. Arrays have one row per component and one column per span
or per document.
"""

import numpy as np

from ticketloom.llm.texts import lengths_to_offsets, concat_ranges

# Cap a span's likelihood ratio between any two components at e**30.
_MAX_LOG_RATIO = 30
_STEPS_PER_CHECK = 4
# A component whose expected span count is below this is treated as converging to 0.
_NEGLIGIBLE_SPANS = 0.02


class Mixtures:
    """Mixture models for documents of ``counts`` spans each, given per-span log-likelihoods."""

    def __init__(self, log_likelihoods: np.ndarray, counts: np.ndarray) -> None:
        log_ratios = log_likelihoods - log_likelihoods.max(axis=0)
        self.log_likelihoods = np.maximum(log_ratios, -_MAX_LOG_RATIO).astype(float)
        self.counts = counts
        self.starts = lengths_to_offsets(counts)[:-1]
        self._likelihoods = np.exp(self.log_likelihoods)

    def best(self, penalty: float, tolerance: float) -> np.ndarray:
        """Return the mixture proportions of each document's best set of components.

        Each component is penalised by ``penalty * log(1 + spans)``. Backward elimination drops the
        component with the smallest log-likelihood loss and refits, until no smaller set can score
        higher. Most documents skip this search, because even using the best component for every
        span would not offset the penalty for a second component.
        """
        costs = penalty * np.log1p(self.counts)
        single_ll = self.per_document(self.log_likelihoods)
        selected = np.eye(len(single_ll))[:, single_ll.argmax(axis=0)]
        best_scores = single_ll.max(axis=0) - costs
        doc_indices = np.flatnonzero(best_scores < -2 * costs)
        proportions = np.ones((len(single_ll), len(doc_indices)))
        while len(doc_indices):
            proportions, mixture_ll, losses = self._maximise(
                doc_indices, proportions, tolerance
            )
            n_components = np.count_nonzero(proportions, axis=0)
            scores = mixture_ll - n_components * costs[doc_indices]
            is_better = scores > best_scores[doc_indices]
            selected[:, doc_indices[is_better]] = proportions[:, is_better]
            best_scores[doc_indices[is_better]] = scores[is_better]

            expected_spans = proportions * self.counts[doc_indices]
            is_negligible = (expected_spans > 0) & (expected_spans < _NEGLIGIBLE_SPANS)
            weakest_component = np.where(proportions > 0, losses, np.inf).argmin(axis=0)
            proportions[is_negligible] = 0
            proportions[
                weakest_component, np.arange(len(doc_indices))
            ] *= is_negligible.any(axis=0)
            is_active = np.count_nonzero(proportions, axis=0) > 1
            is_active &= (
                mixture_ll + tolerance - 2 * costs[doc_indices]
                > best_scores[doc_indices]
            )
            doc_indices = doc_indices[is_active]
            proportions = proportions[:, is_active]
        return selected

    def responsibilities(
        self, proportions: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        """Return each span's posterior probability of the component given for its document."""
        weighted = self._likelihoods * proportions.repeat(self.counts, axis=1)
        selected = np.take_along_axis(
            weighted, components.repeat(self.counts)[None], axis=0
        )
        return selected[0] / weighted.sum(axis=0)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each document's spans."""
        return np.add.reduceat(values, self.starts, axis=-1)

    def _maximise(
        self, doc_indices: np.ndarray, proportions: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run EM and return proportions, log-likelihoods and the loss from dropping each component.

        An EM step multiplies each proportion by a factor. The log-likelihood is concave, so the
        largest factor bounds the remaining gain. A document has converged once that bound is within
        ``tolerance``.
        """
        proportions = proportions / proportions.sum(axis=0)
        active = np.arange(len(doc_indices))
        while len(active):
            likelihoods, counts, starts = self._spans_of(doc_indices[active])
            weights = proportions[:, active]
            for _ in range(_STEPS_PER_CHECK):
                marginal = (likelihoods * weights.repeat(counts, axis=1)).sum(axis=0)
                factors = (
                    np.add.reduceat(likelihoods / marginal, starts, axis=1) / counts
                )
                weights = weights * factors
            proportions[:, active] = weights
            active = active[
                counts * np.log((factors * (weights > 0)).max(axis=0)) > tolerance
            ]

        likelihoods, counts, starts = self._spans_of(doc_indices)
        weighted = likelihoods * proportions.repeat(counts, axis=1)
        marginal = weighted.sum(axis=0)
        log_remaining = np.add.reduceat(
            np.log(np.maximum(1 - weighted / marginal, 1e-15)), starts, axis=1
        )
        losses = counts * np.log(np.maximum(1 - proportions, 1e-15)) - log_remaining
        return proportions, np.add.reduceat(np.log(marginal), starts), losses

    def _spans_of(
        self, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = self.counts[doc_indices]
        span_indices = concat_ranges(self.starts[doc_indices], counts)
        return (
            self._likelihoods.take(span_indices, axis=1),
            counts,
            lengths_to_offsets(counts)[:-1],
        )
