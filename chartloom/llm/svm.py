"""One-versus-one linear support vector machines on sparse vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The unique indices of a vector's non-zero entries, and their values.
SparseExample = tuple[np.ndarray, np.ndarray]

_MAX_PASSES = 40
_TOLERANCE = 0.02


def fit_svm(
    examples: Sequence[SparseExample],
    labels: Sequence[int],
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Fit weights that minimise half their squared L2 norm plus `cost` times the hinge loss. Labels are +1 or -1.

    Uses dual coordinate descent (Hsieh et al., 2008). To fit an intercept, include a constant feature.
    """
    weights = np.zeros(num_features, np.float32)
    alphas = [0.0] * len(examples)
    squared_norms = [float(values @ values) for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_change = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            margin_violation = 1.0 - labels[i] * float(weights[indices] @ values)
            step = min(
                max(margin_violation / squared_norms[i], -alphas[i]), cost - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[indices] += step * labels[i] * values
                max_change = max(max_change, abs(step) * squared_norms[i])
        if max_change < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier with one binary SVM per class pair, stored as `weights` columns in `itertools.combinations` order."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.classes), 1)

    def decide(self, vector: SparseExample) -> tuple[str, float]:
        """Return the class with the most votes and its minimum pairwise margin (infinite if it is the only class).

        Ties are broken by the larger minimum margin, then by class order.
        """
        indices, values = vector
        rows, cols = self._pairs
        margins = np.full((len(self.classes), len(self.classes)), np.inf)
        margins[rows, cols] = values @ self.weights.take(indices, axis=0)
        margins[cols, rows] = -margins[rows, cols]
        scores = list(
            zip(
                (margins > 0).sum(axis=1).tolist(),
                margins.min(axis=1).tolist(),
                strict=True,
            )
        )
        best_score = max(scores)
        return self.classes[scores.index(best_score)], best_score[1]
