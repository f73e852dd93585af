"""Sparse feature matrix and L-BFGS optimiser for fitting small models on bounded samples."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


class FeatureMatrix:
    """A sparse binary matrix with one row per sample and one column per feature name.

    If ``columns`` is given, unknown features are ignored; otherwise every feature gets a column.
    """

    def __init__(
        self, samples: Iterable[Iterable[str]], columns: dict[str, int] | None = None
    ):
        self.columns = vocabulary = {} if columns is None else columns
        indices, indptr = [], [0]
        for feature_names in samples:
            if columns is None:
                indices += [
                    vocabulary.setdefault(name, len(vocabulary))
                    for name in feature_names
                ]
            else:
                indices += [
                    vocabulary[name] for name in feature_names if name in vocabulary
                ]
            indptr.append(len(indices))
        self.height = len(indptr) - 1
        self._rows = np.repeat(np.arange(self.height), np.diff(indptr))
        self._entries = np.array(indices, np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each sample (``X @ weights``)."""
        return np.bincount(self._rows, weights[self._entries], self.height).astype(
            float
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the samples that have each feature (``X.T @ values``)."""
        return np.bincount(self._entries, values[self._rows], len(self.columns)).astype(
            float
        )

    def occurrences(self, column_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the nonzero entries selected by ``column_mask``."""
        entry_mask = column_mask[self._entries]
        return self._rows[entry_mask], self._entries[entry_mask]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    ridge: float,
    max_steps: int = 200,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a convex ``loss``, which returns its value and gradient, using L-BFGS.

    ``ridge`` is the strength of an L2 penalty on the squared distance from ``x0``. Optimisation
    stops when the relative improvement in the objective is at most ``tolerance``.
    """

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(x)
        return value + ridge / 2 * np.sum((x - x0) ** 2), gradient + ridge * (x - x0)

    x, history = x0, deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x
        x = x + step_size * direction
        if value - new_value <= tolerance * abs(value):
            break
        history.append((step_size * direction, new_gradient - gradient))
        value, gradient = new_value, new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the stored steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
