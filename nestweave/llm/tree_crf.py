"""A tree-structured conditional random field with binary labels and exact sum-product inference.

A node labeled true has one potential for a true parent and another for a false parent, each a
linear function of its features. A false label has no potential, so true children can support their
parent's label, while false children carry no penalty, however many there are. Trees are batched
into a single forest and processed level by level.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from nestweave.llm.fitting import FeatureMatrix, minimize, sigmoid

# The (parent label, node label) pairs that have a potential.
LABEL_PAIRS = ((False, True), (True, True))


class Forest:
    """A forest stored as parent indices. Roots have parent -1, a virtual node labeled true."""

    def __init__(self, parents: Sequence[int], depths: Sequence[int]):
        self.parents = np.array(parents, np.int64)
        depths = np.array(depths, np.int64)
        self._levels = np.split(np.argsort(depths), np.bincount(depths).cumsum()[:-1])

    def sum_product(self, potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each node's marginals for ``LABEL_PAIRS``, and the log partition function."""
        start_potentials, continue_potentials = potentials
        # Sum of child messages per node, in log odds. The last slot collects the roots' messages.
        incoming = np.zeros(len(self.parents) + 1)
        log_partition = 0.0
        for level in reversed(self._levels):
            message_if_false = np.logaddexp(
                0, start_potentials[level] + incoming[level]
            )
            message_if_true = np.logaddexp(
                0, continue_potentials[level] + incoming[level]
            )
            np.add.at(incoming, self.parents[level], message_if_true - message_if_false)
            log_partition += message_if_false.sum()

        p_given_false, p_given_true = sigmoid(potentials + incoming[:-1])
        marginals = np.ones_like(incoming)
        for level in self._levels:
            p_parent = marginals[self.parents[level]]
            marginals[level] = (1 - p_parent) * p_given_false[
                level
            ] + p_parent * p_given_true[level]
        p_parent = marginals[self.parents]
        pair_marginals = np.array(
            [(1 - p_parent) * p_given_false, p_parent * p_given_true]
        )
        return pair_marginals, log_partition + incoming[-1]


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one row of ``weights`` per label pair; ``columns`` maps features to indices."""

    columns: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: Iterable[list[str]],
        labels: np.ndarray,
        ridge: float = 1.0,
    ) -> TreeModel:
        """Maximize the conditional likelihood of the node labels."""
        matrix = FeatureMatrix(features)
        parent_labels = np.append(labels, True)[forest.parents]
        observed = np.array(
            [
                (parent_labels == parent) & (labels == child)
                for parent, child in LABEL_PAIRS
            ]
        )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            potentials = np.array(
                [matrix.scores(row) for row in np.split(params, len(LABEL_PAIRS))]
            )
            expected, log_partition = forest.sum_product(potentials)
            gradient = np.concatenate(
                [matrix.totals(row) for row in expected - observed]
            )
            return log_partition - potentials[observed].sum(), gradient

        fitted_params = minimize(
            loss, np.zeros(len(LABEL_PAIRS) * len(matrix.columns)), ridge
        )
        return cls(matrix.columns, np.array(np.split(fitted_params, len(LABEL_PAIRS))))

    def marginals(self, forest: Forest, features: Iterable[list[str]]) -> np.ndarray:
        """Return the probability that each node's label is true."""
        matrix = FeatureMatrix(features, self.columns)
        pair_marginals, _ = forest.sum_product(
            np.array([matrix.scores(row) for row in self.weights])
        )
        return pair_marginals.sum(axis=0)
