"""Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004) for unit vectors.

On the unit sphere, a cosine similarity threshold is equivalent to a Euclidean distance. Each hash
table projects the vectors onto random Gaussian directions and quantises the results, so that
similar vectors tend to share a bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

# The width of a quantisation step, as a multiple of the maximum distance between matching vectors.
_BUCKET_WIDTH_IN_RADII = 4.0
# Target for the expected number of unrelated vectors in a vector's bucket. Larger buckets would
# need fewer tables, but increase task skew.
_TARGET_FALSE_COLLISIONS = 256


@dataclass(frozen=True)
class StableHashTables:
    """A set of ``tables`` hash functions, each quantising ``projections`` values by ``step``."""

    tables: int
    projections: int
    step: float
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> StableHashTables:
        """Choose enough projections to keep buckets small, then enough tables for ``recall``."""
        radius = math.sqrt(2 - 2 * threshold)
        step = _BUCKET_WIDTH_IN_RADII * radius
        p_near = collision_probability(radius, step)
        p_unrelated = collision_probability(math.sqrt(2), step)
        n_projections = max(
            math.ceil(
                math.log(_TARGET_FALSE_COLLISIONS / max(n_vectors, 1), p_unrelated)
            ),
            1,
        )
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**n_projections)))
        return cls(n_tables, n_projections, step, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors of the same dimension to one 64-bit bucket id per table."""
        directions, offsets, multipliers = self._draw(unit_vectors.shape[1])
        quantised = np.floor(unit_vectors @ directions / self.step + offsets).astype(
            np.int64
        )
        hash_terms = (
            quantised.reshape(len(unit_vectors), self.tables, -1) * multipliers[:, 1:]
        )
        return hash_terms.sum(axis=2) + multipliers[:, 0]

    def _draw(self, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dim not in self._drawn:
            rng = np.random.default_rng([self.seed, dim])
            count = self.tables * self.projections
            multipliers = rng.integers(
                -(2**63), 2**63, (self.tables, self.projections + 1)
            )
            directions = rng.normal(size=(dim, count))
            offsets = rng.random(count)
            self._drawn[dim] = directions, offsets, multipliers
        return self._drawn[dim]


def collision_probability(distance: float, step: float) -> float:
    """Return the collision probability of one quantised Gaussian projection at ``distance``."""
    ratio = step / distance
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction
