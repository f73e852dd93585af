"""Sign sketches (Charikar, 2002): compact signatures that estimate the angle between vectors.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability angle / pi, so a pair whose sketches differ in many bits is very rarely similar.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

_MIN_BYTES = 8


@dataclass(frozen=True)
class SignSketch:
    """Sketches of ``bits`` bits, where candidate pairs differ in at most ``tolerated`` bits."""

    bits: int
    tolerated: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, max_miss_rate: float, seed: int
    ) -> SignSketch:
        """Size sketches to miss at most ``max_miss_rate`` of pairs at the cosine ``threshold``.

        Sketches grow by one byte each time the corpus doubles, because each vector is then
        compared with more unrelated vectors.
        """
        bits = 8 * max(n_vectors.bit_length(), _MIN_BYTES)
        p_flip = math.acos(threshold) / math.pi
        pmf = [
            math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
            for n in range(bits + 1)
        ]
        tail_length = sum(tail <= max_miss_rate for tail in accumulate(reversed(pmf)))
        return cls(bits, bits - tail_length, seed)

    @property
    def least_product(self) -> int:
        """The minimum dot product between the ``signs`` of a candidate pair."""
        return self.bits - 2 * self.tolerated

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sketch of each matrix row as packed ``bytes``."""
        rng = np.random.default_rng([self.seed, vectors.shape[1], self.bits])
        sign_bits = vectors @ rng.normal(size=(vectors.shape[1], self.bits)) > 0
        return np.array(
            [row.tobytes() for row in np.packbits(sign_bits, axis=1)], object
        )

    def signs(self, sketches: list[bytes]) -> np.ndarray:
        """Unpack sketches into rows of 1 and -1."""
        sign_bits = np.unpackbits(np.frombuffer(b"".join(sketches), np.uint8))
        return sign_bits.reshape(-1, self.bits).astype(np.float32) * 2 - 1
