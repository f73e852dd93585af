"""Forward-backward algorithm for a linear-chain conditional random field with binary tags.

The score of a tag sequence is the sum of the emission scores of its tagged tokens, plus a
transition score for each adjacent pair of tagged tokens. Multiple texts are batched as one chain
with zero transition scores at their boundaries. Messages are computed with a pairwise scan, which
avoids a per-token loop on long texts.
"""

from typing import NamedTuple

import numpy as np

# Clip scores to avoid overflow when converting to odds. Probabilities are saturated by this point.
_MAX_SCORE = 50.0


class ChainMarginals(NamedTuple):
    """Marginal probabilities and log partition function of a chain.

    ``tagged`` is the probability that a token is tagged, and ``with_previous`` is the probability
    that both it and the previous token are tagged.
    """

    tagged: np.ndarray
    with_previous: np.ndarray
    log_partition: float


def forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> ChainMarginals:
    """Compute chain marginals, where ``transitions[t]`` scores tagging both ``t - 1`` and ``t``."""
    if not len(emissions):
        return ChainMarginals(emissions, emissions, 0.0)
    unary_odds = np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
    pair_odds = unary_odds * np.exp(transitions.clip(-_MAX_SCORE, _MAX_SCORE))
    ones = np.ones_like(unary_odds)
    forward = _compute_messages(unary_odds, ones, pair_odds)
    backward = np.append(
        _compute_messages(ones, unary_odds[::-1], pair_odds[::-1])[::-1][1:], 1.0
    )
    tagged = forward * backward / (1 + forward * backward)
    prev_forward = np.append(0.0, forward[:-1])
    with_previous = (
        tagged * prev_forward * pair_odds / (unary_odds + prev_forward * pair_odds)
    )
    return ChainMarginals(tagged, with_previous, float(np.log1p(forward).sum()))


def _compute_messages(b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Return the message odds after each step's matrix ``[[1, b], [c, d]]``, starting from odds of 1.

    Multiplying adjacent matrices halves the problem, and one more step fills in the rest.
    """
    odds = np.empty_like(b)
    if len(b) > 1:
        even, odd = slice(0, -1, 2), slice(1, None, 2)
        normalizer = 1 + b[even] * c[odd]
        odds[1::2] = _compute_messages(
            (b[odd] + b[even] * d[odd]) / normalizer,
            (c[even] + d[even] * c[odd]) / normalizer,
            (c[even] * b[odd] + d[even] * d[odd]) / normalizer,
        )
    prev_odds = np.append(1.0, odds[1:-1:2])
    odds[::2] = (b[::2] + prev_odds * d[::2]) / (1 + prev_odds * c[::2])
    return odds
