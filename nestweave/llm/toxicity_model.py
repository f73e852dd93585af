"""A conditional random field (CRF) for tagging toxic words, trained on word-level tags.

A word's features are its case-folded runs of letters and digits, plus their prefixes, so the model
generalizes to unseen forms of a known stem.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from nestweave.llm.chain_crf import forward_backward
from nestweave.llm.fitting import FeatureMatrix, minimize, sigmoid

_WORD_CHARS_RE = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 8)
_RIDGE = 0.3
# Priors for the emission score of an unknown word and for the document-level weights
# (intercept, toxic word count and length).
_PRIOR_EMISSION = -5.0
_PRIOR_DOCUMENT_WEIGHTS = (1.0, 2.5, -0.3)


def word_features(word: bytes) -> list[str]:
    """Return the feature names for a word."""
    names = []
    for part in _WORD_CHARS_RE.findall(word.decode(errors="replace").casefold()):
        names += [
            f"{part}$",
            *(part[:length] for length in _STEM_LENGTHS if length <= len(part)),
        ]
    return names


class TokenizedTexts:
    """A batch of texts stored as one concatenated array of vocabulary indices."""

    def __init__(self, texts: Sequence[bytes]):
        word_to_id: dict[bytes, int] = {}
        encoded_texts = [
            np.array(
                [word_to_id.setdefault(word, len(word_to_id)) for word in text.split()],
                np.int64,
            )
            for text in texts
        ]
        self.lengths = np.array(list(map(len, encoded_texts)), np.int64)
        self.words = np.concatenate([np.zeros(0, np.int64), *encoded_texts])
        self.owners = np.repeat(np.arange(len(texts)), self.lengths)
        self.vocabulary = FeatureMatrix(map(word_features, word_to_id))

    def feature_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` by feature."""
        return self.vocabulary.totals(
            np.bincount(self.words, values, self.vocabulary.height)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear-chain CRF, plus a logistic regression that scores documents from its marginals."""

    weights: dict[str, float]
    bias: float
    coupling: float
    document_weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, examples: TokenizedTexts, tags: np.ndarray, is_toxic: np.ndarray
    ) -> ToxicityModel:
        """Maximize the likelihood of the word ``tags``, then of the ``is_toxic`` document labels."""
        has_previous = _has_previous_word(examples.owners)
        num_toxic_pairs = np.sum(tags[1:] & tags[:-1] & has_previous[1:])

        def compute_emissions(params: np.ndarray) -> np.ndarray:
            return (params[0] + examples.vocabulary.scores(params[2:]))[examples.words]

        def crf_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = compute_emissions(params)
            posterior = forward_backward(emissions, params[1] * has_previous)
            residuals = posterior.tagged - tags
            shared_gradient = [
                residuals.sum(),
                posterior.with_previous[has_previous].sum() - num_toxic_pairs,
            ]
            loss = (
                posterior.log_partition
                - emissions[tags].sum()
                - params[1] * num_toxic_pairs
            )
            return loss, np.append(shared_gradient, examples.feature_totals(residuals))

        initial_params = np.append(
            _PRIOR_EMISSION, np.zeros(1 + len(examples.vocabulary.columns))
        )
        crf_params = minimize(crf_loss, initial_params, _RIDGE, tolerance=2e-3)
        marginals = forward_backward(
            compute_emissions(crf_params), crf_params[1] * has_previous
        ).tagged
        doc_features = _document_features(marginals, examples.owners, examples.lengths)

        def document_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = doc_features @ params
            loss = np.logaddexp(0, log_odds).sum() - log_odds[is_toxic].sum()
            return loss, (sigmoid(log_odds) - is_toxic) @ doc_features

        document_weights = minimize(
            document_loss, np.array(_PRIOR_DOCUMENT_WEIGHTS), ridge=1.0
        )
        bias, coupling, *weights = crf_params.tolist()
        feature_weights = dict(zip(examples.vocabulary.columns, weights))
        return cls(feature_weights, bias, coupling, tuple(document_weights.tolist()))

    def emission(self, word: bytes) -> float:
        """Return the word's context-independent emission score for the toxic tag."""
        return self.bias + sum(
            self.weights.get(name, 0.0) for name in word_features(word)
        )

    def judge(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word marginals and per-text scores for a batch of concatenated texts."""
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        marginals = forward_backward(
            emissions, self.coupling * _has_previous_word(doc_indices)
        ).tagged
        return marginals, sigmoid(
            _document_features(marginals, doc_indices, lengths) @ self.document_weights
        )


def _has_previous_word(doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words that follow another word in the same text."""
    return np.diff(doc_indices, prepend=-1) == 0


def _document_features(
    marginals: np.ndarray, doc_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build per-document features: an intercept, log toxic word count and log length.

    Marginals are squared so that small probabilities do not accumulate over a long text.
    """
    toxic_counts = np.bincount(doc_indices, marginals**2, len(lengths))
    return np.column_stack(
        [np.ones(len(lengths)), np.log(toxic_counts + 1e-4), np.log1p(lengths)]
    )
