"""Document toxicity scoring and toxic span detection with a linear-chain CRF.

The model is fitted on a bounded sample, using span annotations or document-level labels. Inference
then processes every word of every document in a single pass, without a shuffle.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nestweave.frames import union_all
from nestweave.llm.batches import split_batches, values
from nestweave.llm.columns import WORD_PATTERN, wrap_rows, unwrap_rows, encode_utf8
from nestweave.llm.substrings import merge_windows, rolling_hashes
from nestweave.llm.toxicity_model import TokenizedTexts, ToxicityModel
from nestweave.operators.ranking import require_positive

_WORD_RE = re.compile(WORD_PATTERN)
_SLICE_BYTES = 1 << 20
_MAX_CACHED_WORDS = 400_000
_PREDICTION_SCHEMA = (
    "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"
)

# Thresholds a feature must meet to indicate toxicity: its frequency ratio between toxic and clean
# documents, its log-likelihood ratio against chance, and the number of toxic documents that
# contain it.
_MIN_FEATURE_RATIO = 8.0
_MIN_TEST_STATISTIC = 10.0
_MIN_DOCUMENT_FREQUENCY = 3


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and the toxic ``spans`` to every row.

    A span ``(start, end, probability)`` covers a run of words with marginals above 0.5. Offsets are
    in code points, end exclusive, and ``probability`` is the highest marginal in the run. Scores
    depend only on the text, so duplicate rows get the same score. Null and empty texts have no
    words and score near 0; long texts are not truncated. Other columns pass through unless an added
    column has the same name. Empty input returns no rows.
    """
    prediction_type = to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_emission = lru_cache(_MAX_CACHED_WORDS)(model.emission)
        for text_array in text_arrays:
            predictions = []
            for batch in split_batches(
                [pa.record_batch({"text": text_array})], "text", _SLICE_BYTES
            ):
                texts = list(values(batch["text"]))
                emissions = [
                    np.fromiter(map(cached_emission, text.split()), float)
                    for text in texts
                ]
                lengths = np.array(list(map(len, emissions)))
                marginals, scores = model.judge(np.concatenate(emissions), lengths)
                doc_marginals = (
                    marginals[start:end]
                    for start, end in pairwise([0, *lengths.cumsum()])
                )
                predictions += zip(
                    scores.tolist(), map(_extract_spans, texts, doc_marginals)
                )
            yield pa.array(predictions, prediction_type)

    scored = wrap_rows(docs, found=predict_udf(encode_utf8(text_column)))
    return unwrap_rows(
        scored, {"score": col("found.score"), "spans": col("found.spans")}
    )


def fit_from_spans(
    examples: DataFrame,
    per_class: int = 1000,
    max_bytes: int = 16_000,
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on texts annotated with toxic ``spans``, as ``(start, end)`` code point offsets.

    Samples up to ``per_class`` texts with spans and up to ``per_class`` without, each no larger
    than ``max_bytes``. Null spans are treated as absent.
    """
    has_spans = coalesce(size("spans") > 0, lit(False))
    rows = examples.select(
        encode_utf8(text_column).alias("text"), "spans", has_spans.alias("toxic")
    )
    eligible = rows.where(length("text") <= max_bytes)
    sample = _balanced_sample(eligible, "text", per_class).collect()
    tags = [
        any(span.start < end and start < span.end for span in row.spans or [] if span)
        for row in sample
        for start, end in _word_offsets(row.text)
    ]
    is_toxic = np.array([row.toxic for row in sample], bool)
    return ToxicityModel.fit(
        TokenizedTexts([row.text for row in sample]), np.array(tags, bool), is_toxic
    )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 1000,
    max_bytes: int = 16_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on document-level labels, 1 for toxic and 0 for clean.

    Word tags are inferred first: a word in a toxic document is tagged toxic if it, or its stem, is
    significantly overrepresented in toxic documents.

    Samples up to ``per_class`` ids per label by hash, then drops texts larger than ``max_bytes``.
    Null ids and labels are ignored, and an id with both labels is treated as toxic. Exact and near
    duplicates count once. Without toxic examples, all scores are near 0.
    """
    doc_labels = labels.select(
        col(id_column).alias("id"), (col(label_column) == 1).alias("toxic")
    )
    unique_labels = doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(_balanced_sample(unique_labels, "id", per_class))
    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    labeled_texts = texts.join(sampled_labels, "id").where(length("text") <= max_bytes)
    sample = sorted(
        labeled_texts.groupBy("id", "toxic").agg(F.min("text").alias("text")).collect()
    )

    novel_mask = _novelty_mask(TokenizedTexts([row.text for row in sample]))
    sample = [row for row, is_novel in zip(sample, novel_mask) if is_novel]
    examples = TokenizedTexts([row.text for row in sample])
    is_toxic = np.array([row.toxic for row in sample], bool)
    return ToxicityModel.fit(examples, _infer_word_tags(examples, is_toxic), is_toxic)


def _balanced_sample(df: DataFrame, key: str, per_class: int) -> DataFrame:
    require_positive("per_class", per_class)
    sort_keys = [xxhash64(key), *df.columns]
    class_dfs = (df.where(col("toxic") == label) for label in (False, True))
    return union_all(
        class_df.orderBy(sort_keys).limit(per_class) for class_df in class_dfs
    )


def _novelty_mask(examples: TokenizedTexts, shingle_words: int = 3) -> np.ndarray:
    """Return a mask of the texts that share at most half their shingles with earlier texts."""
    codes, _ = pd.factorize(
        rolling_hashes(examples.words.view(np.uint64), shingle_words)
    )
    doc_indices = examples.owners[: len(codes)]
    first_doc_indices = doc_indices[np.unique(codes, return_index=True)[1]]
    duplicate_counts = np.bincount(
        doc_indices, first_doc_indices[codes] < doc_indices, len(examples.lengths)
    )
    return 2 * duplicate_counts <= examples.lengths


def _infer_word_tags(examples: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word tags with a per-feature likelihood-ratio test, counting each word once per document."""
    in_toxic_doc = is_toxic[examples.owners]
    occurrences = pd.DataFrame({"text": examples.owners, "word": examples.words})
    is_first = ~occurrences.duplicated().to_numpy()
    base_rate = (np.sum(is_first & in_toxic_doc) + 1) / (np.sum(is_first) + 2)
    n_toxic, n_clean = (
        examples.feature_totals(is_first & mask)
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    statistic = sum(
        count * np.log(np.maximum(count, 1) / ((n_toxic + n_clean) * expected_rate))
        for count, expected_rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    feature_mask = (
        n_toxic / base_rate >= _MIN_FEATURE_RATIO * n_clean / (1 - base_rate)
    ) & (statistic >= _MIN_TEST_STATISTIC)
    words, features = examples.vocabulary.occurrences(feature_mask)
    matches = occurrences[is_first & in_toxic_doc].merge(
        pd.DataFrame({"word": words, "feature": features})
    )
    doc_frequency = matches.groupby("feature")["text"].nunique()
    feature_mask[doc_frequency.index[doc_frequency < _MIN_DOCUMENT_FREQUENCY]] = False
    return in_toxic_doc & (examples.vocabulary.scores(feature_mask) > 0)[examples.words]


def _extract_spans(text: bytes, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    starts, ends = merge_windows(np.flatnonzero(marginals > 0.5), 1)
    offsets = _word_offsets(text) if len(starts) else []
    return [
        (offsets[start][0], offsets[end - 1][1], float(marginals[start:end].max()))
        for start, end in zip(starts, ends)
    ]


def _word_offsets(text: bytes) -> list[tuple[int, int]]:
    return [match.span() for match in _WORD_RE.finditer(text.decode(errors="replace"))]
