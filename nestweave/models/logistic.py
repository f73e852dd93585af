"""Logistic regression on named columns, fitted with Spark ML and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
    try_divide,
    when,
)

from nestweave.functions.vectors import column_sum
from nestweave.operators.ranking import running_total

_REG_PARAM = 1e-3
# The optimiser sums gradients in nondeterministic order; round its result for reproducibility.
_DECIMALS = 5
_SCORE_BUCKETS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit on a boolean label. Return an intercept-only model if either class is missing."""
        positives, negatives = examples.agg(
            count_if(label_col), count_if(~col(label_col))
        ).first()
        if not positives or not negatives:
            return cls({}, math.log((positives + 1) / (negatives + 1)))
        training_data = examples.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=_REG_PARAM).fit(training_data)
        weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
        return cls(dict(zip(feature_cols, weights)), round(model.intercept, _DECIMALS))

    def probability(self) -> Column:
        """Return an expression for the predicted probability of the positive class."""
        terms = [col(name) * weight for name, weight in self.weights.items()]
        return 1 / (1 + exp(-column_sum([lit(self.intercept), *terms])))


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row: the ``examples`` count, ``accuracy`` at a 0.5 threshold and ROC ``auc``."""
    score = col("score")
    counts = predictions.groupBy(col(probability_col).alias("score")).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    counts = counts.withColumn("bucket", floor(score * _SCORE_BUCKETS))
    counts = running_total(counts, [], ["bucket"], "score", "negatives", "below")
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    num_correct = F.sum(
        when(score >= 0.5, col("positives")).otherwise(col("negatives"))
    )
    concordant_pairs = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    return counts.agg(
        coalesce(positives + negatives, lit(0)).alias("examples"),
        try_divide(num_correct, positives + negatives).alias("accuracy"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias("auc"),
    )
