"""Classify developers as machine learning or web developers from their traits and neighbours.

Each developer has three log-odds features, based on profile traits, one-hop neighbour labels and
two-hop neighbour labels. A logistic regression combines them. To avoid label leakage, a developer's
own label is excluded from their features. ``developers`` is ``(id, features, is_ml)`` throughout,
with ``is_ml`` null where the label is unknown or held out.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    log,
)

from nestweave.functions.numbers import stable_sum
from nestweave.models.logistic import LogisticModel
from nestweave.operators.adjacency import Adjacency
from nestweave.operators.graph import simple_edges
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch
from nestweave.sources.store import Store

FEATURES = ("trait_odds", "near_odds", "far_odds")

# Pseudo-count for additive smoothing, which shrinks rare traits toward the base rate.
_TRAIT_SMOOTHING = 20.0


@dataclass(frozen=True)
class DeveloperClassifier:
    """A ``(trait, odds)`` lookup table and a logistic regression over ``FEATURES``."""

    traits: DataFrame
    regression: LogisticModel

    @classmethod
    def fit(
        cls, developers: DataFrame, neighbor_features: DataFrame
    ) -> DeveloperClassifier:
        """Fit on labelled developers, with ``neighbor_features`` from :func:`neighbor_odds`."""
        labelled = developers.where(col("is_ml").isNotNull())
        positives, total = labelled.agg(count_if("is_ml"), count("*")).first()
        base_rate = (positives + 1) / (total + 2)
        developer_traits = _explode_traits(labelled).withColumn(
            "own", col("is_ml").cast("int")
        )
        counts = developer_traits.groupBy("trait").agg(
            F.sum("own").alias("ml"), count("*").alias("all")
        )
        counts = scratch.materialize(counts, "traits")
        # Use leave-one-out counts so each training example is encoded like an unseen developer.
        leave_one_out_odds = _trait_odds(
            col("ml") - col("own"), col("all") - 1, base_rate
        )
        odds = lookup_join(developer_traits, counts, "trait").select(
            "id", leave_one_out_odds.alias("odds")
        )
        with scratch.temporary(
            _build_features(labelled, odds, neighbor_features), "examples"
        ) as examples:
            regression = LogisticModel.fit(examples, FEATURES, "is_ml")
        inference_odds = _trait_odds(col("ml"), col("all"), base_rate)
        return cls(counts.select("trait", inference_odds.alias("odds")), regression)

    @classmethod
    def load(cls, store: Store) -> DeveloperClassifier:
        """Load a model written by :meth:`save`."""
        return cls(
            store.read("trait_odds"),
            LogisticModel(**store.notes["developer regression"]),
        )

    def save(self, store: Store) -> Store:
        """Save the model, overwriting any existing one."""
        notes = {"developer regression": asdict(self.regression)}
        return store.commit({"trait_odds": self.traits}, notes=notes)

    def score(self, developers: DataFrame, neighbor_features: DataFrame) -> DataFrame:
        """Return ``(id, probability, predicted_ml)`` for every developer.

        Developers without traits or neighbours are scored too.
        """
        odds = lookup_join(_explode_traits(developers), self.traits, "trait")
        features = _build_features(developers, odds, neighbor_features)
        scored = features.select(
            "id", self.regression.probability().alias("probability")
        )
        return scored.withColumn("predicted_ml", col("probability") >= 0.5)


def neighbor_odds(developers: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``(id, near_odds, far_odds)`` from the known labels one and two hops away.

    For the two-hop feature, each neighbour's label counts are normalized to a total weight of one
    so that hubs do not dominate. A vertex's own label propagates back on the second hop, so its
    contribution is subtracted.
    """
    is_ml = col("is_ml").cast("int")
    labels = (
        developers.where(is_ml.isNotNull())
        .select("id", is_ml, 1 - is_ml)
        .toDF("id", "ml", "web")
    )
    with Adjacency(simple_edges(edges)) as graph:
        one_hop = (
            graph.send(labels)
            .groupBy("id")
            .agg(F.sum("ml").alias("ml"), F.sum("web").alias("web"))
        )
        votes = one_hop.withColumn("vote", 1 / (col("ml") + col("web")))
        two_hop = (
            graph.send(votes)
            .groupBy("id")
            .agg(
                stable_sum(col("ml") * col("vote")).alias("far_ml"),
                stable_sum(col("web") * col("vote")).alias("far_web"),
                stable_sum(col("vote")).alias("echo"),
            )
        )
        ml, web = (
            col(f"far_{label}") - col(label) * col("echo") for label in ("ml", "web")
        )
        two_hop = (
            two_hop.join(labels, "id", "left")
            .fillna(0)
            .select("id", _vote_odds(ml, web, "far_odds"))
        )
        one_hop = one_hop.select("id", _vote_odds(col("ml"), col("web"), "near_odds"))
        return scratch.materialize(one_hop.join(two_hop, "id", "full"), "surroundings")


def _explode_traits(developers: DataFrame) -> DataFrame:
    distinct_traits = array_distinct(array_compact("features"))
    return developers.select("id", "is_ml", explode(distinct_traits).alias("trait"))


def _trait_odds(positives: Column, total: Column, base_rate: float) -> Column:
    rate = (positives + _TRAIT_SMOOTHING * base_rate) / (total + _TRAIT_SMOOTHING)
    return log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))


def _vote_odds(ml_votes: Column, web_votes: Column, output_col: str) -> Column:
    return log((ml_votes + 1) / (web_votes + 1)).alias(output_col)


def _build_features(
    developers: DataFrame, odds: DataFrame, neighbor_features: DataFrame
) -> DataFrame:
    trait_features = odds.groupBy("id").agg(stable_sum(col("odds")).alias("trait_odds"))
    joined = developers.select("id", "is_ml").join(trait_features, "id", "left")
    return joined.join(neighbor_features, "id", "left").fillna(0.0, list(FEATURES))
