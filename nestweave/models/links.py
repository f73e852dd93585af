"""Link prediction for vertex pairs.

The features of a pair are its two endpoint degrees, its common neighbours and the size of its
shared community, if any. ``edges`` and ``pairs`` are distinct ``(src, dst)`` rows with
``src < dst``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    when,
)

from nestweave.functions.numbers import stable_sum, hash_uniform
from nestweave.models.logistic import LogisticModel
from nestweave.operators.graph import (
    ENDPOINT_COLUMNS,
    simple_edges,
    triplets,
    vertex_index,
)
from nestweave.operators.merging import weighted_communities
from nestweave.operators.modularity import community_sizes
from nestweave.operators.regions import REGION, Regions
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

FEATURES = ("low_degree", "high_degree", "common_neighbors", "closeness")

# Fraction of edges held out from feature computation and used as positive training examples.
_HOLDOUT_FRACTION = 0.1


@dataclass(frozen=True)
class LinkPredictor:
    """A ``communities(id, label, rarity)`` table and a logistic regression over ``FEATURES``."""

    communities: DataFrame
    regression: LogisticModel

    @classmethod
    def fit(cls, edges: DataFrame, seed: int = 0) -> LinkPredictor:
        """Fit on held-out edges and random non-edges, with features from the remaining edges."""
        is_holdout = hash_uniform(seed, *ENDPOINT_COLUMNS) < _HOLDOUT_FRACTION
        holdout_edges = edges.where(is_holdout)
        observed_edges = edges.where(~is_holdout)
        communities = _detect_communities(observed_edges)
        pairs = _label_pairs(
            holdout_edges, _sample_negative_edges(holdout_edges, edges, seed)
        )
        with scratch.temporary(
            _build_features(pairs, observed_edges, communities), "examples"
        ) as examples:
            return cls(communities, LogisticModel.fit(examples, FEATURES, "linked"))

    def score(self, pairs: DataFrame, edges: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 to each pair; higher means a link is more likely."""
        features = _build_features(pairs, edges, self.communities)
        return features.select(
            *pairs.columns, self.regression.probability().alias("score")
        )


def train_test_split_edges(
    edges: DataFrame, modulus: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Split integer-keyed edges into training edges and ``(src, dst, linked)`` test pairs.

    An edge is held out if the sum of its ids is divisible by ``modulus``. Its negative example
    pairs its ``src`` with the next vertex after its ``dst``, unless that pair is also an edge.
    """
    is_test = (pmod("src", lit(modulus)) + pmod("dst", lit(modulus))) % modulus == 0
    positives = edges.where(is_test)
    index = vertex_index(edges)
    shifted_index = index.select(
        col("id").alias("next"), (col("number") - 1).alias("number")
    )
    successors = index.join(shifted_index, "number").select(
        col("id").alias("dst"), "next"
    )
    negatives = lookup_join(positives, successors, "dst").select(
        "src", col("next").alias("dst")
    )
    return edges.where(~is_test), _label_pairs(
        positives, negatives.join(edges, list(ENDPOINT_COLUMNS), "left_anti")
    )


def _label_pairs(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    pairs = positives.withColumn("linked", lit(True))
    return pairs.unionByName(negatives.withColumn("linked", lit(False)))


def _sample_negative_edges(
    positives: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Pair one endpoint of each positive example with a random vertex, excluding existing edges."""
    index = vertex_index(edges)
    endpoint = when(
        hash_uniform(seed + 1, *ENDPOINT_COLUMNS) < 0.5, col("src")
    ).otherwise(col("dst"))
    random_index = floor(
        hash_uniform(seed + 2, *ENDPOINT_COLUMNS) * index.agg(count("*")).scalar()
    )
    pairs = positives.select(endpoint.alias("src"), random_index.alias("number")).join(
        index, "number"
    )
    return simple_edges(pairs.withColumnRenamed("id", "dst")).join(
        edges, list(ENDPOINT_COLUMNS), "left_anti"
    )


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Return each vertex's community label and ``rarity``, log(total vertices / community size)."""
    labels = weighted_communities(edges)
    rarity = log(labels.agg(count("*")).scalar() / col("vertices"))
    rarity_by_label = community_sizes(labels).select("label", rarity.alias("rarity"))
    return scratch.materialize(
        lookup_join(labels, rarity_by_label, "label"), "communities"
    )


def _build_features(
    pairs: DataFrame, edges: DataFrame, communities: DataFrame
) -> DataFrame:
    pairs = scratch.materialize(pairs, "pairs")
    with Regions(edges) as graph:
        vertices = graph.degrees().drop(REGION).join(communities, "id", "left")
        vertices = scratch.materialize(vertices, "vertices")
        enriched_pairs = triplets(vertices, pairs, "left").fillna(
            0, ["src_degree", "dst_degree"]
        )
        enriched_pairs = scratch.materialize(enriched_pairs, "pairs")
        neighbor_scores = scratch.materialize(
            _score_common_neighbors(enriched_pairs, graph, vertices), "common"
        )
    community_score = when(col("src_label") == col("dst_label"), col("src_rarity"))
    return enriched_pairs.join(neighbor_scores, list(ENDPOINT_COLUMNS), "left").select(
        *pairs.columns,
        log1p(least("src_degree", "dst_degree")).alias("low_degree"),
        log1p(greatest("src_degree", "dst_degree")).alias("high_degree"),
        log1p(coalesce("common", lit(0.0))).alias("common_neighbors"),
        community_score.otherwise(0.0).alias("closeness"),
    )


def _score_common_neighbors(
    enriched_pairs: DataFrame, graph: Regions, vertices: DataFrame
) -> DataFrame:
    """Return ``(src, dst, common)``, summing ``1 / sqrt(degree)`` over common neighbours.

    Only the lower-degree endpoint's neighbours are enumerated, then joined to the other endpoint's
    arcs. The neighbour lists are shuffled to the arcs' partitions, so the arcs need no shuffle.
    """
    src_has_min_degree = col("src_degree") <= col("dst_degree")
    oriented_pairs = enriched_pairs.select(
        when(src_has_min_degree, col("src")).otherwise(col("dst")).alias("id"),
        when(src_has_min_degree, col("dst")).otherwise(col("src")).alias("other"),
    )
    regions = when(graph.is_hub("id"), graph.everywhere()).otherwise(
        array(graph.drawn("id"))
    )
    oriented_pairs = graph.placed(oriented_pairs.withColumn(REGION, explode(regions)))
    paths = graph.arcs.hint("merge").join(oriented_pairs, list(graph.keys))
    closing_arcs = graph.arcs.select(REGION, col("id").alias("other"), "neighbor")
    # Hub pairs are heavily skewed join keys, so broadcast the few hub-to-hub arcs instead.
    is_hub_pair = graph.is_hub("other") & graph.is_hub("neighbor")
    target_region = when(graph.is_hub("other"), col("far")).otherwise(
        graph.drawn("other")
    )
    neighbor_lists = paths.where(~is_hub_pair).groupBy(
        *graph.keys, "other", target_region.alias("holder")
    )
    neighbor_lists = neighbor_lists.agg(collect_list("neighbor").alias("neighbor"))
    repartitioned = graph.placed(
        neighbor_lists.drop(REGION).withColumnRenamed("holder", REGION)
    )
    candidates = repartitioned.withColumn("neighbor", explode("neighbor"))
    matches = closing_arcs.hint("merge").join(candidates, closing_arcs.columns)
    if graph.hubs:
        hub_arcs = broadcast(closing_arcs.where(is_hub_pair).drop(REGION))
        matches = matches.unionByName(
            paths.drop("far").join(hub_arcs, ["other", "neighbor"])
        )
    neighbor_degrees = vertices.select(col("id").alias("neighbor"), "degree")
    return (
        lookup_join(matches.drop(REGION), neighbor_degrees, "neighbor", like=graph.arcs)
        .groupBy(
            least("id", "other").alias("src"), greatest("id", "other").alias("dst")
        )
        .agg(stable_sum(1 / sqrt("degree")).alias("common"))
    )
