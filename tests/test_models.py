"""Tests for fitted models: holdout accuracy, data leakage and reproducibility."""

import math

import pytest

from nestweave.frames import create_small_dataframe
from nestweave.models.logistic import LogisticModel
from nestweave.sources.tables import load
from tests import brute_force
from tests.support import read_non_null_edges, rows


def test_model_fitted_on_single_class_predicts_base_rate(spark):
    train_df = create_small_dataframe(
        spark, [(1.0, True), (2.0, True)], "size DOUBLE, good BOOLEAN"
    )
    model = LogisticModel.fit(train_df, ["size"], "good")
    assert rows(train_df.select(model.probability())) == [(pytest.approx(0.75),)] * 2


def expected_pairs(data_dir) -> list[tuple]:
    edges = brute_force.to_simple_edges(read_non_null_edges(data_dir, "social_edges"))
    vertices = sorted(brute_force.neighbors(edges))
    next_vertex = dict(zip(vertices, vertices[1:]))
    holdout_edges = {edge for edge in edges if sum(edge) % 10 == 0}
    negative_samples = {
        (a, next_vertex[b]) for a, b in holdout_edges if b in next_vertex
    } - edges
    return sorted(
        (a, b, (a, b) in holdout_edges) for a, b in holdout_edges | negative_samples
    )
