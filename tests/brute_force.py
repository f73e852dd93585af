"""Brute-force reference implementations for verifying the Spark graph algorithms."""

import random
from collections import Counter, defaultdict

import numpy as np


def random_edges(
    seed: int, num_vertices: int, edges: int, hub_share: float = 0.0
) -> list[tuple]:
    """Generate random edges with duplicates and self-loops; ``hub_share`` of them end at vertex 0."""
    rng = random.Random(seed)
    return [
        (
            rng.randrange(num_vertices),
            0 if rng.random() < hub_share else rng.randrange(num_vertices),
        )
        for _ in range(edges)
    ]


def to_simple_edges(edges) -> set[tuple]:
    return {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}


def neighbors(edges) -> dict:
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    return dict(adjacency)


def k_hop_neighborhood(adjacency: dict, start, hops: float = float("inf")) -> set:
    visited, frontier = {start}, {start}
    while frontier and hops > 0:
        frontier = {
            neighbor for vertex in frontier for neighbor in adjacency[vertex]
        } - visited
        visited |= frontier
        hops -= 1
    return visited


def components(edges) -> dict:
    adjacency, labels = neighbors(edges), {}
    for vertex in sorted(adjacency):
        if vertex not in labels:
            labels.update(dict.fromkeys(k_hop_neighborhood(adjacency, vertex), vertex))
    return labels


def majority_labels(edges, iterations: int = 5) -> dict:
    adjacency = neighbors(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        votes = {
            vertex: Counter(labels[neighbor] for neighbor in adjacency[vertex])
            for vertex in adjacency
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    return labels


def smallest_labels(edges, hops: int = 5) -> dict:
    adjacency = neighbors(edges)
    return {
        vertex: min(k_hop_neighborhood(adjacency, vertex, hops)) for vertex in adjacency
    }


def modularity(edges, labels: dict) -> float:
    degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
    internal_edges = sum(labels[a] == labels[b] for a, b in edges)
    return internal_edges / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degree_sums.values()
    )


def count_triangles(edges) -> int:
    simple_edges = to_simple_edges(edges)
    neighbor_sets = {
        vertex: set(adjacent) for vertex, adjacent in neighbors(simple_edges).items()
    }
    return sum(len(neighbor_sets[a] & neighbor_sets[b]) for a, b in simple_edges) // 3


def simrank(
    edges, decay: float = 0.9, tolerance: float = 1e-4, max_iterations: int = 1000
) -> dict:
    """Compute SimRank with dense matrices and return the positive scores by ordered pair."""
    ids = sorted({paper for edge in edges for paper in edge})
    adjacency = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        adjacency[ids.index(src), ids.index(dst)] = 1
    weights = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    scores = np.eye(len(ids))
    for _ in range(max_iterations):
        previous, scores = scores, decay * weights.T @ scores @ weights
        np.fill_diagonal(scores, 1)
        if np.abs(scores - previous).max() < tolerance:
            break
    return {(ids[a], ids[b]): float(scores[a, b]) for a, b in zip(*scores.nonzero())}


def auc(predictions) -> float:
    """Compute ROC AUC from ``(label, score)`` rows by comparing every positive-negative pair."""
    pos_scores = np.array([score for label, score in predictions if label])[:, None]
    neg_scores = np.array([score for label, score in predictions if not label])[None, :]
    return float(
        (pos_scores > neg_scores).mean() + (pos_scores == neg_scores).mean() / 2
    )


def affiliation_log_likelihood(edges, strengths: dict) -> float:
    """Compute the affiliation model's log-likelihood for a simple graph over all vertex pairs."""
    vertex_index = {vertex: i for i, vertex in enumerate(sorted(strengths))}
    affiliations = np.array([strengths[vertex] for vertex in vertex_index])
    dot_products = affiliations @ affiliations.T
    edge_mask = np.zeros_like(dot_products, dtype=bool)
    for a, b in edges:
        edge_mask[vertex_index[a], vertex_index[b]] = True
    non_edge_mask = np.triu(~edge_mask, k=1)
    return float(
        np.log(-np.expm1(-dot_products[edge_mask])).sum()
        - dot_products[non_edge_mask].sum()
    )
