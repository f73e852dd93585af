"""Compare queries on the edge-case tables against hardcoded or pure Python results, without SQL."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations_with_replacement

import numpy as np
import pytest

from nestweave.plans.catalog import all_queries
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_TABLES, LARGEST, SMALLEST
from tests.support import assert_rows

FOLLOWS = [edge for edge in EDGE_CASE_TABLES["social_edges"] if None not in edge]
CITATIONS = {edge for edge in EDGE_CASE_TABLES["citation_links"] if None not in edge}
DEVELOPERS = {row[0]: row for row in EDGE_CASE_TABLES["developer"]}
LABELS = brute_force.majority_labels(FOLLOWS)

HARDCODED_RESULTS = {
    "semester_enrollments": [("CSE101", 1, "2024-1")] * 9
    + [("CSE101", None, "2024-1")],
    "course_catalog": [
        ("", "Blank", 77, False, 1, 1),
        ("CSE101", "Intro", 1, True, 9, 3),
        ("CSE102", "\uff5e", 2, True, 3, 3),
        ("CSE103", None, 1, None, 1, 1),
        ("NEW'1", "New", None, True, 1, 1),
        ("cse101", "Lower", 3, True, 1, 1),
    ],
    "class_sizes": [
        ("", "2023/2", 1, 0, 0, 0),
        ("CSE101", "2023-1", 1, 1, 1, 1),
        ("CSE101", "2024-1", 2, 2, 10, 1),
        ("CSE101", "2024-2", 5, 1, 1, 1),
        ("CSE102", "2024-1", 3, 1, 1, 1),
        ("CSE103", "2024-1", 1, 1, 0, 0),
        ("NEW'1", "2024-2", 1, 1, 1, 1),
    ],
    "core_coverage_by_department": [
        (dept_id, instructor, 1, 1, True)
        for dept_id, instructor in [(1, 10), (1, 11), (1, 13), (2, 10), (3, 11)]
    ],
    "students_completed_core": [
        (1, 1, 1, 1, True),
        (2, 1, 1, 1, True),
        (3, 2, 1, 1, True),
        (4, None, 0, 0, True),
        (5, 77, 0, 0, True),
        (LARGEST, 3, 1, 1, True),
    ],
    "department_summary": [
        (1, "CSE", 2, 1, 2, 1, 14),
        (2, "CSE", 1, 0, 1, 1, 2),
        (3, "cse", 1, 1, 1, 1, 1),
        (4, "CSE ", 0, 0, 0, 0, 0),
        (5, None, 0, 0, 0, 0, 0),
        (6, "Unused", 0, 0, 0, 0, 0),
    ],
    "top_courses_per_department": [
        (1, 1, "CSE101", "Intro", 14),
        (1, 2, "CSE103", None, 0),
        (2, 1, "CSE102", "\uff5e", 2),
        (3, 1, "cse101", "Lower", 1),
        (77, 1, "", "Blank", 0),
        (None, 1, "NEW'1", "New", 2),
    ],
    "student_transcripts": [
        (1, 10, 1, 1, "2023-1", "2024-1"),
        (2, 1, 1, 1, None, None),
        (3, 2, 1, 1, "2024-1", "2024-2"),
        (4, 2, 1, 1, "2024-1", "2024-2"),
        (5, 0, 0, 0, None, None),
        (LARGEST, 1, 1, 1, "2020-1", "2020-1"),
    ],
}


def read_edges_with_header():
    valid_edges = {("a.csv", 2): (1, 2), ("a.csv", 3): (2, 3), ("a.csv", 4): (3, 1)}
    valid_edges |= {
        ("a.csv", 9): (4, -5),
        ("b/c.csv", 2): (71, 70),
        ("b/c.csv", 3): (3, 3),
    }
    for name, line_no, has_header, *_ in EDGE_CASE_TABLES["edge_lines"]:
        if has_header and line_no > 1:
            yield name, line_no, (name, line_no) in valid_edges, *valid_edges.get(
                (name, line_no), (None, None)
            )


def upsert_citation_graph():
    references = {
        1: [2, 3, 2982615777],
        2: [4],
        3: [4, 3, 5],
        2982615777: [5],
        9: [2, 40],
    }
    references |= {LARGEST: [SMALLEST, 1], 6: [], 7: [], -8: []}
    edges = CITATIONS | {
        (paper, cited) for paper in references for cited in references[paper]
    }
    existing_papers = {
        paper for edge in EDGE_CASE_TABLES["citation_links"] for paper in edge
    } - {None}
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    new_edge_counts = Counter(src for src, _ in edges - CITATIONS)
    for paper in existing_papers | set(references) | set(in_degrees):
        yield paper, paper not in existing_papers, out_degrees[paper], in_degrees[
            paper
        ], new_edge_counts[paper]


def similar_papers_for_all(decay: float = 0.9):
    candidates_by_paper = defaultdict(list)
    for (paper, other), score in brute_force.simrank(CITATIONS, decay).items():
        if paper != other:
            candidates_by_paper[paper].append((-round(score, 9), other, score))
    for paper, candidates in candidates_by_paper.items():
        for rank, (_, other, score) in enumerate(sorted(candidates)[:5], 1):
            yield paper, rank, other, score


def simrank_decay_sweep():
    return [
        (decay, *row)
        for decay in (0.7, 0.8, 0.9)
        for row in similar_papers_for_all(decay)
    ]


def simrank_early_stop_error():
    early_scores = brute_force.simrank(CITATIONS, max_iterations=5)
    converged_scores = brute_force.simrank(CITATIONS)
    yield (
        max(
            score - early_scores.get(pair, 0)
            for pair, score in converged_scores.items()
        ),
    )


def label_propagation_trace():
    for step in range(1, 11):
        previous, current = (
            brute_force.majority_labels(FOLLOWS, steps) for steps in (step - 1, step)
        )
        changed_count = sum(previous[vertex] != current[vertex] for vertex in current)
        yield step, changed_count, len(set(current.values())), brute_force.modularity(
            FOLLOWS, current
        )


def community_stats():
    degree_sums = Counter(LABELS[vertex] for edge in FOLLOWS for vertex in edge)
    internal_edge_counts = Counter(
        LABELS[a] for a, b in FOLLOWS if LABELS[a] == LABELS[b]
    )
    for label, size in Counter(LABELS.values()).items():
        expected_fraction = (degree_sums[label] / 2 / len(FOLLOWS)) ** 2
        modularity_term = internal_edge_counts[label] / len(FOLLOWS) - expected_fraction
        yield label, size, internal_edge_counts[label], degree_sums[
            label
        ], expected_fraction, modularity_term


def community_graph():
    edge_counts = Counter(tuple(sorted(map(LABELS.get, edge))) for edge in FOLLOWS)
    return [(*pair, count) for pair, count in edge_counts.items()]


def community_profiles():
    for label, size in Counter(LABELS.values()).items():
        members = [
            row for vertex, row in DEVELOPERS.items() if LABELS.get(vertex) == label
        ]
        non_null = [row[2] for row in members if row[2] is not None]
        trait_counts = Counter(
            trait for row in members for trait in set(row[3] or []) - {None}
        )
        top_trait = max(sorted(trait_counts), key=trait_counts.get, default=None)
        yield label, size, len(non_null), (
            sum(non_null) / len(non_null) if non_null else None
        ), top_trait, trait_counts[top_trait]


def compare_community_methods():
    labels_by_method = {
        "majority": LABELS,
        "min_label": brute_force.smallest_labels(FOLLOWS),
    }
    for method, labels in labels_by_method.items():
        sizes = Counter(labels.values()).values()
        internal_edge_count = sum(labels[a] == labels[b] for a, b in FOLLOWS)
        yield method, len(sizes), max(
            sizes
        ), internal_edge_count, brute_force.modularity(FOLLOWS, labels)


def affinity(vertex: int) -> list:
    raw_values = DEVELOPERS[vertex][4] if vertex in DEVELOPERS else None
    return [
        None if value is None else float(np.float32(value))
        for value in raw_values or []
    ]


def all_finite(values: list) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def normalize_vectors():
    for vertex in DEVELOPERS:
        values = affinity(vertex)
        can_normalize = all_finite(values) and sum(values) > 0
        for position, value in list(enumerate(values)) or [(None, None)]:
            yield vertex, position, (
                value / sum(values) if can_normalize else value
            ), can_normalize


def overlapping_communities():
    def init_vector(values: list) -> np.ndarray:
        is_valid = len(values) == 5 and all_finite(values) and min(values) >= 0
        return np.array(values) if is_valid else np.ones(5)

    adjacency = brute_force.neighbors(FOLLOWS)
    vectors = {vertex: init_vector(affinity(vertex)) for vertex in adjacency}
    for _ in range(10):
        sums = {
            vertex: sum(vectors[neighbor] for neighbor in adjacency[vertex])
            for vertex in adjacency
        }
        vectors = {vertex: total / (total.sum() or 1) for vertex, total in sums.items()}
    is_member = np.round(list(vectors.values()), 9) >= 0.25
    for a, b in combinations_with_replacement(range(5), 2):
        yield a, b, int((is_member[:, a] & is_member[:, b]).sum())


REFERENCE_IMPLEMENTATIONS = [
    read_edges_with_header,
    upsert_citation_graph,
    similar_papers_for_all,
    simrank_decay_sweep,
    simrank_early_stop_error,
    label_propagation_trace,
    community_stats,
    community_graph,
    community_profiles,
    compare_community_methods,
    normalize_vectors,
    overlapping_communities,
]
EXPECTED = HARDCODED_RESULTS | {
    func.__name__: list(func()) for func in REFERENCE_IMPLEMENTATIONS
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Submit the selected comparisons to a thread pool, as small queries leave most cores idle."""

    def check_query(name: str) -> None:
        assert_rows(all_queries()[name](spark, awkward_dir), EXPECTED[name])

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(comparisons, name):
    comparisons[name].result()
