"""DuckDB SQL equivalents of the queries in :mod:`nestweave.plans.communities`."""

from nestweave.plans.social_sql import ARCS, EDGE_RECORDS, FOLLOWS

_LABEL_HISTORIES = """
majority (round_no, id, label) AS (
    SELECT DISTINCT 0, id, id FROM arcs
    UNION ALL
    SELECT round_no + 1, id, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT round_no, neighbor AS id, label, count(*) AS votes
        FROM majority JOIN arcs USING (id) WHERE round_no < 10 GROUP BY 1, 2, 3
    )
    GROUP BY round_no, id
),
smallest (round_no, id, label) AS (
    SELECT DISTINCT 0, id, id FROM arcs
    UNION ALL
    SELECT round_no + 1, neighbor, min(label)
    FROM smallest JOIN (FROM arcs UNION SELECT id, id FROM arcs) USING (id)
    WHERE round_no < 5 GROUP BY round_no, neighbor
)"""

# Computes modularity for each graph partition in the labels CTE (division, id, label).
_PARTITION_SCORES = """
labelled AS (
    SELECT s.division, s.label AS src_label, d.label AS dst_label
    FROM edges JOIN labels s ON s.id = src JOIN labels d ON d.id = dst AND d.division = s.division
),
totals AS (
    SELECT division, label, count(DISTINCT id) AS vertices, count(*) AS total_degree,
           (SELECT count(*) FROM labelled e WHERE e.division = l.division
            AND src_label = l.label AND dst_label = l.label) AS internal_edges,
           (SELECT count(*) FROM edges) AS m
    FROM labels l JOIN arcs USING (id) GROUP BY division, label
),
stats AS (
    SELECT *, (total_degree / (2 * m)) ** 2 AS expected_share,
           internal_edges / m - expected_share AS modularity_term
    FROM totals
),
scores AS (
    SELECT division, count(*) AS communities, max(vertices) AS largest_community, max(m) AS edges,
           sum(internal_edges)::BIGINT AS intra_community_edges, sum(modularity_term) AS modularity,
           sum(internal_edges / (2 * m) - expected_share) AS modularity_half_edges
    FROM stats GROUP BY division
)"""

_MAJORITY_LABELS = (
    "SELECT 'majority' AS division, id, label FROM majority WHERE round_no = 5"
)
_MIN_LABELS = (
    "SELECT 'min_label' AS division, id, label FROM smallest WHERE round_no = 5"
)
_MAJORITY_COMMUNITIES = f"{FOLLOWS}, {_LABEL_HISTORIES}, labels AS ({_MAJORITY_LABELS}), {_PARTITION_SCORES}"

DETECT_COMMUNITIES_MAJORITY = f"""
WITH RECURSIVE {EDGE_RECORDS},
edges AS (SELECT src, dst FROM edge_records WHERE valid AND has_header),
{ARCS}, {_LABEL_HISTORIES}, labels AS ({_MAJORITY_LABELS}), {_PARTITION_SCORES}
SELECT id, label, intra_community_edges FROM labels JOIN scores USING (division)
"""

DETECT_COMMUNITIES_MIN_LABEL = f"""
WITH RECURSIVE {EDGE_RECORDS},
edges AS (SELECT src, dst FROM edge_records WHERE valid AND NOT has_header),
{ARCS}, {_LABEL_HISTORIES}, labels AS ({_MIN_LABELS}), {_PARTITION_SCORES}
SELECT label, vertices, modularity, modularity_half_edges FROM stats JOIN scores USING (division)
"""

MIN_LABEL_PROPAGATION = f"""
WITH RECURSIVE {FOLLOWS}, {_LABEL_HISTORIES}
SELECT id, label FROM smallest WHERE round_no = 5
"""

LABEL_PROPAGATION_TRACE = f"""
WITH RECURSIVE {FOLLOWS}, {_LABEL_HISTORIES},
labels AS (SELECT round_no AS division, id, label FROM majority), {_PARTITION_SCORES},
changes AS (
    SELECT new.division, count(*) FILTER (new.label <> old.label) AS changed
    FROM labels new JOIN labels old ON old.id = new.id AND old.division = new.division - 1
    GROUP BY new.division
)
SELECT division AS round_no, changed, communities, modularity
FROM changes JOIN scores USING (division)
"""

PARTITION_MODULARITY = f"""
WITH {FOLLOWS},
labels AS (
    SELECT DISTINCT 'is_ml' AS division, id, coalesce(is_ml::TEXT, 'unknown') AS label
    FROM arcs LEFT JOIN developer USING (id)
), {_PARTITION_SCORES}
SELECT coalesce(max(communities), 0) AS communities, coalesce(max(edges), 0) AS edges,
       coalesce(max(intra_community_edges), 0) AS intra_community_edges,
       max(modularity) AS modularity, max(modularity_half_edges) AS modularity_half_edges
FROM scores
"""

COMMUNITY_STATS = f"""
WITH RECURSIVE {_MAJORITY_COMMUNITIES}
SELECT label, vertices, internal_edges, total_degree, expected_share, modularity_term FROM stats
"""

COMMUNITY_GRAPH = f"""
WITH RECURSIVE {_MAJORITY_COMMUNITIES}
SELECT least(src_label, dst_label) AS label_a, greatest(src_label, dst_label) AS label_b,
       count(*) AS edges
FROM labelled GROUP BY ALL
"""

COMMUNITY_PROFILES = f"""
WITH RECURSIVE {_MAJORITY_COMMUNITIES},
members AS (SELECT label, id, is_ml, features FROM labels LEFT JOIN developer USING (id)),
commonest AS (
    SELECT label, feature, count(DISTINCT id) AS holders
    FROM (SELECT label, id, unnest(features) AS feature FROM members)
    WHERE feature IS NOT NULL GROUP BY label, feature
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY holders DESC, feature) = 1
)
SELECT label, count(*) AS vertices, count(is_ml) AS known, avg(is_ml::INT) AS ml_share,
       max(feature) AS top_feature, coalesce(max(holders), 0) AS top_feature_members
FROM members LEFT JOIN commonest USING (label) GROUP BY label
"""

COMPARE_COMMUNITY_METHODS = f"""
WITH RECURSIVE {FOLLOWS}, {_LABEL_HISTORIES},
labels AS ({_MAJORITY_LABELS} UNION ALL {_MIN_LABELS}), {_PARTITION_SCORES}
SELECT division AS method, communities, largest_community, intra_community_edges, modularity
FROM scores
"""

NORMALIZE_VECTORS = """
WITH vectors AS (
    SELECT id, affinity::DOUBLE[] AS raw, list_sum(raw) AS total,
           coalesce(len([x FOR x IN raw IF isfinite(x)]) = len(raw) AND total > 0, false) AS divided
    FROM developer
)
SELECT id, (place - 1)::INT AS pos, if(divided, x / total, x) AS value, divided AS normalized
FROM vectors LEFT JOIN unnest(raw) WITH ORDINALITY AS elements (x, place) ON true
"""

DIFFUSE_MEMBERSHIP = f"""
WITH RECURSIVE {FOLLOWS},
usable AS (
    SELECT id, affinity::DOUBLE[] AS vector FROM developer
    WHERE len(affinity) = 5 AND len([x FOR x IN affinity IF isfinite(x) AND x >= 0]) = 5
),
diffused (round_no, id, community, membership) AS (
    SELECT 0, id, community::INT, coalesce(vector[community + 1], 1)
    FROM (SELECT DISTINCT id, unnest(range(5)) AS community FROM arcs) LEFT JOIN usable USING (id)
    UNION ALL
    SELECT round_no + 1, id, community,
           coalesce(received / nullif(sum(received) OVER (PARTITION BY id), 0), 0)
    FROM (
        SELECT round_no, neighbor AS id, community, sum(membership) AS received
        FROM diffused JOIN arcs USING (id) WHERE round_no < 10 GROUP BY 1, 2, 3
    )
)
SELECT id, community, membership FROM diffused WHERE round_no = 10
"""

OVERLAPPING_COMMUNITIES = f"""
WITH members AS (FROM ({DIFFUSE_MEMBERSHIP}) WHERE round(membership, 9) >= 0.25)
SELECT a::INT AS community_a, b::INT AS community_b,
       (SELECT count(*) FROM members x JOIN members y USING (id)
        WHERE x.community = a AND y.community = b) AS vertices
FROM (SELECT range AS a, unnest(range(range, 5)) AS b FROM range(5))
"""
