"""DuckDB SQL reference queries for :mod:`nestweave.plans.social`."""

EDGE_RECORDS = """
fields AS (
    SELECT l.file_name, l.line_no, l.has_header, l.fetched_at, string_split(l.line, ',') AS parts,
           string_split(h.line, ',') AS names,
           parts[if(l.has_header, list_position(names, 'src'), 1)] AS src_text,
           parts[if(l.has_header, list_position(names, 'dst'), 2)] AS dst_text
    FROM edge_lines l
    LEFT JOIN edge_lines h ON h.file_name = l.file_name AND h.has_header AND h.line_no = 1
    WHERE NOT (l.has_header AND l.line_no = 1)
),
edge_records AS (
    SELECT file_name, line_no, has_header, fetched_at,
           try_cast(src_text AS BIGINT) IS NOT NULL AND regexp_full_match(src_text, '[+-]?[0-9]+')
           AND try_cast(dst_text AS BIGINT) IS NOT NULL
           AND regexp_full_match(dst_text, '[+-]?[0-9]+') AS valid,
           CASE WHEN valid THEN try_cast(src_text AS BIGINT) END AS src,
           CASE WHEN valid THEN try_cast(dst_text AS BIGINT) END AS dst
    FROM fields
)"""

ARCS = """
arcs AS (SELECT src AS id, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges)"""

FOLLOWS = f"""
edges AS (SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
{ARCS}"""

COMPONENTS = """
components (id, component) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM arcs
    UNION ALL
    SELECT arcs.neighbor, min(lowered.component)
    FROM components lowered
    JOIN arcs ON arcs.id = lowered.id
    JOIN recurring.components known ON known.id = arcs.neighbor
    WHERE lowered.component < known.component
    GROUP BY arcs.neighbor
)"""

READ_EDGES_WITH_HEADER = f"""
WITH {EDGE_RECORDS}
SELECT file_name, line_no, valid, src, dst FROM edge_records WHERE has_header
"""

READ_EDGES_HEADERLESS = f"""
WITH {EDGE_RECORDS}
SELECT src, dst, 1::DOUBLE AS weight FROM edge_records WHERE valid AND NOT has_header
"""

MERGE_SOCIAL_CRAWLS = f"""
WITH {EDGE_RECORDS}, {FOLLOWS},
seen AS (
    SELECT src AS a, dst AS b, false AS is_new FROM edges
    UNION ALL
    SELECT src, dst, true FROM edge_records WHERE valid
)
SELECT least(a, b) AS src, greatest(a, b) AS dst, bool_and(is_new) AS is_new FROM seen GROUP BY ALL
"""

VERTEX_DEGREES = f"WITH {FOLLOWS} SELECT id, count(*) AS degree FROM arcs GROUP BY id"

EDGE_TRIPLETS = """
SELECT src, dst, s.handle AS src_handle, s.is_ml AS src_is_ml,
       d.handle AS dst_handle, d.is_ml AS dst_is_ml
FROM social_edges JOIN developer s ON s.id = src JOIN developer d ON d.id = dst
"""

AGGREGATE_NEIGHBORS = f"""
WITH {FOLLOWS}
SELECT arcs.id, count(*) AS messages, count(*) FILTER (is_ml) AS ml_messages,
       ml_messages / messages AS ml_share
FROM arcs JOIN developer ON developer.id = neighbor
WHERE is_ml IS NOT NULL GROUP BY arcs.id
"""

UPDATE_VERTICES_FROM_MESSAGES = f"""
WITH majorities AS (
    SELECT id, ml_share > 0.5 AS majority FROM ({AGGREGATE_NEIGHBORS}) WHERE ml_share <> 0.5
)
SELECT id, coalesce(d.is_ml, majority) AS is_ml, d.is_ml IS NULL AND majority IS NOT NULL AS filled
FROM developer d LEFT JOIN majorities USING (id)
"""

INDUCED_SUBGRAPH = """
WITH members AS (SELECT id FROM developer WHERE is_ml)
SELECT src, dst FROM social_edges WHERE src IN (FROM members) AND dst IN (FROM members)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {FOLLOWS}, {COMPONENTS}
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM components
"""

SOCIAL_GRAPH_PROFILE = """
WITH pairs AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM social_edges WHERE src <> dst
),
degrees AS (SELECT count(*) AS degree FROM (SELECT unnest([a, b]) AS id FROM pairs) GROUP BY id),
counts AS (
    SELECT count(*) AS vertices, (SELECT count(*) FROM pairs) AS edges,
           coalesce(max(degree), 0) AS max_degree,
           (SELECT count(*) FROM pairs x JOIN pairs y ON y.a = x.b
            JOIN pairs z ON z.a = x.a AND z.b = y.b) AS triangles,
           sum(degree * (degree - 1) / 2) AS wedges
    FROM degrees
)
SELECT vertices, edges, max_degree, triangles,
       2 * edges / nullif(vertices * (vertices - 1), 0) AS density,
       3 * triangles / nullif(wedges, 0) AS transitivity
FROM counts
"""
