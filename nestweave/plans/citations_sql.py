"""DuckDB SQL equivalents of the queries in :mod:`nestweave.plans.citations`."""

CITATION_RECORDS = """
members AS (
    SELECT line_id, arg_max(value, id) FILTER (key = 'paper') AS paper,
           coalesce(arg_max(value, id) FILTER (key = 'reference'), 'null') AS reference
    FROM citation_lines, json_each(CASE WHEN json_valid(line) THEN line END)
    GROUP BY line_id
),
typed AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(paper::TEXT, '-?[0-9]+')
                THEN try_cast(paper::TEXT AS BIGINT) END AS paper,
           CASE WHEN reference::TEXT = 'null' THEN []
                WHEN regexp_full_match(reference::TEXT, '[[][-0-9,]*[]]')
                THEN try_cast(reference::TEXT AS BIGINT[]) END AS reference
    FROM members
),
records AS (
    SELECT line_id, fetched_at, paper IS NOT NULL AS valid, paper, reference
    FROM citation_lines LEFT JOIN (
        FROM typed WHERE paper IS NOT NULL AND list_count(reference) = len(reference)
    ) USING (line_id)
),
mentions AS (SELECT paper AS src, unnest(reference) AS dst, fetched_at FROM records WHERE valid)"""

WEIGHTS = """
papers AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
weights AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY dst) AS weight FROM edges)"""

CITATIONS = f"""
edges AS (SELECT DISTINCT src, dst FROM citation_links WHERE src IS NOT NULL AND dst IS NOT NULL),
{WEIGHTS}"""

READ_CITATION_RECORDS = f"""
WITH {CITATION_RECORDS}
SELECT line_id, valid, paper, len(reference) AS reference_count,
       CASE WHEN valid THEN coalesce(array_to_string(reference, ','), '') END AS reference_ids
FROM records
"""

LOAD_CITATION_GRAPH = f"""
WITH {CITATION_RECORDS}
SELECT DISTINCT paper, dst AS cited
FROM (SELECT paper FROM records WHERE valid UNION SELECT dst FROM mentions)
LEFT JOIN mentions ON src = paper
"""

UPSERT_CITATION_GRAPH = f"""
WITH {CITATION_RECORDS}, {CITATIONS},
old_ids AS (SELECT src AS id FROM citation_links UNION SELECT dst FROM citation_links),
ids AS (FROM old_ids UNION SELECT paper FROM records UNION SELECT dst FROM mentions),
merged AS (FROM edges UNION SELECT src, dst FROM mentions)
SELECT id, NOT EXISTS (FROM old_ids WHERE old_ids.id = ids.id) AS is_new,
       (SELECT count(*) FROM merged WHERE src = id) AS cites,
       (SELECT count(*) FROM merged WHERE dst = id) AS cited_by,
       (SELECT count(*) FROM (FROM merged EXCEPT FROM edges) WHERE src = id) AS new_cites
FROM ids WHERE id IS NOT NULL
"""

CITATION_ADJACENCY_LIST = f"""
WITH {CITATIONS}
SELECT src AS node, count(*) AS out_degree, string_agg(dst::TEXT, ',' ORDER BY dst) AS neighbors
FROM edges GROUP BY src
"""

CITATION_IN_DEGREES = f"""
WITH {CITATIONS}
SELECT dst AS paper, count(*) AS in_degree FROM edges GROUP BY dst
"""

CITATION_PAPER_NUMBERS = f"""
WITH {CITATIONS}
SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM papers
"""

CITATION_ADJACENCY_MATRIX = f"""
WITH {CITATIONS}, numbers AS ({CITATION_PAPER_NUMBERS})
SELECT src, dst, s.number AS i, d.number AS j, 1::DOUBLE AS value
FROM edges JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst
"""

TRANSITION_WEIGHTS = f"WITH {CITATIONS} SELECT src, dst, weight FROM weights"

COCITATION_MATRIX = f"""
WITH {CITATIONS}
SELECT x.dst AS i, y.dst AS j, count(*) AS citers
FROM edges x JOIN edges y USING (src) GROUP BY ALL
"""

SPARSE_MATRIX_PRODUCT = f"""
WITH {CITATIONS}
SELECT x.src AS i, y.dst AS j, sum(x.weight * y.weight) AS value
FROM weights x JOIN weights y ON x.dst = y.src GROUP BY ALL
"""

SPARSE_MATRIX_ADD_TRANSPOSE = f"""
WITH {CITATIONS}
SELECT coalesce(x.src, y.dst) AS i, coalesce(x.dst, y.src) AS j,
       coalesce(x.weight, 0) + coalesce(y.weight, 0) AS total,
       coalesce(x.weight, 0) - coalesce(y.weight, 0) AS difference
FROM weights x FULL JOIN weights y ON x.src = y.dst AND x.dst = y.src
"""

SPARSE_MATRIX_SCALE_DIAGONAL = f"""
WITH {CITATIONS}
SELECT src AS i, dst AS j, 0.9 * weight AS value FROM weights WHERE src <> dst
UNION ALL
SELECT id, id, 1 FROM papers
"""
