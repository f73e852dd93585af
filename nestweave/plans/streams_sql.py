"""DuckDB SQL reference queries for :mod:`nestweave.plans.streams`, run over the full tables."""

from nestweave.plans.citations_sql import CITATION_RECORDS
from nestweave.plans.migration_sql import UPDATED_INSTRUCTORS
from nestweave.plans.social_sql import COMPONENTS, EDGE_RECORDS, FOLLOWS

STREAM_CITATION_UPSERT = f"""
WITH {CITATION_RECORDS}
SELECT src, dst, min(fetched_at) AS first_fetched_at FROM mentions GROUP BY src, dst
"""

STREAM_CITATION_FEED_HEALTH = f"""
WITH {CITATION_RECORDS}
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS line_count,
       count(*) FILTER (NOT valid) AS rejected, coalesce(sum(len(reference)), 0)::BIGINT AS mentions
FROM records GROUP BY fetch_date
"""

STREAM_COURSE_ENROLLMENTS = """
SELECT course_id AS code, semester, count(*) AS enrollments
FROM enrollment WHERE course_id IN (SELECT code FROM course) GROUP BY ALL
"""

STREAM_INSTRUCTOR_UPDATES = f"""
WITH {UPDATED_INSTRUCTORS}
SELECT id, name, dept_id, last_updated_at FROM updated
"""

STREAM_VERTEX_DEGREES = f"""
WITH {EDGE_RECORDS}
SELECT id, count(*) AS degree, max(fetched_at) AS last_fetched_at
FROM (SELECT unnest([src, dst]) AS id, fetched_at FROM edge_records WHERE valid AND NOT has_header)
GROUP BY id
"""

STREAM_CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {FOLLOWS}, {COMPONENTS}
SELECT component, count(DISTINCT id) AS vertices, count(*) // 2 AS edges
FROM arcs JOIN components USING (id) GROUP BY component
"""
