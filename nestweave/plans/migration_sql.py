"""DuckDB SQL reference queries for :mod:`nestweave.plans.migration`."""

from nestweave.plans import academic_sql
from nestweave.plans.academic_sql import COURSES

MIGRATE_ACADEMIC_RECORDS = """
WITH lists AS (
    SELECT 'departments' AS collection, 0 AS length FROM department
    UNION ALL
    SELECT 'students', 0 FROM student
    UNION ALL
    SELECT 'instructors', (SELECT count(*) FROM course WHERE instructor_id = id) FROM instructor
    UNION ALL
    SELECT 'courses', (SELECT count(*) FROM enrollment WHERE course_id = code)
    FROM (SELECT DISTINCT code FROM course)
)
SELECT collection, count(length) AS documents, coalesce(sum(length), 0)::BIGINT AS entries,
       coalesce(max(length), 0) AS longest_list
FROM (VALUES ('departments'), ('students'), ('instructors'), ('courses')) AS names (collection)
LEFT JOIN lists USING (collection)
GROUP BY collection
"""

MIGRATE_AND_REPORT = f"""
SELECT report, id, code, name, dept_id, semester, place, offerings, total, average_size
FROM (
    SELECT 'course_roster' AS report, roll_no AS id, name, dept_id, semester
    FROM ({academic_sql.COURSE_ROSTER})
    UNION ALL BY NAME
    SELECT 'average_class_size' AS report, instructor_id AS id, offerings, enrollments AS total,
           average_size
    FROM ({academic_sql.AVERAGE_CLASS_SIZE})
    UNION ALL BY NAME
    SELECT 'department_courses' AS report, code, name FROM ({academic_sql.DEPARTMENT_COURSES})
    UNION ALL BY NAME
    SELECT 'students_per_department' AS report, dept_id, students AS total
    FROM ({academic_sql.STUDENTS_PER_DEPARTMENT})
    UNION ALL BY NAME
    SELECT 'taught_all_core' AS report, instructor_id AS id FROM ({academic_sql.TAUGHT_ALL_CORE})
    UNION ALL BY NAME
    SELECT 'top_courses' AS report, place, code, name, enrollment_count AS total
    FROM ({academic_sql.TOP_COURSES})
)
"""

MIGRATE_COURSE_DOCUMENTS = f"""
WITH {COURSES}
SELECT courses.*, roll_no, semester FROM courses LEFT JOIN enrollment ON course_id = code
"""

MIGRATE_INSTRUCTOR_DOCUMENTS = """
SELECT i.id, i.name, i.dept_id, count(code) OVER (PARTITION BY i.id) AS course_count, code, semester
FROM instructor i LEFT JOIN course ON instructor_id = i.id
"""

MIGRATE_STUDENT_DOCUMENTS = "SELECT roll_no, name, dept_id FROM student"

_LINK_AUDIT = """
SELECT '{0}.{1}' AS link, count(*) AS rows_checked, count(*) FILTER ({1} IS NULL) AS null_keys,
       count({1}) FILTER ({1} NOT IN (SELECT {3} FROM {2})) AS unknown_keys
FROM {0}
"""

MIGRATION_REFERENCE_AUDIT = "UNION ALL".join(
    [
        _LINK_AUDIT.format("student", "dept_id", "department", "id"),
        _LINK_AUDIT.format("instructor", "dept_id", "department", "id"),
        _LINK_AUDIT.format("course", "dept_id", "department", "id"),
        _LINK_AUDIT.format("course", "instructor_id", "instructor", "id"),
        _LINK_AUDIT.format("enrollment", "roll_no", "student", "roll_no"),
        _LINK_AUDIT.format("enrollment", "course_id", "course", "code"),
    ]
)

EXTRACT_COURSE_ENROLLMENTS = """
SELECT roll_no, course_id, semester FROM enrollment WHERE course_id = 'CSE101'
"""

READ_COLLECTION_INFERRED = """
SELECT i.id, i.name, i.dept_id, count(code) AS course_count, max(semester) AS last_semester
FROM instructor i LEFT JOIN course ON instructor_id = i.id
GROUP BY ALL
"""

FIND_DOCUMENTS_BY_KEY = """
SELECT id, name, dept_id FROM instructor WHERE id IN (SELECT id FROM instructor_updates)
"""

UPDATED_INSTRUCTORS = """
updated AS (
    SELECT id,
           coalesce(last(u.name ORDER BY updated_at, update_id) FILTER (u.name IS NOT NULL),
                    i.name) AS name,
           coalesce(last(u.dept_id ORDER BY updated_at, update_id) FILTER (u.dept_id IS NOT NULL),
                    i.dept_id) AS dept_id,
           count(DISTINCT update_id) AS updates,
           max(updated_at) AS last_updated_at
    FROM instructor i LEFT JOIN instructor_updates u USING (id)
    GROUP BY id, i.name, i.dept_id
)"""

UPDATE_INSTRUCTOR_DOCUMENTS = f"""
WITH {UPDATED_INSTRUCTORS}
SELECT id, name, dept_id, updates FROM updated
"""

APPEND_SEMESTER_OFFERINGS = """
SELECT id, count(code) FILTER (semester IS DISTINCT FROM '2024-2') AS entries_before,
       count(code) AS entries_after, count(DISTINCT code) AS distinct_codes
FROM instructor LEFT JOIN course ON instructor_id = id
GROUP BY id
"""

UPSERT_COURSE_DOCUMENTS = """
WITH documents AS (
    SELECT code, bool_and(semester IS NOT DISTINCT FROM '2024-2') AS is_new
    FROM course GROUP BY code
)
SELECT code, is_new,
       count(course_id) FILTER (semester IS DISTINCT FROM '2024-2') AS entries_before,
       count(course_id) AS entries_after, count(DISTINCT roll_no) AS students
FROM documents LEFT JOIN enrollment ON course_id = code AND (NOT is_new OR semester = '2024-2')
GROUP BY code, is_new
"""

EXPORT_ALL_ROSTERS = """
SELECT course_id AS code, semester, roll_no, name, dept_id
FROM enrollment JOIN student USING (roll_no)
WHERE course_id IN (SELECT code FROM course)
"""

STUDENT_TRANSCRIPTS = f"""
WITH {COURSES},
taken AS (SELECT roll_no, code, is_core, semester FROM enrollment JOIN courses ON course_id = code)
SELECT roll_no, count(code) AS entries, count(DISTINCT code) AS courses,
       count(DISTINCT code) FILTER (is_core) AS core_courses,
       min(semester) AS first_semester, max(semester) AS last_semester
FROM student LEFT JOIN taken USING (roll_no)
GROUP BY roll_no
"""
