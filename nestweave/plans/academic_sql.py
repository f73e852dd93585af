"""DuckDB SQL equivalents of the queries in :mod:`nestweave.plans.academic`."""

COURSES = """
courses AS (
    SELECT code, name, dept_id, is_core,
           (SELECT count(*) FROM enrollment WHERE course_id = code) AS enrollment_count
    FROM course
    QUALIFY row_number() OVER (
        PARTITION BY code
        ORDER BY semester NULLS LAST, instructor_id NULLS LAST, name NULLS LAST,
                 dept_id NULLS LAST, is_core NULLS LAST
    ) = 1
)"""

COURSE_ROSTER = """
SELECT roll_no, name, dept_id, semester
FROM enrollment JOIN student USING (roll_no)
WHERE course_id = 'CSE101' AND course_id IN (SELECT code FROM course)
"""

SEMESTER_ENROLLMENTS = """
SELECT course_id AS code, roll_no, semester
FROM enrollment
WHERE course_id = 'CSE101' AND semester = '2024-1' AND course_id IN (SELECT code FROM course)
"""

AVERAGE_CLASS_SIZE = """
WITH offerings AS (
    SELECT instructor_id,
           (SELECT count(*) FROM enrollment e
            WHERE e.course_id = c.code AND e.semester = c.semester) AS size
    FROM course c
)
SELECT id AS instructor_id, count(size) AS offerings,
       coalesce(sum(size), 0)::BIGINT AS enrollments, avg(size) AS average_size
FROM instructor LEFT JOIN offerings ON id = offerings.instructor_id
GROUP BY id
"""

DEPARTMENT_COURSES = f"""
WITH {COURSES}
SELECT code, name FROM courses
WHERE dept_id = (SELECT min(id) FROM department WHERE name = 'CSE')
"""

STUDENTS_PER_DEPARTMENT = (
    "SELECT dept_id, count(*) AS students FROM student GROUP BY dept_id"
)

CORE_COURSES = f"""
WITH {COURSES}
SELECT code, dept_id FROM courses
WHERE is_core AND dept_id IN (SELECT id FROM department WHERE name = 'CSE')
"""

TAUGHT_ALL_CORE = f"""
SELECT id AS instructor_id
FROM instructor i
WHERE NOT EXISTS (
    SELECT code FROM ({CORE_COURSES})
    EXCEPT
    SELECT code FROM course WHERE course.instructor_id = i.id
)
"""

TOP_COURSES = f"""
WITH {COURSES}
SELECT row_number() OVER (ORDER BY enrollment_count DESC, code)::INT AS place,
       code, name, enrollment_count
FROM courses
QUALIFY place <= 10
"""

TOP_COURSES_PER_DEPARTMENT = f"""
WITH {COURSES}
SELECT dept_id,
       row_number() OVER (PARTITION BY dept_id ORDER BY enrollment_count DESC, code)::INT AS place,
       code, name, enrollment_count
FROM courses
QUALIFY place <= 10
"""

COURSE_CATALOG = f"""
WITH {COURSES},
counts AS (
    SELECT code, count(*) AS offerings, count(DISTINCT (name, dept_id, is_core)) AS versions
    FROM course GROUP BY code
)
SELECT code, name, dept_id, is_core, offerings, versions FROM courses JOIN counts USING (code)
"""

CLASS_SIZES = """
WITH classes AS (
    SELECT code, semester, count(*) AS offerings, count(DISTINCT instructor_id) AS instructors
    FROM course WHERE semester IS NOT NULL GROUP BY code, semester
)
SELECT c.*, count(e.course_id) AS enrollments, count(DISTINCT e.roll_no) AS students
FROM classes c LEFT JOIN enrollment e ON e.course_id = c.code AND e.semester = c.semester
GROUP BY ALL
"""

CORE_COVERAGE_BY_DEPARTMENT = f"""
WITH {COURSES},
core AS (
    SELECT code, dept_id, count(*) OVER (PARTITION BY dept_id) AS core_total
    FROM courses WHERE is_core AND dept_id IS NOT NULL
)
SELECT core.dept_id, instructor_id, count(DISTINCT code) AS core_taught, core_total,
       count(DISTINCT code) = core_total AS taught_all
FROM core JOIN course USING (code)
WHERE instructor_id IN (SELECT id FROM instructor)
GROUP BY core.dept_id, instructor_id, core_total
"""

STUDENTS_COMPLETED_CORE = f"""
WITH {COURSES},
counts AS (
    SELECT s.roll_no, s.dept_id, count(DISTINCT c.code) AS core_total,
           count(DISTINCT e.course_id) AS core_taken
    FROM student s
    LEFT JOIN courses c ON c.is_core AND c.dept_id = s.dept_id
    LEFT JOIN enrollment e ON e.roll_no = s.roll_no AND e.course_id = c.code
    GROUP BY ALL
)
SELECT *, core_total = core_taken AS completed FROM counts
"""

DEPARTMENT_SUMMARY = f"""
WITH {COURSES}
SELECT d.id AS dept_id, d.name AS dept_name,
       (SELECT count(*) FROM student s WHERE s.dept_id = d.id) AS students,
       (SELECT count(*) FROM instructor i WHERE i.dept_id = d.id) AS instructors,
       count(c.code) AS courses,
       count(*) FILTER (c.is_core) AS core_courses,
       coalesce(sum(c.enrollment_count), 0)::BIGINT AS enrollments
FROM department d LEFT JOIN courses c ON c.dept_id = d.id
GROUP BY d.id, d.name
"""
