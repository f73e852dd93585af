"""Schemas for the input tables and the document collections derived from them."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLES = {
    "department": _build_schema(id=_ID, name=_TEXT),
    "student": _build_schema(roll_no=_ID, name=_TEXT, dept_id=_ID),
    "instructor": _build_schema(id=_ID, name=_TEXT, dept_id=_ID),
    "course": _build_schema(
        code=_TEXT,
        name=_TEXT,
        dept_id=_ID,
        instructor_id=_ID,
        semester=_TEXT,
        is_core=_FLAG,
    ),
    "enrollment": _build_schema(roll_no=_ID, course_id=_TEXT, semester=_TEXT),
    "instructor_updates": _build_schema(
        update_id=_ID, id=_ID, name=_TEXT, dept_id=_ID, updated_at=_TIME
    ),
    "citation_links": _build_schema(src=_ID, dst=_ID),
    "citation_lines": _build_schema(line_id=_ID, fetched_at=_TIME, line=_TEXT),
    "social_edges": _build_schema(src=_ID, dst=_ID),
    "edge_lines": _build_schema(
        file_name=_TEXT, line_no=_ID, has_header=_FLAG, fetched_at=_TIME, line=_TEXT
    ),
    "developer": _build_schema(
        id=_ID,
        handle=_TEXT,
        is_ml=_FLAG,
        features=ArrayType(IntegerType()),
        affinity=ArrayType(FloatType()),
    ),
}

# Schemas of the documents produced by migrating the academic tables.
COLLECTIONS = {
    "departments": TABLES["department"],
    "students": TABLES["student"],
    "instructors": _build_schema(
        id=_ID,
        name=_TEXT,
        dept_id=_ID,
        courses=ArrayType(_build_schema(code=_TEXT, semester=_TEXT)),
    ),
    "courses": _build_schema(
        code=_TEXT,
        name=_TEXT,
        dept_id=_ID,
        is_core=_FLAG,
        enrollments=ArrayType(_build_schema(roll_no=_ID, semester=_TEXT)),
    ),
}
