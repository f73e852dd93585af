"""Streaming jobs that maintain enrollment counts and instructor documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from nestweave.jobs.academic import instructor_changes
from nestweave.operators.documents import check_foreign_key
from nestweave.sources.running import BatchChanges, IncrementalAggregate
from nestweave.sources.store import Store
from nestweave.streaming.sink import write_stream_to_store

ENROLLMENT_COUNTS = IncrementalAggregate(
    "enrollment_counts",
    "code STRING, semester STRING, enrollments BIGINT",
    {"enrollments": F.sum},
)


def count_enrollments(
    enrollment: DataFrame, location: str, course: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ENROLLMENT_COUNTS``; rows with a null or unknown course go to ``unmatched``."""

    def compute_changes(store: Store, batch: DataFrame) -> BatchChanges:
        validated = check_foreign_key(batch, "course_id", course.select("code"))
        is_valid = isnull("problem")
        valid_enrollments = validated.where(is_valid).select(
            col("course_id").alias("code"), "semester", lit(1).alias("enrollments")
        )
        return ENROLLMENT_COUNTS.add(
            store, valid_enrollments, unmatched=validated.where(~is_valid)
        )

    return write_stream_to_store(
        enrollment, location, "enrollments", compute_changes, every
    )


def apply_instructor_updates(
    updates: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Update the stored ``instructors``. A late update never overwrites a newer value."""
    return write_stream_to_store(
        updates, location, "instructor_updates", instructor_changes, every
    )
