"""Relational division: finding the candidates that have every required item.

To avoid a cross join of candidates and required items, each candidate's matches are counted and
compared with the number of required items.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch


def count_required_matches(
    candidate_items: DataFrame, required: DataFrame, item_col: str, count_col: str
) -> DataFrame:
    """Count distinct required items, grouped by both tables' other columns, omitting zero counts."""
    matched = lookup_join(
        candidate_items, scratch.materialize_if_large(required, "required"), item_col
    ).distinct()
    return matched.groupBy(matched.drop(item_col).columns).agg(
        count("*").alias(count_col)
    )


def relational_divide(
    candidates: DataFrame, candidate_items: DataFrame, required: DataFrame
) -> DataFrame:
    """Return the ``candidates`` with every ``required`` item, or all if ``required`` is empty.

    ``candidates`` and ``required`` have one column each, and ``candidate_items`` has both columns.
    """
    (candidate_col,), (item_col,) = candidates.columns, required.columns
    required = required.distinct()
    match_counts = candidates.join(
        count_required_matches(candidate_items, required, item_col, "held"),
        candidate_col,
        "left",
    )
    required_count = required.agg(count("*")).scalar()
    return match_counts.where(coalesce("held", lit(0)) == required_count).select(
        candidate_col
    )
