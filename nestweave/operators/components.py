"""Connected components by randomised contraction (after Boegeholz, Brand and Todor, 2020).

Each level groups every vertex with a nearby one and contracts each group to a single vertex. This
removes a constant fraction of the vertices per level, so the number of levels is logarithmic in
the size of the graph, regardless of its diameter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when, xxhash64

from nestweave.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    simple_edges,
    triplets,
)
from nestweave.operators.skew import HotKeys, lookup_join
from nestweave.sources import scratch

# Number of additional pointers to follow per level.
_POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)``, labelling each component by its smallest id."""
    return label_components(find_connected_groups(edges))


def find_connected_groups(edges: DataFrame) -> DataFrame:
    """Return ``(id, group)``, where ``group`` is an arbitrary representative of the component."""
    levels, remaining = [], None
    while remaining is None or remaining.rows:
        levels.append(_assign_groups(edges))
        contracted = simple_edges(relabel_edges(edges, levels[-1]))
        remaining = scratch.save(contracted, "contracted", replaces=remaining)
        edges = remaining.table
    return resolve_groups(levels)


def relabel_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each endpoint to its group in ``(id, group)``, leaving unmatched endpoints unchanged."""
    endpoint_exprs = {
        endpoint: coalesce(f"{endpoint}_group", endpoint)
        for endpoint in ENDPOINT_COLUMNS
    }
    return (
        triplets(groups, edges, "left")
        .withColumns(endpoint_exprs)
        .select(edges.columns)
    )


def resolve_groups(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level id to its final group. Each level merges the previous level's groups.

    A group missing from the next level is final. The smaller, later levels are combined first, so
    the full table is joined only once.
    """
    resolved = levels[-1]
    for num_joins, level in enumerate(reversed(levels[:-1])):
        if num_joins and num_joins % scratch.STEPS_PER_SAVE == 0:
            resolved = scratch.materialize(resolved, "groups")
        joined = lookup_join(level, resolved.toDF("group", "last"), "group", "left")
        resolved = joined.select("id", coalesce("last", "group").alias("group"))
    return resolved


def label_components(groups: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` using each group's smallest id and its size."""
    groups = scratch.materialize(groups, "groups")
    components = groups.groupBy("group").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(groups, components, "group").select(
        "id", "component", "component_size"
    )


def _assign_groups(edges: DataFrame) -> DataFrame:
    """Point each vertex at its lowest-ranked neighbour and follow the pointers to assign a group.

    Every pointer chain ends in a 2-cycle, whose lower-ranked vertex is the group id. Ranks are
    hashes, so the ordering of vertex ids cannot slow down contraction.
    """
    min_neighbor = min_by("neighbor", xxhash64("neighbor")).alias("via")
    with scratch.temporary(
        symmetrize_edges(edges).groupBy("id").agg(min_neighbor), "hooks"
    ) as pointers:
        hot_keys = HotKeys.find(pointers, "via")
        # Track each walk's last two vertices. Hops are prepended, so the hot keys do not change.
        walks = pointers.select("id", "id", "via").toDF("id", "before", "last")
        for _ in range(_POINTER_JUMPS):
            extended_walks = hot_keys.join(
                pointers, walks.withColumnRenamed("id", "via"), ["via"], "inner"
            )
            walks = extended_walks.drop("via")
        before_ranks_lower = xxhash64("before") < xxhash64("last")
        group = when(before_ranks_lower, col("before")).otherwise(col("last"))
        return scratch.materialize(walks.select("id", group.alias("group")), "groups")
