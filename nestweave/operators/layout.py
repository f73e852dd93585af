"""2D layout for visualizing the community structure of large graphs.

Communities are laid out along a space-filling curve (after Muelder and Ma, 2008). This requires one
distributed sort, whereas a force-directed layout would require hundreds of iterations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    cos,
    count,
    desc,
    getbit,
    lit,
    log2,
    sin,
    sqrt,
)

from nestweave.functions.vectors import column_sum
from nestweave.operators.graph import ENDPOINT_COLUMNS, degrees
from nestweave.operators.merging import admit, merge_applications
from nestweave.operators.modularity import community_graph
from nestweave.operators.ranking import number_rows
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))
# A curve segment with this many cells per vertex always contains a square that fits the community.
_CELLS_PER_VERTEX = 8
_CURVE_BITS = 24


def community_layout(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the coordinates of every vertex as ``(id, label, x, y)``.

    Each community fills a disc whose area is proportional to its size, with its highest-degree
    vertices at the centre. Discs never overlap, vertex positions are unique, and closely linked
    communities are adjacent on the curve.
    """
    labels = labels.select("id", "label")
    community_edges = scratch.materialize(
        community_graph(edges, labels).toDF(*ENDPOINT_COLUMNS, "edges"), "communities"
    )
    merge_candidates = scratch.materialize(
        merge_applications(community_edges, edges.count()), "applied"
    )
    merge_targets = scratch.materialize(
        admit(merge_candidates).toDF("label", "host"), "hosts"
    )
    members = lookup_join(
        labels.join(degrees(edges), "id"), merge_targets, "label", "left", like=labels
    )
    order_by = [coalesce("host", "label"), "label", desc("degree"), "id"]
    indexed_vertices = number_rows(members, order_by, "number")
    with_centres = lookup_join(
        indexed_vertices, _compute_centres(indexed_vertices), "label"
    )
    member_index = col("number") - col("first")
    radius = sqrt(member_index) / 2
    angle = member_index * _GOLDEN_ANGLE
    return with_centres.select(
        "id",
        "label",
        (col("centre_x") + radius * cos(angle)).alias("x"),
        (col("centre_y") + radius * sin(angle)).alias("y"),
    )


def _compute_centres(indexed_vertices: DataFrame) -> DataFrame:
    """Return each community's ``first`` index and the centre of a square in its curve segment."""
    side_length = F.pow(lit(2), ceil(log2(count("*")) / 2))
    squares = indexed_vertices.groupBy("label").agg(
        F.min("number").alias("first"), side_length.alias("side")
    )
    area = (col("side") * col("side")).cast("long")
    squares = squares.withColumn(
        "corner", ceil(col("first") * _CELLS_PER_VERTEX / area) * area
    )
    x, y = (_decode_z_order(col("corner"), axis) + col("side") / 2 for axis in (0, 1))
    return squares.select("label", "first", x.alias("centre_x"), y.alias("centre_y"))


def _decode_z_order(position: Column, axis: int) -> Column:
    """Decode one coordinate of a Z-order position by deinterleaving its bits."""
    bits = (getbit(position, lit(2 * i + axis)) for i in range(_CURVE_BITS))
    return column_sum(bit * 2**i for i, bit in enumerate(bits))
