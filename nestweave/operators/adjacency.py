"""Iterative message passing between neighbours without reshuffling the edges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, size

from nestweave.frames import estimate_size_bytes
from nestweave.operators.graph import symmetrize_edges
from nestweave.operators.nesting import CHUNK_COLUMN, pack
from nestweave.operators.skew import HotKeys, get_shuffle_partitions

_INPUT_BYTES_PER_PARTITION = 16 << 20


class Adjacency:
    """Adjacency lists of an undirected graph, cached for the duration of a ``with`` block.

    The lists are partitioned and sorted by vertex once, so each iteration shuffles only vertex
    values and pre-aggregated messages. Lists are split into bounded chunks, and a hub's chunks are
    spread across several partitions. Spark recomputes cached partitions if an executor is lost.

    With ``backwards``, messages are sent only from ``dst`` to ``src``.
    """

    def __init__(self, edges: DataFrame, backwards: bool = False):
        arcs = edges.select("dst", "src") if backwards else symmetrize_edges(edges)
        arcs = arcs.toDF("id", "neighbor")
        self._hubs = HotKeys.find(arcs, "id")
        self._keys = ["id", *self._hubs.columns]
        self._partitions = _partitions(edges)
        partitioned_arcs = self._hubs.scatter(arcs, "id").repartition(
            self._partitions, *self._keys
        )
        neighbor_lists = pack(
            partitioned_arcs, self._keys, "neighbor", "neighbors"
        ).drop(CHUNK_COLUMN)
        self._lists = neighbor_lists.sortWithinPartitions(self._keys)

    def __enter__(self) -> Adjacency:
        self._lists.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._lists.unpersist()

    def degrees(self) -> DataFrame:
        """Return ``(id, degree)`` for every vertex."""
        return self._lists.groupBy("id").agg(F.sum(size("neighbors")).alias("degree"))

    def vertices(self) -> DataFrame:
        """Return the ``id`` of every vertex."""
        return self._lists.select("id").distinct()

    def send(self, values: DataFrame, to_self: bool = False) -> DataFrame:
        """Send each vertex's row to its neighbours, once per edge endpoint; ``id`` is the receiver.

        With ``to_self``, a vertex also receives its own row, possibly more than once, which is safe
        for idempotent aggregations such as min or set union.
        """
        receivers = (
            array_append("neighbors", col("id")) if to_self else col("neighbors")
        )
        replicated = self._hubs.replicate(values, "id")
        if self._partitions != get_shuffle_partitions(values):
            # Otherwise Spark would shuffle the lists to match the values' higher partition count.
            replicated = replicated.repartition(self._partitions, *self._keys)
        senders = self._lists.hint("merge").join(replicated, self._keys)
        return senders.select(
            explode(receivers).alias("id"), *values.drop("id").columns
        )


def _partitions(edges: DataFrame) -> int:
    """Choose a partition count from cores and input size, capped at the shuffle partition count."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    partitions_by_size = math.ceil(
        estimate_size_bytes(edges) / _INPUT_BYTES_PER_PARTITION
    )
    return min(max(cores, partitions_by_size), get_shuffle_partitions(edges))
