"""Vector message passing over a graph stored as one cached row of arcs per region.

Spark distributes the arcs across the partitions of ``Regions`` and shuffles messages between them.
Tasks only index and sum arrays, so a superstep never sorts, groups or spills arcs. Edges are
undirected, so adjacent regions both know their boundary vertices and messages can omit vertex ids.
Edges are shuffled in compressed bundles, so loading also avoids sorting one row per arc.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type

from nestweave.frames import fits_broadcast
from nestweave.operators.graph import ENDPOINT_COLUMNS, vertices_from_edges
from nestweave.operators.regions import REGION, Regions
from nestweave.sources import scratch

# After this many rounds, most edges of a social graph fall within a community.
_LABEL_PROPAGATION_ROUNDS = 5
# Short labels are cheap to shuffle, and a collision only puts two communities in the same region.
_LABEL_SPACE_SIZE = 2**24
_CHECKPOINT_INTERVAL = 12
_EDGES_PER_BATCH = 1_000_000
_HOME_REGION_COLUMNS = ("src_home", "dst_home")
_INDEX_FIELDS = ("home", "receiver", "sender", "outgoing", "bounds")
_EDGE_BUNDLE_SCHEMA = f"{REGION} INT, edges BINARY"
_MESSAGE_SCHEMA = f"{REGION} INT, origin INT, size BIGINT, body BINARY"
# Sentinel home region for hubs: each region sums a hub's partial values from all regions.
_ALL_REGIONS = -1

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def close_blocks(edges: DataFrame) -> Iterator[tuple[GraphBlocks, DataFrame]]:
    """Yield blocks that co-locate neighbours, and the ``(id, region)`` of every vertex.

    Labels are much cheaper to shuffle than vectors, so a few rounds of label propagation choose the
    partitioning first. The partitioning never affects results.
    """
    regions = Regions(edges, small_hubs=True)
    graph = GraphBlocks.drawn(regions, edges)
    try:
        if fits_broadcast(edges, share=1 / 4):
            assignments = vertices_from_edges(edges).withColumn(
                REGION, regions.drawn("id")
            )
        else:
            assignments = regions.homes_of(graph.groups(_LABEL_PROPAGATION_ROUNDS))
            initial_graph, graph = graph, graph.moved(assignments)
            initial_graph.table.unpersist()
        yield graph, assignments
    finally:
        graph.table.unpersist()


class GraphBlocks:
    """A cached table with the arcs of one region in each row."""

    def __init__(self, regions: Regions, hubs: pa.Array, bundles: DataFrame):
        self._regions, self._hubs = regions, hubs
        self._ids = regions.arcs.schema["id"].dataType.simpleString()
        pack = partial(_pack_block, hubs=hubs, count=regions.count)
        self._without_arcs = pack(0, hubs[:0], hubs[:0], pa.array([], pa.int32()))
        index_schema = ", ".join(f"{name} BINARY" for name in _INDEX_FIELDS)

        @arrow_udf(f"ids ARRAY<{self._ids}>, {index_schema}")
        def pack_region(region: pa.Array, edges: pa.Array) -> pa.Scalar:
            return pack(region[0].as_py(), *_deserialize_edge_bundles(edges, hubs))

        block = pack_region(REGION, "edges").alias("block")
        self.table = (
            regions.placed(bundles).groupBy(REGION).agg(block).select(REGION, "block.*")
        )
        # Spark only knows a cached table's partitioning once it is materialised. Cache on disk
        # because tasks need the heap for their untracked copies of these large rows.
        self.table.persist(StorageLevel.DISK_ONLY).count()

    @classmethod
    def drawn(cls, regions: Regions, edges: DataFrame) -> GraphBlocks:
        """Build blocks with each vertex assigned to the default region for its id."""
        id_type = regions.arcs.schema["id"].dataType
        hubs = pa.array(regions.hubs, to_arrow_type(id_type))
        endpoints = [col(endpoint).cast(id_type) for endpoint in ENDPOINT_COLUMNS]
        assigned_edges = edges.select(*endpoints, *map(regions.drawn, endpoints)).toDF(
            *ENDPOINT_COLUMNS, *_HOME_REGION_COLUMNS
        )
        return cls(
            regions,
            hubs,
            assigned_edges.mapInArrow(
                partial(_partition_edge_batches, hubs=hubs), _EDGE_BUNDLE_SCHEMA
            ),
        )

    def groups(self, num_rounds: int) -> DataFrame:
        """Return ``(id, label, degree)`` by label propagation. High-degree vertices do not vote."""
        messages = self._step(
            None, partial(_initialize_labels, most=self._regions.edge_ends**0.5)
        )
        for _ in range(num_rounds - 1):
            messages = self._step(
                messages,
                lambda block, incoming: block.parcels(
                    _majority_labels(block, incoming)
                ),
            )
        labels = self._step(
            messages, _assign_groups, f"id {self._ids}, label INT, degree BIGINT"
        )
        return scratch.materialize(labels, "labels")

    def moved(self, assignments: DataFrame) -> GraphBlocks:
        """Repartition the graph by ``assignments``. Only valid for blocks built by ``drawn``."""
        target_regions = assignments.select("id", col(REGION).alias("home"))
        messages = self._step(
            target_regions,
            lambda block, rows: block.parcels(block.given(rows, ["home"])),
        )
        hubs = self._hubs
        bundles = self._step(
            messages,
            lambda *args: _serialize_edge_bundles(_edges_with_regions(*args), hubs),
            _EDGE_BUNDLE_SCHEMA,
        )
        return GraphBlocks(self._regions, hubs, bundles)

    def diffused(
        self, initial_vectors: DataFrame, names: Sequence[str], num_steps: int
    ) -> DataFrame:
        """Replace each vector with the normalised sum of its neighbours', for one or more steps.

        ``initial_vectors`` has the ``region``, ``id`` and named double columns of every vertex. The
        final sums are not normalised, and each hub has one row of partial sums per region.
        """
        width = len(names)
        messages = self._step(
            initial_vectors, lambda block, rows: block.parcels(block.given(rows, names))
        )
        for step in range(1, num_steps):
            messages = self._step(
                messages, partial(_propagate_sums, width=width, first=step == 1)
            )
            if step % _CHECKPOINT_INTERVAL == 0:
                messages = scratch.materialize(messages, "parcels")
        partial_sums = self._step(
            messages,
            partial(_sums_to_table, names=names, first=num_steps == 1),
            ", ".join(
                [f"id ARRAY<{self._ids}>", *(f"{name} ARRAY<DOUBLE>" for name in names)]
            ),
        )
        return partial_sums.select(inline(arrays_zip("id", *names)))

    def total(self, sums: DataFrame) -> DataFrame:
        """Aggregate partial sums into one row per vertex. Only hub rows are shuffled."""
        is_hub = self._regions.is_hub("id")
        sum_exprs = [F.sum(name).alias(name) for name in sums.drop("id").columns]
        return sums.where(~is_hub).unionByName(
            sums.where(is_hub).groupBy("id").agg(*sum_exprs)
        )

    def _step(
        self,
        df: DataFrame | None,
        func: Callable[[_Block, pa.Table], pa.Table],
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Partition ``df`` by region and apply ``func`` to each block and its incoming rows."""
        if df is None:
            region_ids = self.table.sparkSession.range(self._regions.count)
            df = region_ids.select(col("id").cast("int").alias(REGION))
        needs_ids = "id" in df.columns or schema != _MESSAGE_SCHEMA
        table = self.table if needs_ids else self.table.drop("ids")
        empty_block = self._without_arcs

        def process_block(key, block_rows, incoming):
            fields = (
                {name: block_rows[name][0] for name in block_rows.column_names}
                if block_rows
                else empty_block
            )
            return func(_Block(key[0].as_py(), fields), incoming)

        grouped_input = self._regions.placed(df).groupBy(REGION)
        return (
            table.groupBy(REGION)
            .cogroup(grouped_input)
            .applyInArrow(process_block, schema)
        )


class _Block:
    """A region's arcs. Its vertices and their neighbours are indexed by home region, then by id."""

    def __init__(self, region: int, fields: Mapping[str, pa.Scalar]):
        self.region = region
        self.ids = fields["ids"].values if "ids" in fields else None
        self.home, self.receiver, self.sender, self.outgoing, self.bounds = (
            np.frombuffer(fields[name].as_buffer(), np.int32) for name in _INDEX_FIELDS
        )
        self.size, self.hubs = len(self.home), np.count_nonzero(
            self.home == _ALL_REGIONS
        )

    def given(self, rows: pa.Table, names: Sequence[str]) -> np.ndarray:
        """Sum the named columns by ``id`` into an array with one row per vertex."""
        columns = np.column_stack([rows[name].to_numpy() for name in names])
        values = np.zeros((self.size, len(names)), columns.dtype)
        np.add.at(values, pc.index_in(rows["id"], self.ids).to_numpy(), columns)
        return values

    def parcels(self, values: np.ndarray) -> pa.Table:
        """Build each destination's message: partial hub values, then the vertex values it needs."""
        indices_by_region = np.split(self.outgoing, self.bounds)
        regions = [
            target
            for target, indices in enumerate(indices_by_region)
            if self.hubs or len(indices)
        ]
        payloads = [
            np.concatenate([values[: self.hubs], values[indices_by_region[target]]])
            for target in regions
        ]
        return pa.table(
            {
                REGION: pa.array(regions, pa.int32()),
                "origin": np.full(len(regions), self.region, np.int32),
                "size": pa.array([payload.nbytes for payload in payloads], pa.int64()),
                "body": pa.array(map(_compress_array, payloads), pa.binary()),
            }
        )

    def opened(self, parcels: pa.Table, dtype: type, width: int = 1) -> np.ndarray:
        """Decode this region's incoming messages into an array with one row per vertex."""
        hub_values = np.zeros((self.hubs, width), dtype)
        non_hub_values = []
        parcels = parcels.sort_by("origin")
        for body, size in zip(parcels["body"], parcels["size"]):
            values = _decompress_array(body.as_buffer(), size.as_py(), dtype).reshape(
                -1, width
            )
            hub_values += values[: self.hubs]
            non_hub_values.append(values[self.hubs :])
        return np.concatenate([hub_values, *non_hub_values]).reshape(self.size, width)


def _compress_array(values: np.ndarray) -> bytes:
    """Compress losslessly, byte-shuffling first because the high-order bytes tend to be similar."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_array(body: pa.Buffer, size: int, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(body, size, "zstd"), np.uint8)
    return np.column_stack(np.split(byte_planes, np.dtype(dtype).itemsize)).view(dtype)


def _partition_edge_batches(
    batches: Iterator[pa.RecordBatch], hubs: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Bundle a partition's edges by region, buffering a bounded number of edges at a time."""
    for first_batch in batches:
        buffer = [first_batch]
        num_edges = len(first_batch)
        while (
            num_edges < _EDGES_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            num_edges += len(batch)
        yield from _serialize_edge_bundles(
            pa.Table.from_batches(buffer), hubs
        ).to_batches()


def _assign_arc_regions(edges: pa.Table, hubs: pa.Array) -> list[np.ndarray]:
    """Return the regions that own each edge's arc into ``src`` and its arc into ``dst``."""
    home_regions = [edges[name].to_numpy() for name in _HOME_REGION_COLUMNS]
    return [
        np.where(
            pc.is_in(edges[endpoint], hubs.cast(edges[endpoint].type)),
            sender_region,
            receiver_region,
        )
        for endpoint, receiver_region, sender_region in zip(
            ENDPOINT_COLUMNS, home_regions, home_regions[::-1]
        )
    ]


def _append_reversed_edges(edges: pa.Table, mask: np.ndarray) -> pa.Table:
    """Return all edges, followed by a reversed copy of those selected by ``mask``."""
    names = [*ENDPOINT_COLUMNS, *_HOME_REGION_COLUMNS]
    selected = edges.filter(mask)
    parts = (
        edges.select(names),
        selected.select([*ENDPOINT_COLUMNS[::-1], *_HOME_REGION_COLUMNS[::-1]]),
    )
    return pa.concat_tables(pa.table(part.columns, names) for part in parts)


def _serialize_edge_bundles(edges: pa.Table, hubs: pa.Array) -> pa.Table:
    """Serialise edges by the region that owns the arc into ``src``, intra-region ones only once."""
    src_owner, dst_owner = _assign_arc_regions(edges, hubs)
    owners = np.append(src_owner, dst_owner[src_owner != dst_owner])
    edges = _append_reversed_edges(edges, src_owner != dst_owner)
    order = np.argsort(owners, kind="stable")
    regions, offsets = np.unique(owners[order], return_index=True)
    encodings = (
        dict.fromkeys(ENDPOINT_COLUMNS, "DELTA_BINARY_PACKED")
        if pa.types.is_integer(hubs.type)
        else None
    )
    bundles = []
    for indices in np.split(order, offsets)[1:]:
        part = edges.take(indices).sort_by("src")
        sink = pa.BufferOutputStream()
        pq.write_table(
            part,
            sink,
            compression="zstd",
            use_dictionary=list(_HOME_REGION_COLUMNS),
            column_encoding=encodings,
        )
        bundles.append(sink.getvalue().to_pybytes())
    return pa.table({REGION: regions, "edges": pa.array(bundles, pa.binary())})


def _deserialize_edge_bundles(bundles: pa.Array, hubs: pa.Array) -> list[pa.Array]:
    """Return the receiver, sender and sender's home region for each arc in a region's bundles."""
    readers = (
        pq.ParquetFile(pa.BufferReader(bundle.as_buffer())) for bundle in bundles
    )
    edges = pa.concat_tables(reader.read(use_threads=False) for reader in readers)
    arcs = _append_reversed_edges(edges, np.equal(*_assign_arc_regions(edges, hubs)))
    return [arcs[name].combine_chunks() for name in (*ENDPOINT_COLUMNS, "dst_home")]


def _pack_block(
    region: int,
    near: pa.Array,
    neighbor: pa.Array,
    far: pa.Array,
    hubs: pa.Array,
    count: int,
) -> pa.StructScalar:
    encoded_ids = pa.concat_arrays(
        [near, neighbor, hubs.cast(near.type)]
    ).dictionary_encode()
    receiver, sender, hub = np.split(
        encoded_ids.indices.to_numpy(), [len(near), 2 * len(near)]
    )
    home_region = np.full(len(encoded_ids.dictionary), region, np.int32)
    home_region[sender], home_region[hub] = far.to_numpy(), _ALL_REGIONS
    id_order = pc.sort_indices(encoded_ids.dictionary).to_numpy()
    order = id_order[np.argsort(home_region[id_order], kind="stable")]
    local_index = np.argsort(order).astype(np.int32)
    home_region = home_region[order]
    receiver = local_index[receiver]
    sender = local_index[sender]
    is_remote = (home_region[sender] != region) & (home_region[sender] != _ALL_REGIONS)
    owned_indices = np.flatnonzero(home_region == region)
    target_regions, outgoing, _ = _count_pairs(
        np.append(home_region[sender[is_remote]], home_region[owned_indices]),
        np.append(receiver[is_remote], owned_indices),
    )
    indices = (
        home_region,
        receiver,
        sender,
        outgoing,
        np.searchsorted(target_regions, np.arange(1, count)),
    )
    ids = pa.ListArray.from_arrays([0, len(order)], encoded_ids.dictionary.take(order))
    fields = [ids, *(pa.array([index.astype(np.int32).tobytes()]) for index in indices)]
    return pa.StructArray.from_arrays(fields, ["ids", *_INDEX_FIELDS])[0]


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs of non-negative 32-bit integers, with their counts."""
    pairs, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _initialize_labels(block: _Block, _: pa.Table, most: float) -> pa.Table:
    labels = np.random.default_rng(block.region).integers(
        1, _LABEL_SPACE_SIZE, block.size, np.int32
    )
    degrees = np.bincount(block.receiver, minlength=block.size)
    return block.parcels(labels * ((degrees <= most) & (block.home == block.region)))


def _majority_labels(block: _Block, parcels: pa.Table) -> np.ndarray:
    """Return the most frequent neighbour label, the largest on ties. Label 0 does not vote."""
    labels = block.opened(parcels, np.int32)[:, 0]
    vertex, label, votes = _count_pairs(block.receiver, labels[block.sender])
    best = labels.astype(np.int64)
    np.maximum.at(best, vertex, (votes * (label > 0)) << 32 | label)
    return best.astype(np.int32) * (labels > 0)


def _assign_groups(block: _Block, parcels: pa.Table) -> pa.Table:
    degrees = np.bincount(block.receiver, minlength=block.size)
    groups = pa.table(
        {"id": block.ids, "label": _majority_labels(block, parcels), "degree": degrees}
    )
    # Hubs are replicated in every region, so only region 0 emits them.
    return groups.filter(np.maximum(block.home, 0) == block.region)


def _edges_with_regions(block: _Block, parcels: pa.Table) -> pa.Table:
    home_regions = block.opened(parcels, np.int32)[:, 0]
    rank = pc.rank(block.ids).to_numpy()
    # Keep one of each edge's two arcs. A self-loop's arcs are identical, so take every other one.
    self_loops = np.sort(block.receiver[block.receiver == block.sender])[::2]
    is_ascending = rank[block.receiver] < rank[block.sender]
    src, dst = (
        np.append(endpoint[is_ascending], self_loops)
        for endpoint in (block.receiver, block.sender)
    )
    columns = [
        block.ids.take(src),
        block.ids.take(dst),
        home_regions[src],
        home_regions[dst],
    ]
    return pa.table(columns, [*ENDPOINT_COLUMNS, *_HOME_REGION_COLUMNS])


def _sum_messages(
    block: _Block, parcels: pa.Table, width: int, first: bool
) -> np.ndarray:
    vectors = block.opened(parcels, np.float64, width)
    # Normalise on the receiving side, because hub values are sent as partial sums.
    if not first:
        totals = vectors.sum(axis=1, keepdims=True)
        vectors /= np.where(totals <= 0, 1.0, totals)
    sums = np.empty_like(vectors)
    receiver = block.receiver.astype(np.intp)
    for dim, values in enumerate(np.ascontiguousarray(vectors.T)):
        sums[:, dim] = np.bincount(receiver, values[block.sender], block.size)
    return sums


def _propagate_sums(
    block: _Block, parcels: pa.Table, width: int, first: bool
) -> pa.Table:
    return block.parcels(_sum_messages(block, parcels, width, first))


def _sums_to_table(
    block: _Block, parcels: pa.Table, names: Sequence[str], first: bool
) -> pa.Table:
    output_indices = np.flatnonzero(np.isin(block.home, (_ALL_REGIONS, block.region)))
    columns = [
        block.ids.take(output_indices),
        *_sum_messages(block, parcels, len(names), first)[output_indices].T,
    ]
    list_arrays = [
        pa.ListArray.from_arrays([0, len(output_indices)], column) for column in columns
    ]
    return pa.table(list_arrays, ["id", *names])
