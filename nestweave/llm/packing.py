"""Bin packing of document pieces into as few training sequences as possible, without splitting.

Full-length pieces skip the search. The rest are hash-partitioned into pools of a few thousand, and
each pool is packed by bin completion. Each pool is a representative sample of the corpus, so
packing pools independently costs less than one extra sequence per pool, and no source or length
can skew the pool sizes.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from nestweave.llm.bin_completion import pack_lengths
from nestweave.llm.columns import ROW_COLUMN, wrap_rows, unwrap_rows
from nestweave.operators.ranking import require_positive
from nestweave.operators.skew import get_shuffle_partitions
from nestweave.sources import scratch


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    pool_pieces: int = 4096,
    steps_per_piece: int = 40,
    length_column: str = "length",
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, packing pieces contiguously from 0.

    No sequence exceeds ``max_tokens``. Raises ``ValueError`` if a length is null or outside
    ``[1, max_tokens]``. Duplicate rows are packed separately, and ties in length are broken by row
    order. Other columns pass through unless their names collide with the added columns. Empty input
    returns no rows.

    The search for each pool stops when its packing is proven optimal or after ``steps_per_piece``
    steps per piece. The best packing found is then used; no piece is ever dropped.
    """
    require_positive("pool_pieces", pool_pieces)
    length = col("length")
    is_invalid = ~coalesce(length.between(1, max_tokens), lit(False))
    rows = wrap_rows(pieces, length=col(length_column).cast("long"))
    # Materialise to keep the generated ids stable and avoid recomputation if an executor is lost.
    numbered = rows.withColumn("number", monotonically_increasing_id())
    saved = scratch.save(
        numbered,
        "pieces",
        misfits=count_if(is_invalid),
        short=count_if(length < max_tokens),
    )
    if saved.metrics["misfits"]:
        raise ValueError(
            f"{saved.metrics['misfits']} pieces are not 1 to {max_tokens} tokens long"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, max_tokens, steps_per_piece)

    full_pieces = saved.table.where(length == max_tokens)
    full_sequences = full_pieces.select(
        ROW_COLUMN, col("number").alias("sequence"), lit(0).alias("offset")
    )
    num_pools = max(math.ceil(saved.metrics["short"] / pool_pieces), 1)
    pool_id = pmod(xxhash64("number"), num_pools)
    short_pieces = saved.table.where(length < max_tokens).withColumn("pool", pool_id)
    schema = (
        StructType([saved.table.schema[ROW_COLUMN]])
        .add("sequence", "long")
        .add("offset", "long")
    )
    repartitioned = short_pieces.repartition(
        min(get_shuffle_partitions(short_pieces), num_pools), "pool"
    )
    packed = (
        repartitioned.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .unionByName(full_sequences)
    )
    return unwrap_rows(
        packed, {"sequence_id": col("sequence"), "offset": col("offset")}
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into unpadded ``(sequence_id, length, ids, doc_ids, offsets)`` rows.

    ``offsets`` holds the start of each document's piece, for masking cross-document attention.
    """
    part = struct("offset", col(id_column).alias("id"), "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(part)).alias("parts")
    )
    parts = col("parts")
    token_ids = aggregate(parts.ids, lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        parts.id.alias("doc_ids"),
        parts.offset.alias("offsets"),
    )


def _pack_pool(pool: pa.Table, max_tokens: int, steps_per_piece: int) -> pa.Table:
    """Pack one pool, identifying each sequence by the globally unique id of its first piece."""
    lengths = pool["length"].to_pylist()
    piece_ids = pool["number"].to_numpy()
    rows_by_length = defaultdict(list)
    for row_index in np.argsort(piece_ids).tolist():
        rows_by_length[lengths[row_index]].append(row_index)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_lengths in pack_lengths(
        lengths, max_tokens, steps_per_piece * len(lengths)
    ):
        row_indices = [rows_by_length[length].pop() for length in bin_lengths]
        sequence_ids[row_indices] = piece_ids[row_indices[0]]
        offsets[row_indices] = np.cumsum(bin_lengths) - bin_lengths
    return pa.table(
        {ROW_COLUMN: pool[ROW_COLUMN], "sequence": sequence_ids, "offset": offsets}
    )
