"""Fuzzy deduplication with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, and each segment indexes a hash table. Two fingerprints within
a small Hamming distance must be even closer in at least one segment. Each fingerprint therefore
probes a small Hamming ball around each of its segments and checks the candidates' full distance.

Exact duplicates share a fingerprint and are looked up once. Hot buckets are not scanned: the ball
is also enumerated over the remaining bits and matched with an equi-join. This bounds the work per
fingerprint regardless of data skew, without missing any pairs.
"""

from collections.abc import Sequence
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    split,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from nestweave.frames import union_all
from nestweave.llm.batches import values
from nestweave.llm.bloom import BlockedBloomFilter
from nestweave.llm.columns import wrap_rows, row_key, unwrap_rows, encode_utf8
from nestweave.operators.components import find_connected_groups
from nestweave.operators.ranking import require_positive
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

FINGERPRINT_BITS = 64
SEED = 42
# Beyond this distance the Hamming balls, and so the work per fingerprint, become too large.
MAX_DISTANCE = 5

_SEGMENTS = (
    range(0, FINGERPRINT_BITS // 2),
    range(FINGERPRINT_BITS // 2, FINGERPRINT_BITS),
)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a long), ``component_id`` and ``component_size``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. Each connected
    component is identified by its smallest id, or null if all its ids are null. Null and empty
    texts have fingerprint 0 and are matched normally. Texts are never truncated, and a tied
    majority vote leaves a bit unset. Duplicate rows each produce an output row. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    components = members.groupBy("group").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    duplicate_groups = scratch.materialize(
        components.where(col("component_size") > 1), "components"
    )
    return lookup_join(members, duplicate_groups, "group", "left").select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("component_id", "id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row, unchanged, from each ``group_by_simhash`` component.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    and only one copy of duplicate rows is kept.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_key = min_by("key", struct(isnull("id"), "id", "key")).alias("first")
    groups = members.groupBy("group").agg(canonical_key, F.count("*").alias("size"))
    duplicate_groups = scratch.materialize(groups.where(col("size") > 1), "components")
    duplicates = scratch.save(
        lookup_join(members, duplicate_groups, "group").select("key", "first"),
        "contested",
    )

    # Rows that miss the Bloom filter have no duplicates and skip the shuffle.
    bloom = BlockedBloomFilter.build(duplicates.table, "key", duplicates.rows)
    keyed_docs = wrap_rows(docs, key=row_key(id_column, text_column))
    candidates = bloom.possible_hits(keyed_docs, "key").dropDuplicates(["key"])
    joined = candidates.join(duplicates.table.distinct(), "key", "left")
    deduplicated = joined.where(col("key") == coalesce("first", "key")).drop("first")
    return unwrap_rows(bloom.sure_misses(keyed_docs, "key").unionByName(deduplicated))


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a full text's SimHash: a bit is set if over half of the shingle hashes set it.

    Shingles are word n-grams, including repeats, with ASCII letters lowercased. A text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """
    require_positive("shingle_words", shingle_words)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in values(texts)],
            pa.int64(),
        )

    return simhash(encode_utf8(text))


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return each ``(src, dst)`` pair of distinct fingerprints within ``max_distance`` once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    distinct = scratch.materialize(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    # Pigeonhole principle: if every segment exceeded its radius, the sum would exceed max_distance.
    radii = [
        (max_distance - segment) // len(_SEGMENTS) for segment in range(len(_SEGMENTS))
    ]
    index = _generate_probes(distinct, [0] * len(_SEGMENTS)).select(
        "cell", col("src").alias("dst")
    )
    probes = _generate_probes(distinct, radii)

    expansion_size = sum(
        comb(FINGERPRINT_BITS - len(_SEGMENTS[0]), flips)
        for flips in range(max_distance + 1)
    )
    bucket_sizes = index.groupBy("cell").count()
    hot_buckets = scratch.save(
        bucket_sizes.where(col("count") > expansion_size).select("cell"), "crowded"
    )
    if hot_buckets.rows:
        scanned = lookup_join(
            probes, lookup_join(index, hot_buckets.table, "cell", "left_anti"), "cell"
        )
        expanded = _expand_candidates(
            lookup_join(probes, hot_buckets.table, "cell", "left_semi"), max_distance
        )
        candidates = union_all(
            [scanned, expanded.join(distinct.toDF("dst"), "dst", "left_semi")]
        )
    else:
        candidates = lookup_join(probes, index, "cell")

    diff_bits = col("src").bitwiseXOR(col("dst"))
    matching_segments = [
        when(bit_count(diff_bits.bitwiseAND(_bitmask(bits))) <= radius, segment)
        for segment, (bits, radius) in enumerate(zip(_SEGMENTS, radii))
    ]
    is_first_match = col("segment") == coalesce(*matching_segments)
    is_canonical_order = (col("flip") != 0) | (col("src") < col("dst"))
    is_within_distance = bit_count(diff_bits) <= max_distance
    return candidates.where(
        is_within_distance & is_first_match & is_canonical_order
    ).select("src", "dst")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(id, key, fingerprint, group)``, labelling each component with one fingerprint."""
    hashed = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column).alias("key"),
        simhash_fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    with scratch.temporary(hashed, "hashed") as fingerprints:
        with scratch.temporary(
            find_hamming_pairs(fingerprints, max_distance), "links"
        ) as edges:
            groups = find_connected_groups(edges).toDF("fingerprint", "group")
        joined = lookup_join(
            fingerprints,
            scratch.materialize_if_large(groups, "groups"),
            "fingerprint",
            "left",
        )
        grouped = joined.withColumn("group", coalesce("group", "fingerprint"))
        return scratch.materialize(grouped, "members")


def _generate_probes(fingerprints: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Return ``(cell, src, segment, flip)`` for buckets within each segment's radius of ``src``.

    For two neighbouring buckets, only the higher probes the lower, which halves the lookups.
    """
    flips = [
        struct(
            lit(segment).alias("segment"),
            lit(bits.start).alias("shift"),
            lit(flip).cast("long").alias("flip"),
        )
        for segment, (bits, radius) in enumerate(zip(_SEGMENTS, radii))
        for flip in _masks_within_radius(bits, radius)
    ]
    width = len(_SEGMENTS[0])
    flipped = col("src").bitwiseXOR(col("flip"))
    value = call_function("shiftrightunsigned", flipped, col("shift")).bitwiseAND(
        2**width - 1
    )
    bucket = col("segment") * 2**width + value
    return (
        fingerprints.select(col("fingerprint").alias("src"), inline(array(flips)))
        .where(flipped <= col("src"))
        .select(bucket.alias("cell"), "src", "segment", "flip")
    )


def _expand_candidates(probes: DataFrame, max_distance: int) -> DataFrame:
    """Add as ``dst`` each possible fingerprint in the bucket within ``max_distance`` of ``src``."""
    parts = []
    for segment, bits in enumerate(_SEGMENTS):
        remaining_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in bits]
        masks = lit(
            ",".join(map(str, _masks_within_radius(remaining_bits, max_distance)))
        )
        remaining_mask = explode(split(masks, ",").cast("array<long>"))
        parts.append(
            probes.where(col("segment") == segment).withColumn("rest", remaining_mask)
        )
    combined_mask = col("flip").bitwiseOR(col("rest"))
    candidates = union_all(parts).where(bit_count(combined_mask) <= max_distance)
    return candidates.select(
        *probes.columns, col("src").bitwiseXOR(combined_mask).alias("dst")
    )


def _masks_within_radius(bits: Sequence[int], radius: int) -> list[int]:
    """Return all masks that set at most ``radius`` of the given bits."""
    return [
        _bitmask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])
