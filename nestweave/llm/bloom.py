"""A blocked Bloom filter stored as a DataFrame (Putze, Sanders and Singler, 2007).

A key sets one bit in each of the eight words of a single block, so a lookup touches one cache line
and takes one join. Blocks are built with a partially aggregated bitwise OR.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Cap the bit array at 64 MiB because the filter is broadcast. Larger key sets raise the false
# positive rate but never cause false negatives.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"_bloom_{word}" for word in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``blocks`` blocks, of which ``table`` stores only the non-empty ones."""

    table: DataFrame
    blocks: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key_column: str,
        expected_keys: int,
        bits_per_key: float = 16,
    ) -> BlockedBloomFilter:
        """Build a filter from a column. The false positive rate is about 0.1% at 16 bits per key."""
        num_blocks = min(
            max(math.ceil(expected_keys * bits_per_key / _BLOCK_BITS), 1), MAX_BLOCKS
        )
        word_aggs = [
            bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _word_masks(xxhash64(key_column)))
        ]
        return cls(
            df.groupBy(_block(key_column, num_blocks).alias("_block")).agg(*word_aggs),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return the rows whose key may be in the filter, without a shuffle."""
        return self._probe(df, key_column).where("_hit").select(df.columns)

    def sure_misses(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, key_column).where("NOT _hit").select(df.columns)

    def _probe(self, df: DataFrame, key_column: str) -> DataFrame:
        hashed_df = df.withColumns(
            {"_block": _block(key_column, self.blocks), "_hash": xxhash64(key_column)}
        )
        masks = _word_masks(col("_hash"))
        bit_checks = [
            col(word).bitwiseAND(mask) != 0 for word, mask in zip(_WORD_COLUMNS, masks)
        ]
        joined_df = hashed_df.join(broadcast(self.table), "_block", "left")
        return joined_df.withColumn(
            "_hit", coalesce(reduce(and_, bit_checks), lit(False))
        )


def _block(key_column: str, num_blocks: int) -> Column:
    return pmod(F.hash(key_column), num_blocks)


def _word_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask per word, each from six bits of a hash independent of the block."""
    offsets = [
        shiftright(key_hash, 6 * word).bitwiseAND(63)
        for word in range(len(_WORD_COLUMNS))
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in offsets
    ]
