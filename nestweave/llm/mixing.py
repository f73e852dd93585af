"""Weighted mixing of data sources into shards of fixed-length blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its slot count per source from a multinomial distribution,
   conditioned on the totals across all shards so that even a small source meets its target.
3. A source's slots are numbered across shards and mapped to block indices by a new pseudorandom
   permutation for each epoch, so blocks are sampled without replacement within an epoch.
4. Slots and blocks are joined on the block index.

Tokens are words. Only built-in Spark functions are used, and planning needs only document sizes;
text is shuffled only when tokens or documents are requested. All randomness comes from hashing the
seed and the data, so results are deterministic across reruns, task retries and partitionings. No
step collects a whole source into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nestweave.functions.numbers import is_finite
from nestweave.llm.columns import (
    ROW_COLUMN,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    wrap_rows,
    group_key,
    let,
    row_key,
    unwrap_rows,
    words,
)
from nestweave.operators.ranking import number_rows, require_positive, running_total
from nestweave.operators.skew import lookup_join, get_shuffle_partitions
from nestweave.sources import scratch

_SWAP_ROUNDS = 48
_SLOTS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """A mixture plan that can be read as per-document usage statistics, blocks or documents.

    ``stream`` is a non-null source key, and ``start`` is a document's word offset in that stream.
    """

    docs: DataFrame
    id_column: str
    text_column: str
    source_column: str
    block_words: int
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, source ``target`` and ``taken``.

        ``taken`` is the number of words the document contributes to the mixture, including repeats.
        """
        join_keys = ["stream", "start", "size"]
        sampled_counts = (
            self._passages().groupBy(join_keys).agg(F.sum("length").alias("taken"))
        )
        with_targets = lookup_join(self.placed, self.sources, "stream")
        # Empty documents skip the join: they have no unique stream offset and may be very numerous.
        empty_docs = with_targets.where(col("size") == 0)
        nonempty_docs = with_targets.where(col("size") > 0).join(
            sampled_counts, join_keys, "left"
        )
        return nonempty_docs.unionByName(empty_docs, allowMissingColumns=True).select(
            col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return ``(shard, slot, source, epoch, block, doc_ids, tokens)``, one row per slot.

        A partial block occurs only at the end of a source or where the source's target is reached.
        """
        segments = self._segments().join(self._rows(), "key")
        tokens = F.slice(
            words(col(ROW_COLUMN)[self.text_column]), col("skip") + 1, col("length")
        )
        parts = sort_array(collect_list(struct("offset", "id", tokens.alias("tokens"))))
        block_parts = segments.groupBy("stream", "block").agg(parts.alias("parts"))
        shard_window = Window.partitionBy("shard").orderBy(
            "shuffle", "stream", "epoch", "block"
        )
        slots = self.slots.withColumn("slot", row_number().over(shard_window) - 1)
        included_parts = F.filter("parts", lambda part: part.offset < col("limit"))
        return slots.join(block_parts, ["stream", "block"]).select(
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            included_parts.id.alias("doc_ids"),
            F.slice(flatten(included_parts.tokens), 1, col("limit")).alias("tokens"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once for every epoch that samples any of its words.

        If an epoch samples only some of a document's blocks, the text contains only those words.
        """
        spans = sort_array(collect_list(struct("skip", "length"))).alias("spans")
        epoch_usage = self._passages().groupBy("key", "start", "size", "epoch")
        epoch_usage = epoch_usage.agg(spans, F.sum("length").alias("taken"))

        def concat_sampled_spans(words_with_whitespace: Column) -> Column:
            passages = transform(
                "spans",
                lambda span: F.slice(words_with_whitespace, span.skip + 1, span.length),
            )
            return rtrim(concat_ws("", flatten(passages)), lit(" \t\n\v\f\r"))

        text = col(ROW_COLUMN)[self.text_column]
        partial_text = let(
            regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
            concat_sampled_spans,
        )
        sampled_text = when(col("taken") == col("size"), text).otherwise(partial_text)
        return unwrap_rows(
            self._rows().join(epoch_usage, "key"), {self.text_column: sampled_text}
        )

    def _rows(self) -> DataFrame:
        key = row_key(self.id_column, self.text_column, self.source_column)
        return wrap_rows(self.docs, key=key).dropDuplicates(["key"])

    def _segments(self) -> DataFrame:
        """Split documents into segments at block boundaries.

        A segment has ``length`` words, starting at ``skip`` in its document and at ``offset`` in
        its block.
        """
        start = col("start")
        end = col("start") + col("size")
        block_indices = sequence(
            *(_int_div(pos, self.block_words) for pos in (start, end - 1))
        )
        block_start = col("block") * self.block_words
        segment_start = greatest(start, block_start)
        segment_end = least(end, block_start + self.block_words)
        segments = self.placed.where(col("size") > 0).withColumn(
            "block", explode(block_indices)
        )
        return segments.withColumns(
            {
                "skip": segment_start - start,
                "offset": segment_start - block_start,
                "length": segment_end - segment_start,
            }
        )

    def _passages(self) -> DataFrame:
        """Join segments to the slots that sample them, truncating at each slot's word limit."""
        sampled_segments = self._segments().join(self.slots, ["stream", "block"])
        length = least("length", col("limit") - col("offset"))
        return sampled_segments.withColumn("length", length).where(col("length") > 0)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the corpus word count by ``weights(source, weight)``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight. Each source meets its target to the nearest word, and no word is
    sampled more than ``max_epochs`` times.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts
    contribute nothing. Long texts span multiple blocks. Every row is a separate document, including
    duplicates and rows with a null id. Other columns are ignored regardless of name, and empty
    input produces an empty mixture.
    """
    require_positive("max_epochs", max_epochs)
    require_positive("block_words", block_words)
    require_positive("shard_blocks", shard_blocks)
    if budget_share < 0:
        raise ValueError(f"budget_share must not be negative, not {budget_share}")
    doc_sizes = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column, source_column).alias("key"),
        group_key(source_column).alias("stream"),
        F.size(words(text_column)).cast("long").alias("size"),
    )
    saved_sizes = scratch.save(doc_sizes, "sizes", words=F.sum("size"))
    with_offsets = _assign_start_offsets(
        saved_sizes.table, saved_sizes.rows, ["stream"], "key", "size", seed
    )
    doc_offsets = scratch.save(with_offsets, "placed", replaces=saved_sizes).table

    budget = budget_share * (saved_sizes.metrics["words"] or 0)
    sources = _allocate_word_budget(doc_offsets, weights, budget, max_epochs)
    shard_counts = _shard_counts(sources, block_words, shard_blocks, seed)
    slots = scratch.materialize(_fill_slots(shard_counts, block_words, seed), "slots")
    return Mixture(
        docs,
        id_column,
        text_column,
        source_column,
        block_words,
        sources,
        doc_offsets,
        slots,
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over the sorted sources.

    Sources are sorted by code point, with null last.
    """
    sources = docs.select(col(source_column).alias("source")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number")
    pattern_index = (col("number") % len(pattern)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, pattern)))[pattern_index].alias("weight")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is a bijection for any
    size and needs neither a sort nor a lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
            return when(should_swap, partner).otherwise(position)

        return let(
            pmod(pmod(xxhash64(key, round_number), size) - position, size), maybe_swap
        )

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _assign_start_offsets(
    df: DataFrame,
    count: int,
    group_columns: list[str],
    key_column: str,
    size_column: str,
    seed: int,
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_column`` per group in pseudorandom order.

    The sum has two levels, each handling about ``sqrt(count)`` rows, where ``count`` is the total
    row count.
    """
    sort_key = xxhash64(lit(seed), key_column)
    bucket = shiftright(sort_key, 63 - count.bit_length() // 2)
    bucketed = df.withColumns({"order": struct(sort_key, key_column), "bucket": bucket})
    with_offsets = running_total(
        bucketed, group_columns, ["bucket"], "order", size_column, "start"
    )
    return with_offsets.drop("order", "bucket")


def _allocate_word_budget(
    doc_offsets: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight and return ``(stream, source, source_size, target)``.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap.
    """
    valid_weights = weights.where(is_finite(col("weight")) & (col("weight") > 0))
    weights_by_source = valid_weights.groupBy(
        group_key("source").alias("stream"), "source"
    )
    source_sizes = doc_offsets.groupBy("stream").agg(F.sum("size").alias("source_size"))
    joined = source_sizes.join(
        weights_by_source.agg(F.sum("weight").alias("weight")), "stream", "left"
    )
    sources = scratch.materialize(joined.fillna({"weight": 0}), "sources")

    word_cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = word_cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        new_words_per_weight = (
            (budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if new_words_per_weight <= words_per_weight:
            break
        words_per_weight = new_words_per_weight
    target = least(word_cap.cast("double"), weight * words_per_weight).alias("target")
    return sources.select("stream", "source", "source_size", target)


def _shard_counts(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return each source's slot ``count`` per ``shard``, with its total over ``earlier`` shards.

    Each source gets one index (``ticket``) per block it contributes. A single permutation maps all
    indices to slots, so every shard except the last is full.
    """
    quota = F.round("target").cast("long")
    source_size = col("source_size")
    full_epoch_blocks = _int_div(quota, source_size) * _count_blocks(
        source_size, block_words
    )
    num_tickets = full_epoch_blocks + _count_blocks(quota % source_size, block_words)
    active_sources = sources.where(quota > 0).withColumns(
        {"quota": quota, "tickets": num_tickets}
    )
    saved_sources = scratch.save(active_sources, "tickets", total=F.sum("tickets"))
    with_offsets = _assign_start_offsets(
        saved_sources.table, saved_sources.rows, [], "stream", "tickets", seed
    )

    last_ticket = col("start") + col("tickets") - 1
    range_starts = sequence("start", last_ticket, lit(_SLOTS_PER_ROW))
    ticket_ranges = with_offsets.withColumn("first", explode(range_starts))
    ticket = explode(
        sequence("first", least(col("first") + _SLOTS_PER_ROW - 1, last_ticket))
    )
    tickets = ticket_ranges.repartition(
        get_shuffle_partitions(sources), "first"
    ).withColumn("ticket", ticket)
    total_slots = saved_sources.metrics["total"] or 1
    shard = _int_div(
        permute_index(col("ticket"), lit(total_slots), lit(seed)), shard_blocks
    )
    counts = tickets.groupBy(
        "stream", "source", "source_size", "quota", shard.alias("shard")
    ).count()
    bucket = shiftright("shard", (total_slots // shard_blocks).bit_length() // 2)
    saved_counts = scratch.materialize(counts.withColumn("bucket", bucket), "counts")
    return running_total(
        saved_counts, ["stream"], ["bucket"], "shard", "count", "earlier"
    )


def _fill_slots(shard_counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per slot with its assigned ``block`` and word ``limit``."""
    source_size = col("source_size")
    draw = col("draw")
    draws = explode(sequence("earlier", col("earlier") + col("count") - 1))
    num_blocks = _count_blocks(source_size, block_words)
    num_full_blocks = _int_div(source_size, block_words)
    epoch = _int_div(draw, num_blocks)
    position = draw % num_blocks
    epoch_key = xxhash64(lit(seed), "stream", epoch)
    # A source's partial block comes last in each epoch, so the word count before any slot is known.
    block = when(
        position < num_full_blocks,
        let(epoch_key, lambda key: permute_index(position, num_full_blocks, key)),
    )
    remaining_words = col("quota") - epoch * source_size - position * block_words
    # A few rows explode into many slots, so repartition first to spread the work across tasks.
    repartitioned = shard_counts.repartition(
        get_shuffle_partitions(shard_counts), "stream", "shard"
    )
    return repartitioned.withColumn("draw", draws).select(
        "shard",
        "stream",
        "source",
        epoch.alias("epoch"),
        block.otherwise(position).alias("block"),
        least(remaining_words, lit(block_words)).alias("limit"),
        xxhash64(epoch_key, position).alias("shuffle"),
    )


def _int_div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _count_blocks(size: Column, block_words: int) -> Column:
    return _int_div(size + block_words - 1, block_words)
