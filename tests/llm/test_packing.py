import math
import os
import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from nestweave.frames import create_small_dataframe
from nestweave.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from nestweave.llm.packing import assemble_sequences, pack_pieces
from nestweave.llm.queries import packed_sequences, resolve_tokenizer_path
from nestweave.llm.tokens import make_text_encoder, tokenize_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def reference_chunks(doc_rows: list[tuple], most: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    chunks = []
    for doc_id, text in doc_rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), most)):
            chunk = token_ids[start : start + most]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_gapless_sequences(packed_rows: list, most: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= most
    return len(sequence_lengths)


def min_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve_subset(remaining: frozenset) -> tuple[int, int]:
        candidates = [(0, capacity)] * (not remaining)
        for i in remaining:
            bin_count, load = solve_subset(remaining - {i})
            fits = load + lengths[i] <= capacity
            candidates.append(
                (bin_count, load + lengths[i]) if fits else (bin_count + 1, lengths[i])
            )
        return min(candidates)

    return solve_subset(frozenset(range(len(lengths))))[0]


def test_packs_sample_documents_losslessly_into_minimum_sequence_count(
    spark, sample_dir
):
    expected = reference_chunks(
        read_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    packed_df = packed_sequences(spark, sample_dir)
    expected_with_checksums = [
        (*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in expected
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_with_checksums)
    min_sequences = lower_bound([chunk[3] for chunk in expected], 2048)
    assert count_gapless_sequences(packed_df.collect(), 2048) == min_sequences


def test_edge_case_rows_round_trip_through_packing(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a " * 15),
        (21, "a " * 16),
    ]
    input_rows += [(22, random_text(1, 3000)), *[(23, "the same row")] * 40]
    chunks_df = tokenize_pieces(
        with_conflicting_columns(documents(spark, input_rows)),
        resolve_tokenizer_path(),
        16,
    )
    packed_df = pack_pieces(chunks_df, 16, pool_pieces=10)
    expected = reference_chunks(input_rows, 16)
    assert_rows(packed_df.select(chunks_df.columns), expected)
    count_gapless_sequences(packed_df.collect(), 16)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sorted(unpacked, key=repr) == sorted(
        ((chunk[0], chunk[4]) for chunk in expected), key=repr
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = with_conflicting_columns(
        create_small_dataframe(spark, [(3, -1), (5, -1)], "n INT, offset INT")
    )
    packed_df = pack_pieces(chunks_df, 8, length_column="n")
    assert packed_df.columns == [*chunks_df.columns, "sequence_id"]
    assert_rows(packed_df.select("n", "offset"), [(3, 5), (5, 0)])
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(None,), (0,), (9,), (8,)], "length INT"), 8
        )


def test_empty_table(spark):
    assert (
        rows(
            pack_pieces(tokenize_pieces(documents(spark, []), resolve_tokenizer_path()))
        )
        == []
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = make_text_encoder(tokenizer)
    rng = Random(0)
    fragments = [
        *map(chr, range(256)),
        *"    ..ΣİǄ😀中\u0301\u2003",
        "'s",
        "'LL",
        "<|endoftext|>",
        "the",
    ]
    for _ in range(2000):
        text = "".join(rng.choices(fragments + [" "] * 60, k=rng.randint(0, 20)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, improved_count = Random(0), 0
    for _ in range(800):
        min_length, max_length = rng.choice([(1, 40), (8, 20), (6, 17)])
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(0, 10))
        ]
        bins = pack_lengths(lengths, 40, max_steps=10**6)
        assert sorted(sum(bins, [])) == sorted(lengths)
        assert all(sum(bin_items) <= 40 for bin_items in bins)
        assert math.ceil(sum(lengths) / 40) <= lower_bound(lengths, 40) <= len(bins)
        assert len(bins) == min_bin_count(lengths, 40)
        improved_count += len(bins) < len(best_fit_decreasing(lengths, 40))
    assert improved_count >= 5


@pytest.mark.parametrize("steps", [0, 50, 20_000])
def test_step_limited_search_is_no_worse_than_best_fit(steps):
    lengths = Random(1).choices(range(500, 1000), k=600)
    bins = pack_lengths(lengths, 2048, steps)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048))
