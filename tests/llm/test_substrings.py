from random import Random

import numpy as np
import pytest

from nestweave.llm import queries, queries_sql
from nestweave.llm.substrings import (
    remove_repeated_passages,
    rolling_hashes,
    deduplicate_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split,
    sql_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def reference_deduplicate_substrings(
    input_rows: list[tuple], width: int
) -> list[tuple]:
    def enumerate_windows(words):
        return enumerate(zip(*(words[shift:] for shift in range(width))))

    first_doc_by_window = {}
    for doc_id, text in sorted(input_rows):
        for _, window in enumerate_windows(split(text)):
            first_doc_by_window.setdefault(window, doc_id)
    result = []
    for doc_id, text in input_rows:
        duplicate_starts = [
            i
            for i, window in enumerate_windows(split(text))
            if first_doc_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        result.append(
            (doc_id, remaining_words, len(split(text)), len(removed_positions))
        )
    return sorted(result)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, queries_sql.REPEATED_PASSAGES)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, *_ in expected)
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("width, partitions", [(1, 2), (4, 1), (6, 7)])
def test_small_vocabulary_texts_match_brute_force(spark, at_scale, width, partitions):
    rng = Random(width)
    input_rows = [
        (rng.randint(-20, 20), " ".join(rng.choices("abcA", k=rng.randint(0, 40))))
        for _ in range(80)
    ]
    deduped_rows = remove_repeated_passages(
        documents(spark, input_rows).repartition(partitions), width
    ).collect()
    actual = sorted(
        (row.doc_id, split(row.text), row.n_words, row.n_removed)
        for row in deduped_rows
    )
    assert actual == reference_deduplicate_substrings(input_rows, width)


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    input_rows = [(1, "a b c"), (2, "d e f"), (3, "X\t a b\nc d e f  Y\n\nZ a b c ")]
    deduped_row = (
        remove_repeated_passages(documents(spark, input_rows), 3)
        .where("doc_id = 3")
        .first()
    )
    assert deduped_row.text == "X\t Y\n\nZ"
    assert [tuple(interval) for interval in deduped_row.removed] == [(1, 7), (9, 12)]


def test_requires_fifty_word_match_and_detects_it_at_end_of_long_text(spark):
    short_passage = random_text(1, 49)
    long_passage = random_text(2, 50)
    filler = random_text(3, 200_000)
    input_rows = [
        (1, f"{short_passage} x {long_passage}"),
        (2, f"{short_passage} {filler} {long_passage}"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, input_rows))
    assert_rows(
        deduped_df.select("text", "n_removed"),
        [(input_rows[0][1], 0), (f"{short_passage} {filler}", 50)],
    )


def test_preserves_edge_case_texts_null_ids_and_duplicate_rows(spark):
    text = random_text(4, 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (None, text),
        (50, text),
        (50, text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*unchanged_rows, (51, text), (52, f"{text} end")])
    )
    deduped_df = deduplicate_passages(docs_df.withColumn("n_words", docs_df.n_chars))
    assert deduped_df.columns == [*docs_df.columns, "n_words"]
    assert_rows(deduped_df.select("doc_id", "text"), [*unchanged_rows, (52, "end")])


def test_empty_table(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    tokens = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    windows = [tokens[start : start + 4].tolist() for start in range(27)]
    expected = [
        sum(t * 11**power for power, t in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(tokens, 4, base=11).tolist() == expected
    assert rolling_hashes(tokens[:3], 4).tolist() == []
