import math
from collections import Counter
from random import Random

from nestweave.frames import create_small_dataframe
from nestweave.llm import quantiles
from nestweave.llm.quality import filter_by_quality, evaluate_quality
from nestweave.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(doc_id: int, text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def make_code_like_text(seed: int) -> str:
    return random_text(seed, 60).replace(" ", "; $")


def test_sample_metrics_match_reference_and_filtering_agrees_with_labels(
    spark, larger_dir, assert_native
):
    quality_df = quality_verdicts(spark, larger_dir)
    assert_native(quality_df)
    doc_rows = read_rows(larger_dir, "documents", "doc_id", "text")
    assert_rows(
        quality_df.select(BASE_COLUMNS), [reference_counts(*row) for row in doc_rows]
    )
    kept_by_id = {
        row.doc_id: row.kept for row in quality_df.where("NOT base_failed").collect()
    }
    labels = read_rows(larger_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, kept_by_id[doc_id]) for doc_id, label in labels if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_metrics_for_edge_case_repetitive_and_long_texts(spark):
    rng, phrase = Random(0), random_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * count for count in (7, 8, 9, 30)),
        *(" ".join(rng.choices(["a", "b", "ab"], k=150)) for _ in range(20)),
        *(
            f"{phrase} {random_text(2, filler_length)} {phrase}"
            for filler_length in (41, 42)
        ),
        "same\nsame\n \n \nsame \nsame\r\n\n<a> & #1 | 5% * $",
        f"{phrase} {random_text(3, 100_000)} {phrase}",
    ]
    input_rows = list(enumerate(texts))
    quality_df = evaluate_quality(documents(spark, input_rows))
    assert_rows(
        quality_df.select(BASE_COLUMNS), [reference_counts(*row) for row in input_rows]
    )
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(
    spark, at_scale
):
    input_rows = [(i, random_text(i, 60), "en", None) for i in range(300)]
    input_rows += [(i, make_code_like_text(i), "en", "code") for i in range(300, 360)]
    input_rows += [
        (900, make_code_like_text(900), "en", None),
        (901, make_code_like_text(901), "en", "tiny"),
    ]
    input_rows += [
        (902, make_code_like_text(902), None, "code"),
        (903, random_text(903, 60), None, None),
    ]
    rejected = (
        evaluate_quality(documents(spark, input_rows)).where("NOT kept").collect()
    )
    assert sorted(row.doc_id for row in rejected) == [900, 901, 902]
    assert all("symbols_per_word" in row.outliers for row in rejected)


def test_filters_rows_independently_of_null_or_duplicate_ids(spark, at_scale):
    valid_rows = [
        (1, random_text(1, 40)),
        (1, random_text(1, 40)),
        (None, random_text(2, 40)),
        (2, random_text(3, 40)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, (None, "short"), (2, None), (3, "")])
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), valid_rows)


def test_empty_table(spark):
    assert rows(evaluate_quality(documents(spark, []))) == []


def test_merged_sketches_match_global_sketch_and_preserve_accuracy(spark):
    rng = Random(1)
    values = [0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(1900)]
    input_rows = [("all", i % 7, value) for i, value in enumerate([*values, None])]
    input_df = create_small_dataframe(
        spark, input_rows, "whole STRING, part INT, value DOUBLE"
    )
    merged_df = quantiles.merge(
        quantiles.build_quantile_sketch(input_df, ["whole", "part"], "value"), ["whole"]
    )
    assert rows(merged_df) == rows(
        quantiles.build_quantile_sketch(input_df, ["whole"], "value")
    )
    probabilities = {"least": 0.01, "median": 0.5, "most": 0.99}
    estimates = quantiles.estimate_quantiles(
        merged_df, ["whole"], **probabilities
    ).first()
    for name, probability in probabilities.items():
        exact = sorted(values)[math.ceil(probability * len(values)) - 1]
        assert abs(estimates[name] - exact) <= 0.01 * exact
