from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from nestweave.frames import create_small_dataframe
from nestweave.llm.chain_crf import forward_backward
from nestweave.llm.queries import load, toxicity_scores
from nestweave.llm.toxicity import fit_from_labels, fit_from_spans, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows

# These insults are made up for the tests.
INSULTS = ["zorblax", "zorblaxes", "quux-wit", "vrüxy"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def examples():
    """Return ``(doc_id, text, spans)`` rows. Every third text contains two consecutive insults."""
    rng, example_rows = Random(0), []
    for doc_id in range(150):
        prefix = random_text(doc_id, 20)
        insult = " ".join(rng.choices(INSULTS, k=2)) * (doc_id % 3 == 0)
        start = len(prefix) + 1
        spans = [{"start": start, "end": start + len(insult)}] if insult else None
        example_rows.append(
            (doc_id, f"{prefix} {insult} {random_text(-doc_id - 1000, 20)}", spans)
        )
    return example_rows


@pytest.fixture(scope="module", params=["spans", "labels"])
def model(request, spark, examples):
    if request.param == "spans":
        schema = (
            "doc_id BIGINT, text STRING, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"
        )
        return fit_from_spans(
            create_small_dataframe(spark, [*examples, (None, None, None)], schema)
        )
    near_duplicates = [
        (1000 + i, f"{random_text(777, 80)} zorblax {i}") for i in range(40)
    ]
    docs_df = documents(
        spark,
        [example[:2] for example in examples] * 2 + near_duplicates + [(500, None)],
    )
    labels = [(doc_id, int(bool(spans))) for doc_id, _, spans in examples]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates] + [
        (None, 1),
        (1, None),
        (0, 0),
        (500, 0),
    ]
    return fit_from_labels(
        with_conflicting_columns(docs_df),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_sample_documents(spark, larger_dir):
    scores_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, larger_dir).collect()
    }
    assert len(scores_by_id) == len(read_rows(larger_dir, "documents", "doc_id"))
    labels = read_rows(larger_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, scores_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if scores_by_id[doc_id].held_out
    ]
    assert outcomes.count((1, 1)) >= 5 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = load(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, sample_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(toxicity_scores(spark, str(tmp_path))) == rows(
        toxicity_scores(spark, sample_dir)
    )


def test_spans_locate_toxic_words_in_short_and_long_texts(spark, model):
    texts = [
        "😀 abc\n\nZORBLAX, vrüxy! def zorblaxed",
        f"{random_text(5, 100_000)} zorblax quux-wit",
    ]
    short_row, long_row = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [short_row.text[span.start : span.end] for span in short_row.spans] == [
        "ZORBLAX, vrüxy!",
        "zorblaxed",
    ]
    assert [long_row.text[span.start : span.end] for span in long_row.spans] == [
        "zorblax quux-wit"
    ]
    assert short_row.score >= 0.7


def test_non_toxic_edge_case_and_duplicate_texts_score_low(spark, model):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(777, 80), random_text(6, 100_000)]),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "score", "spans"]
    assert sum(
        0 <= row.score < 0.1 and not row.spans for row in scored_df.collect()
    ) == len(input_rows)


def test_empty_tables(spark):
    untrained_model = fit_from_labels(
        documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert rows(score_toxicity(documents(spark, []), untrained_model)) == []
    assert (
        score_toxicity(documents(spark, [(1, random_text(1, 500))]), untrained_model)
        .first()
        .score
        < 0.1
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7, 11])
def test_forward_backward_matches_brute_force(length):
    emissions, transitions = np.random.default_rng(length).normal(0, 3, (2, length))
    transitions[0] = 0
    tags = np.array(list(product([0, 1], repeat=length)))
    pair_indicators = tags * np.pad(tags, [(0, 0), (1, 0)])[:, :-1]
    weights = np.exp(tags @ emissions + pair_indicators @ transitions)
    marginals = forward_backward(emissions, transitions)
    assert marginals.tagged == pytest.approx(weights @ tags / weights.sum())
    assert marginals.with_previous == pytest.approx(
        weights @ pair_indicators / weights.sum()
    )
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))
