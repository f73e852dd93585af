from collections import Counter

import corpus_pipeline
from nestweave.llm.queries import load
from nestweave.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences, reference_chunks
from tests.support import assert_rows, rows


def stage_outputs(spark, docs_df) -> list:
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(scratch.materialize(stage(spark, outputs[-1], "unused"), name))
    return outputs[1:]


def test_each_stage_produces_expected_output(spark):
    shared_text = random_text(1, 70)
    unique_text = random_text(2, 80)
    long_text = random_text(3, 20_000)
    clean_rows = [
        (20, f"{random_text(4, 90)} {shared_text}"),
        (22, long_text),
        (None, random_text(5, 50)),
    ]
    duplicate_rows = [
        (22, long_text),
        (23, long_text.upper()),
        (24, f"{long_text} more"),
    ]
    overlapping_rows = [
        (21, f"{shared_text}\n{unique_text}", None, None),
        (25, shared_text),
    ]
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *clean_rows,
        *duplicate_rows,
        *overlapping_rows,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*input_rows, (26, "the same eight words " * 30)])
    )
    filtered_df, doc_deduped_df, passage_deduped_df, mixed_df, packed_df = (
        stage_outputs(spark, docs_df)
    )

    assert all(
        df.columns == docs_df.columns
        for df in (filtered_df, doc_deduped_df, passage_deduped_df, mixed_df)
    )
    assert_rows(
        filtered_df.select("doc_id"), [(n,) for n in (20, 21, 22, 22, 23, 24, 25, None)]
    )
    assert_rows(doc_deduped_df.select("doc_id"), [(n,) for n in (20, 21, 22, 25, None)])
    expected_deduped = [
        (doc_id, text, len(text)) for doc_id, text in [*clean_rows, (21, unique_text)]
    ]
    assert_rows(
        passage_deduped_df.select("doc_id", "text", "n_chars"), expected_deduped
    )

    mixed_rows = [(row.doc_id, row.text) for row in mixed_df.collect()]
    assert mixed_rows.count((21, unique_text)) == 3
    assert sum(len(split(text)) for _, text in mixed_rows) == 160 + 80 + 20_000 + 50
    assert_rows(
        packed_df.drop("ids_crc32", "sequence_id", "offset"),
        reference_chunks(mixed_rows, 2048),
    )
    count_gapless_sequences(packed_df.collect(), 2048)


def test_all_stages_handle_empty_table(spark):
    assert [rows(df) for df in stage_outputs(spark, documents(spark, []))] == [[]] * 5


def test_packs_sample_documents_into_nearly_full_sequences(spark, sample_dir):
    chunks = corpus_pipeline.run(spark, sample_dir).collect()
    sequence_count = count_gapless_sequences(chunks, 2048)
    assert sum(chunk.length for chunk in chunks) > 0.97 * 2048 * sequence_count
    doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0)
    assert max(doc_counts.values()) <= 3
    assert set(doc_counts) < {
        row.doc_id for row in load(spark, sample_dir, "documents").collect()
    }


def test_main_writes_one_row_per_sequence(spark, tmp_path, monkeypatch):
    input_rows = [(1, random_text(1, 40)), (2, random_text(2, 30))]
    documents(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    (sequence,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sequence.doc_ids == [1, 2]
    assert sequence.ids == b"".join(
        token_ids for *_, token_ids in reference_chunks(input_rows, 2048)
    )
