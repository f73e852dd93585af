"""Preprocess raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed to Parquet and
read back as the next stage's ``docs``, so a failure never recomputes an earlier stage. All stages
but the last preserve their input columns, including any extra columns regardless of name. Texts
are never truncated, and empty input produces empty output.

When run as a script, it writes one row per training sequence.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from nestweave.llm.mixing import mix_sources, assign_cyclic_weights
from nestweave.llm.packing import assemble_sequences, pack_pieces
from nestweave.llm.quality import filter_by_quality
from nestweave.llm.queries import SOURCE_WEIGHTS, load, resolve_tokenizer_path
from nestweave.llm.simhash import drop_near_duplicates
from nestweave.llm.substrings import deduplicate_passages
from nestweave.llm.tokens import tokenize_pieces
from nestweave.session import build_session
from nestweave.sources import files, scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Null is treated as a regular language or source, and every row is evaluated regardless of id.
    """
    return filter_by_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, duplicate rows are reduced to one, and null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping fully duplicated documents.

    Rows with null or empty text or a null id are kept. Rows that share an id are not deduplicated
    against each other.
    """
    return _with_lengths(deduplicate_passages(docs, window_words=50))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ids.

    A null source sorts last. Each row is a separate document, and rows with no words are dropped.
    """
    return _with_lengths(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a training sequence.

    Null or empty text becomes a single end token, and duplicate rows are packed independently.
    """
    pieces = tokenize_pieces(docs, resolve_tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in STAGES:
        checkpoint = scratch.save(stage(spark, docs, sf_dir), name, replaces=checkpoint)
        docs = checkpoint.table
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    sequences = assemble_sequences(run(spark, args.data_dir))
    files.write_atomically(spark, args.output, sequences.write.parquet)


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
