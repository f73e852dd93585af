"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``<table>.parquet`` for each table in ``TABLE_SCHEMAS``. Each query applies
one operator with its production parameters to a full table and returns compact per-row metrics.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from nestweave.frames import create_small_dataframe
from nestweave.llm.columns import words
from nestweave.llm.embeddings import group_similar_embeddings
from nestweave.llm.extraction import extract_main_text, fit_extraction_model
from nestweave.llm.mixing import mix_sources, assign_cyclic_weights
from nestweave.llm.packing import pack_pieces
from nestweave.llm.page_layouts import generate_synthetic_pages
from nestweave.llm.quality import evaluate_quality
from nestweave.llm.simhash import group_by_simhash
from nestweave.llm.substrings import remove_repeated_passages
from nestweave.llm.tokens import tokenize_pieces
from nestweave.llm.toxicity import fit_from_labels, score_toxicity
from nestweave.llm.url_filter import ALLOW, BLOCK, apply_url_rules

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

TOKENIZER_FILENAME = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
# Host, path prefix and verdict.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic pages."""
    model = fit_extraction_model(generate_synthetic_pages(spark))
    pages = extract_main_text(load(spark, data_dir, "pages"), model)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in an earlier document, and hash the rest."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", words("text")), 256).alias("kept_sha256")
    n_passages = size("removed").alias("n_passages")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, n_passages)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by cosine similarity of at least 0.9, and keep one per group."""
    return group_similar_embeddings(load(spark, data_dir, "embeddings"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, aiming for the fewest sequences."""
    pieces = tokenize_pieces(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained on two thirds of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_from_labels(docs, load(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("spans").alias("n_spans"),
        get("spans", 0).start.alias("first_offset"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against its language and source group."""
    return evaluate_quality(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "outliers").alias("outliers"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by ``SOURCE_WEIGHTS`` and count the words taken from each document."""
    docs = load(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
