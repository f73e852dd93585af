from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from nestweave.frames import create_small_dataframe
from nestweave.llm.queries import simhash_duplicates
from nestweave.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_hamming_pairs,
    group_by_simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    find_connected_components,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split(text)
    ]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_documents_and_near_duplicates_match_brute_force(
    spark, larger_dir, tmp_path
):
    prefix_rows = [(-i, random_text(0, 900)[: 3000 + i * i // 3]) for i in range(1, 60)]
    doc_rows = read_rows(larger_dir, "documents", "doc_id", "text") + prefix_rows
    documents(spark, doc_rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in doc_rows}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = find_connected_components(fingerprints, close_pairs)
    component_sizes = Counter(component_ids.values())
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    assert_rows(
        simhash_duplicates(spark, str(tmp_path)),
        [
            (
                doc,
                f"{fingerprints[doc]:016x}",
                component_ids[doc],
                component_sizes[component_ids[doc]],
            )
            for doc in fingerprints
        ],
    )


def test_fingerprints_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of two", random_text(1, 30_000)]
    result_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", simhash_fingerprint("text")
    )
    assert_rows(
        result_df,
        [(i, signed(reference_fingerprint(text))) for i, text in enumerate(texts)],
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_match = simhash_fingerprint(lit("Ünï\tTWO")) == xxhash64(lit("Ünï two"))
    assert spark.range(1).select(hashes_match).first()[0]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_finds_each_hamming_pair_once_even_in_skewed_buckets(spark, distance):
    rng, fingerprints = Random(distance), {0, 1 << 63, 2**64 - 1}

    def flip_random_bits(centre: int, bits: range, max_flips: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(6)]
    fingerprints |= {
        flip_random_bits(centre, range(64), 3) for centre in centres for _ in range(40)
    }
    for bit_range in (range(32), range(32, 64)):
        fingerprints |= {
            flip_random_bits(centres[0], bit_range, 5) for _ in range(1000)
        }
    input_df = create_small_dataframe(
        spark, [(signed(value),) for value in fingerprints] * 2, "fingerprint BIGINT"
    )
    actual_pairs = sorted(
        tuple(sorted(edge)) for edge in find_hamming_pairs(input_df, distance).collect()
    )
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    assert actual_pairs == sorted(
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    )


def test_null_ids_empty_texts_and_duplicate_rows(spark, at_scale):
    text = random_text(2, 40)
    input_rows = [(7, text), (7, text), (None, text.upper()), (None, "alone")]
    input_rows += [(3, None), (2, ""), (9, " ")]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    assert_rows(
        group_by_simhash(docs_df).drop("fingerprint"),
        [
            (7, 7, 3),
            (7, 7, 3),
            (None, 7, 3),
            (None, None, 1),
            (3, 2, 3),
            (2, 2, 3),
            (9, 2, 3),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [(7, text), (None, "alone"), (2, "")]
    )


def test_empty_table(spark):
    assert rows(group_by_simhash(documents(spark, []))) == []


def test_rejects_excessive_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_pairs(spark.range(1).toDF("fingerprint"), 9)
