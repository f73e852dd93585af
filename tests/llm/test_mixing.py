from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from nestweave.frames import create_small_dataframe
from nestweave.llm.mixing import mix_sources, permute_index, assign_cyclic_weights
from nestweave.llm.queries import source_mix
from tests.llm.corpus import documents, read_rows, split, with_conflicting_columns
from tests.support import assert_rows, rows


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def make_unique_document(doc_id: int, count: int, source: str | None) -> tuple:
    """Create a document row of ``count`` words that are unique across the corpus."""
    return doc_id, " ".join(f"{doc_id}.{i}" for i in range(count)), "en", source


@pytest.fixture(scope="module")
def uneven():
    input_rows = [make_unique_document(i, i % 23, "big") for i in range(150)] + [
        make_unique_document(150, 3000, "big")
    ]
    input_rows += [make_unique_document(i, 9, "Tiny") for i in range(200, 204)] + [
        (300, None, "en", "void")
    ]
    return input_rows + [make_unique_document(i, 31, None) for i in range(400, 440)]


def mix(spark, input_rows, partitions=2, **mix_options):
    docs_df = documents(spark, input_rows).repartition(partitions)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    return mix_sources(
        docs_df, weights_df, block_words=16, shard_blocks=40, **mix_options
    )


def test_sample_sources_meet_their_targets(spark, larger_dir, assert_native):
    doc_rows = read_rows(larger_dir, "documents", "doc_id", "text", "source")
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in doc_rows:
        sizes[source] += len(split(text))
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))
    result_df = source_mix(spark, larger_dir)
    assert_native(result_df)
    usage_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(usage_by_id) == len(doc_rows)
    for doc_id, text, source in doc_rows:
        row = usage_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_documents_and_usage_are_consistent(spark, at_scale, uneven):
    mixture = mix(spark, uneven)
    blocks = mixture.blocks().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        split(" ".join(row.text for row in mixture.documents().collect()))
    )
    tokens_per_doc = Counter(
        int(token.partition(".")[0]) for token in token_counts.elements()
    )
    expected_usage = [(doc_id, tokens_per_doc[doc_id]) for doc_id, *_ in uneven]
    assert_rows(mixture.usage().select("doc_id", "taken"), expected_usage)

    words_by_source = {source: [] for *_, source in uneven}
    for _, text, _, source in uneven:
        words_by_source[source] += split(text)
    sizes = {
        source: len(source_words) for source, source_words in words_by_source.items()
    }
    targets = reference_targets(sizes, {"Tiny": 5, "big": 2, "void": 1, None: 5})
    assert targets["Tiny"] == 3 * sizes["Tiny"]
    for source in ("Tiny", "big", None):
        frequencies = [token_counts[word] for word in words_by_source[source]]
        assert sum(frequencies) == round(targets[source])
        assert max(frequencies) - min(frequencies) <= 1

    slots = sorted(block.shard * 40 + block.slot for block in blocks)
    assert slots == list(range(len(blocks)))
    assert sum(len(block.tokens) != 16 for block in blocks) <= 7
    big_fraction = sum(block.source == "big" for block in blocks) / len(blocks)
    big_blocks_per_shard = Counter(
        block.shard for block in blocks if block.source == "big"
    )
    assert all(
        abs(big_blocks_per_shard[shard] - 40 * big_fraction) < 12
        for shard in range(len(blocks) // 40)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, uneven):
    baseline = rows(mix(spark, uneven).usage())
    assert rows(mix(spark, uneven[::-1], partitions=5).usage()) == baseline
    assert rows(mix(spark, uneven, seed=1).usage()) != baseline


def test_null_ids_duplicate_rows_and_null_weights(spark):
    input_rows = [
        *[(1, "a b\n")] * 2,
        (None, "c d"),
        (2, ""),
        (3, None),
        (4, "e " * 6, "en", "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    weights_df = create_small_dataframe(
        spark, [("web", 1.0), ("x", None)], "source STRING, weight DOUBLE"
    )
    mixture = mix_sources(docs_df, weights_df)
    expected_usage = [(1, 4), (1, 4), (None, 4), (2, 0), (3, 0), (4, 0)]
    assert_rows(mixture.usage().select("doc_id", "taken"), expected_usage)
    assert mixture.documents().columns == docs_df.columns
    assert_rows(mixture.documents().select("doc_id", "text"), input_rows[:3] * 2)


def test_empty_table(spark):
    assert rows(mix(spark, []).usage()) == []


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_is_bijective_and_separates_adjacent_indices(spark, size):
    permuted = (
        spark.range(size).select(permute_index(col("id"), lit(size), lit(5))).collect()
    )
    permuted = [row[0] for row in permuted]
    assert sorted(permuted) == list(range(size))
    assert (
        sum(abs(left - right) == 1 for left, right in zip(permuted, permuted[1:])) < 10
    )
