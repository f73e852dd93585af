"""Tests for nested arrays: completeness, chunk size limits and append order."""

import pytest
from pyspark.sql.functions import col, lit

from nestweave.frames import create_small_dataframe
from nestweave.operators.nesting import (
    append_entries,
    flatten,
    get_first_chunks,
    list_lengths,
    nest,
    unnest,
)
from tests.support import rows


@pytest.fixture
def owners(spark):
    return create_small_dataframe(
        spark, [(1, "long"), (2, "short"), (3, "empty")], "id INT, name STRING"
    )


def entries(spark, pairs):
    return create_small_dataframe(spark, pairs, "id INT, item INT")


def items(documents_df, owner_id):
    chunks = documents_df.where(col("id") == owner_id).orderBy("piece").collect()
    return [entry.item for chunk in chunks for entry in chunk["items"]]


def test_nest_splits_long_arrays_into_bounded_chunks_without_data_loss(
    spark, owners, at_scale
):
    matched_entries = [(1, 0)] * 20 + [(1, item) for item in range(1, 20)] + [(2, None)]
    documents_df = nest(
        owners, entries(spark, [*matched_entries, (9, 1), (None, 1)]), "id", "items"
    )
    assert rows(unnest(documents_df, "id", "items")) == matched_entries
    assert max(len(chunk["items"]) for chunk in documents_df.collect()) <= 3
    assert rows(get_first_chunks(documents_df).drop("items")) == rows(owners)
    assert rows(list_lengths(documents_df, "id", "items", "length")) == [
        (1, 39),
        (2, 1),
        (3, 0),
    ]
    assert documents_df.count() == documents_df.select("id", "piece").distinct().count()


def test_flatten_adds_no_extra_row_for_empty_first_chunk(spark):
    documents_df = create_small_dataframe(
        spark,
        [(1, 0, []), (1, 4, [{"item": 8}]), (2, 0, [])],
        "id INT, piece INT, items ARRAY<STRUCT<item INT>>",
    )
    assert rows(flatten(documents_df, "id", "items", "length")) == [
        (1, 1, 8),
        (2, 0, None),
    ]


def test_appended_entries_follow_existing_entries(spark, owners, at_scale):
    existing_df = nest(owners, entries(spark, [(1, 9)] * 5 + [(2, 9)]), "id", "items")
    appended_df = append_entries(
        existing_df, entries(spark, [(1, 1)] * 7 + [(2, 1), (9, 1)]), "id", "items"
    )
    assert items(appended_df, 1) == [9] * 5 + [1] * 7
    assert [
        chunk["items"] for chunk in appended_df.where("id > 1").orderBy("id").collect()
    ] == [
        [(9,), (1,)],
        [],
    ]
    assert max(len(chunk["items"]) for chunk in appended_df.collect()) <= 3


def test_append_treats_missing_or_null_array_as_empty(spark, owners):
    null_items_df = owners.withColumn(
        "items", lit(None).cast("array<struct<item: int>>")
    )
    for documents_df in (owners, null_items_df):
        appended_df = append_entries(
            documents_df, entries(spark, [(1, 5)]), "id", "items"
        )
        assert rows(appended_df.select("id", "items.item")) == [
            (1, [5]),
            (2, []),
            (3, []),
        ]
