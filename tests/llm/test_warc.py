"""WARC tests. All records, including the malformed ones, are synthetic."""

import gzip
import zlib
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nestweave.frames import create_small_dataframe
from nestweave.llm.captures import (
    assemble_captures,
    build_page_records,
    resolve_revisits,
)
from nestweave.llm.queries import TABLE_SCHEMAS
from nestweave.llm.warc import header_value, read_warc, write_warc
from nestweave.sources import scratch
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, rows

LINKED_RECORDS_SCHEMA = "record_id STRING, type STRING, concurrent_to ARRAY<STRING>"
DATE = "2024-05-06T07:08:09Z"


def raw_record(
    record_id: str,
    block: bytes,
    extra_headers: str = "",
    length: int | str | None = None,
) -> bytes:
    length = len(block) if length is None else length
    header = f"WARC/1.0\r\nwarc-record-id: {record_id}\r\n{extra_headers}CONTENT-LENGTH: {length}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_arbitrary_payloads(spark, tmp_path):
    payloads = [
        b"",
        b"\r\n",
        b"\r\n\r\n\r",
        bytes(range(256)),
        raw_record("<inner>", b"x"),
    ]
    payloads += [Random(0).randbytes(100_000), b"long " * 4_000_000, b""]
    input_rows = [(f"<{i}>", payload) for i, payload in enumerate(payloads)]
    records_df = create_small_dataframe(
        spark, [*input_rows, ("<0>", None)], "record_id STRING, payload BINARY"
    )
    write_warc(with_conflicting_columns(records_df).repartition(3), f"{tmp_path}/a b")
    result_df = read_warc(spark, f"{tmp_path}/a b")
    assert sorted(map(tuple, result_df.select("record_id", "payload").collect())) == [
        input_rows[0],
        *input_rows,
    ]
    with pytest.raises(FileExistsError):
        write_warc(records_df, f"{tmp_path}/a b")


def test_output_follows_warc_spec_with_one_gzip_member_per_record(spark, tmp_path):
    schema = f"{LINKED_RECORDS_SCHEMA}, target_uri STRING, content_type STRING, http_head STRING, payload BINARY"
    record = (
        "<a>",
        "request",
        ["<b>", "<c>"],
        "u\r\nv",
        "application/http",
        "GET /",
        b"body",
    )
    write_warc(
        create_small_dataframe(spark, [record] * 2, schema).coalesce(1),
        f"{tmp_path}/out",
    )
    (path,) = (tmp_path / "out").glob("part*.warc.gz")
    expected = (
        b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: <a>\r\nWARC-Target-URI: u%0D%0Av\r\n"
        b"Content-Type: application/http\r\nWARC-Concurrent-To: <b>\r\nWARC-Concurrent-To: <c>\r\n"
        b"Content-Length: 13\r\n\r\nGET /\r\n\r\nbody\r\n\r\n"
    )
    assert gzip.decompress(path.read_bytes()) == expected * 2
    assert zlib.decompressobj(wbits=31).decompress(path.read_bytes()) == expected
    result_df = read_warc(spark, f"{tmp_path}/out")[
        "offset", "concurrent_to", "http_head", "payload"
    ]
    assert_rows(
        result_df,
        [(offset, ["<b>", "<c>"], "GET /", b"body") for offset in (0, len(expected))],
    )


@pytest.mark.parametrize(
    "name, encode", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reader_recovers_from_corrupt_records_in_external_files(
    spark, tmp_path, name, encode
):
    parts = [
        raw_record("<1>", b"one", "X-Note: folded\r\n\tvalue\r\n"),
        b"\r\nnot a record ",
        raw_record("<2>", b"two"),
        raw_record("<short>", b"three", length=2),
        raw_record("<no length>", b"four", length="many"),
        raw_record("<3>", b""),
        raw_record("<cut>", b"the end is missing")[:-12],
    ]
    (tmp_path / name).write_bytes(encode(b"".join(parts)))
    result_df = read_warc(spark, str(tmp_path)).withColumn(
        "note", header_value("headers", "x-note")
    )
    actual = result_df.sort("offset").collect()
    assert [row.record_id for row in actual] == [
        "<1>",
        None,
        "<2>",
        None,
        None,
        "<3>",
        None,
    ]
    assert [bool(row.error) for row in actual] == [not row.record_id for row in actual]
    assert (actual[0].note, actual[2].payload) == ("folded value", b"two")


def test_records_are_grouped_into_captures_for_any_link_pattern(spark):
    input_rows = [
        *[("a", "response", None), ("a?", "request", ["a"]), ("a!", "metadata", ["a"])]
        * 2,
        *[("b", "revisit", ["b?"]), ("b?", "request", []), ("b!", "metadata", ["b?"])],
        *[("c", "resource", ["a"]), ("both!", "metadata", ["c", "b"])],
        *[
            ("d?", "request", ["d"]),
            ("d!", "metadata", ["d"]),
            ("e?", "request", [None]),
        ],
        *[
            ("info", "warcinfo", None),
            ("untyped", None, ["a"]),
            (None, "metadata", ["c"]),
        ],
    ]
    captures_df = assemble_captures(
        with_conflicting_columns(
            create_small_dataframe(spark, input_rows, LINKED_RECORDS_SCHEMA)
        )
    )
    assert_rows(
        captures_df.select(
            "capture_id", "response.type", "requests.record_id", "metadata.record_id"
        ),
        [
            ("a", "response", ["a?"], ["a!"]),
            ("b", "revisit", ["b?"], ["b!", "both!"]),
            ("c", "resource", [], [None]),
            ("d", None, ["d?"], ["d!"]),
            ("e?", None, ["e?"], []),
        ],
    )


def test_large_capture_is_split_into_chunks(spark, at_scale):
    input_rows = [
        ("a", "response", None),
        *((f"m{i}", "metadata", ["a"]) for i in range(60)),
    ]
    chunks = assemble_captures(
        create_small_dataframe(spark, input_rows, LINKED_RECORDS_SCHEMA)
    ).collect()
    assert [row.piece for row in chunks if row.response] == [0]
    assert sum(len(row.metadata) for row in chunks) == 60
    assert max(len(row.metadata) for row in chunks) < 15


def test_payloads_are_deduplicated_and_revisits_resolve_to_original(
    spark, at_scale, tmp_path
):
    large_payload, small_payload = "é" * 50, "x" * 99
    input_rows = [
        (5, "u5", large_payload),
        (3, "u3", large_payload),
        (None, "u", large_payload),
        *[(9, None, large_payload)] * 2,
    ]
    input_rows += [
        (1, "u1", small_payload),
        (2, "u2", small_payload),
        (6, "u6", None),
        (7, "u7", ""),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, input_rows, TABLE_SCHEMAS["pages"])
    )
    write_warc(build_page_records(pages_df, lit(DATE)), f"{tmp_path}/out")
    records_df = scratch.materialize(read_warc(spark, f"{tmp_path}/out"), "records")
    captures_df = resolve_revisits(assemble_captures(records_df), records_df).select(
        "response.target_uri",
        "response.type",
        F.length("response.payload"),
        "original.target_uri",
    )
    expected = [(url, "revisit", 0, "u3") for url in ("u5", "u", None)]
    sizes = {"u3": 100, "u1": 99, "u2": 99, "u6": 0, "u7": 0}
    assert_rows(
        captures_df,
        expected + [(url, "response", size, None) for url, size in sizes.items()],
    )


def test_empty_table(spark, tmp_path):
    empty_df = create_small_dataframe(spark, [], TABLE_SCHEMAS["pages"])
    write_warc(build_page_records(empty_df, lit(DATE)), f"{tmp_path}/out")
    assert rows(assemble_captures(read_warc(spark, f"{tmp_path}/out"))) == []
