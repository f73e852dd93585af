"""Read and write web archives in the WARC format (ISO 28500).

A record is a row with the columns in ``HEADER_FIELDS``, ``concurrent_to`` (a list of record ids),
``headers`` (the remaining header lines), ``http_head`` and ``payload``. All I/O goes through
Spark's built-in readers and writers, so archives can be stored on any file system the cluster can
access, and task retries do not produce duplicate output.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    replace,
    substr,
    transform,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestweave.llm.batches import values
from nestweave.llm.columns import null_to_empty, encode_utf8
from nestweave.sources import files

# Maps each column name to the WARC header field it stores.
HEADER_FIELDS = {
    "type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
RECORD_SCHEMA = ", ".join(f"{name} STRING" for name in HEADER_FIELDS) + (
    ", concurrent_to ARRAY<STRING>, headers ARRAY<STRING>, http_head STRING, payload BINARY"
)

_COLUMN_BY_HEADER = {name.lower(): column for column, name in HEADER_FIELDS.items()}
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
# A gzip member ends with its uncompressed size. Up to this limit, the last byte is always zero.
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1


def write_warc(records: DataFrame, location: str, compression_level: int = 3) -> None:
    """Write records to a new directory as ``*.warc.gz`` files, compressing each record separately.

    The write is atomic. Missing and null columns are omitted from a record, so a null payload is
    written as empty, and extra columns are ignored. Line breaks in header values are
    percent-encoded. Every row is written in full, including duplicates; an empty DataFrame produces
    an empty archive.
    """

    @arrow_udf("binary")
    def compress(column: pa.Array) -> pa.Array:
        members = (
            _gzip_members(record, compression_level)[:-1] for record in values(column)
        )
        return pa.array(members, pa.binary())

    def write_files(output_dir: str) -> None:
        # The text writer passes bytes through; its NUL separator restores the stripped last byte.
        conformed.select(compress(_serialize_record()).cast("string")).write.text(
            output_dir, "none", "\0"
        )
        for path in spark.read.text(output_dir).inputFiles():
            name = path.rpartition("/")[2]
            files.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )

    spark = records.sparkSession
    conformed = records.to(StructType.fromDDL(RECORD_SCHEMA))
    files.write_atomically(spark, location, write_files)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files at ``location``, one row per record.

    In addition to the record columns, each row has ``file``, ``offset`` (in uncompressed bytes) and
    ``error``. Malformed data produces a row with only these three set, and parsing resumes at the
    next record. A record truncated by the end of the file is reported the same way.

    Compressed files are streamed regardless of size; a corrupt gzip stream fails the job unless
    ``spark.sql.files.ignoreCorruptFiles`` is set. Each uncompressed file is loaded fully into one
    task's memory.
    """
    lines = spark.read.text(
        location, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    chunk = concat(col("value").cast("binary"), lit(_BLANK_LINE))
    streamed_chunks = lines.select(
        col("_metadata.file_path").alias("path"), chunk.alias("content")
    )
    uncompressed = spark.read.load(location, "binaryFile", pathGlobFilter="*.warc")
    whole_files = uncompressed.select("path", "content")
    schema = StructType.fromDDL(
        f"{RECORD_SCHEMA}, file STRING, offset BIGINT, error STRING"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row for batch in batches for row in zip(values(batch[0]), values(batch[1]))
        )
        records, batch_bytes = [], 0
        for path, file_chunks in groupby(chunks, itemgetter(0)):
            for record, length in _iter_records(
                _BufferedStream(map(itemgetter(1), file_chunks))
            ):
                records.append({**record, "file": path})
                batch_bytes += length
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return streamed_chunks.unionByName(whole_files).mapInArrow(parse, schema)


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first ``Name: value`` line matching ``name``, ignoring case."""
    prefix = f"{name.lower()}:"
    line = get(F.filter(headers, lambda line: lower(line).startswith(prefix)), 0)
    return trim(substr(line, lit(len(prefix) + 1)))


def _serialize_record() -> Column:
    """Build an expression that serializes a row to WARC record bytes."""

    def format_header(name: str, value: Column) -> Column:
        return concat(lit(f"{name}: "), value)

    def escape_line_breaks(line: Column) -> Column:
        return replace(replace(line, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))

    http_head = encode_utf8(concat("http_head", lit(2 * _LINE_END)))
    payload = coalesce("payload", lit(b""))
    content_length = (F.length(http_head) + F.length(payload)).cast("string")
    lines = [
        array(
            [format_header(name, col(column)) for column, name in HEADER_FIELDS.items()]
        ),
        transform(
            "concurrent_to", lambda record_id: format_header(CONCURRENT_TO, record_id)
        ),
        F.filter("headers", lambda line: null_to_empty(line).contains(":")),
        array(format_header("Content-Length", content_length)),
    ]
    escaped_lines = [transform(part, escape_line_breaks) for part in lines]
    header = concat_ws(_LINE_END, lit("WARC/1.1"), *escaped_lines)
    return concat(
        encode_utf8(header), lit(_BLANK_LINE), http_head, payload, lit(_BLANK_LINE)
    )


def _gzip_members(record: bytes, level: int) -> bytes:
    offsets = range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[i : i + _MAX_GZIP_MEMBER_BYTES], level, mtime=0)
        for i in offsets
    )


class _BufferedStream:
    """Byte stream over one file. ``ahead`` is the read-ahead buffer, starting at ``offset``."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self.ahead = bytearray()
        self.offset = 0

    def has(self, count: int) -> bool:
        """Buffer at least ``count`` bytes; return False if the file ends first."""
        while (
            len(self.ahead) < count and (chunk := next(self._chunks, None)) is not None
        ):
            self.ahead += chunk
        return len(self.ahead) >= count

    def skip(self, count: int) -> None:
        self.offset += min(count, len(self.ahead))
        del self.ahead[:count]


def _iter_records(stream: _BufferedStream) -> Iterator[tuple[dict, int]]:
    """Yield each record or parse error with its byte length. Headers must not span chunks."""
    while stream.has(1):
        start = stream.offset
        if stream.ahead[0] in _BLANK_LINE:
            stream.skip(1)
            continue
        try:
            record = _read_next_record(stream)
        except ValueError as exc:
            record = {"error": str(exc)}
            stream.skip(1)
            while stream.has(1) and not _VERSION_PATTERN.match(stream.ahead):
                version_match = _VERSION_PATTERN.search(stream.ahead)
                stream.skip(
                    version_match.start() if version_match else len(stream.ahead)
                )
        yield {**record, "offset": start}, stream.offset - start


def _read_next_record(stream: _BufferedStream) -> dict:
    """Consume one record, or raise ``ValueError`` without advancing the stream."""
    header_end = stream.ahead.find(_BLANK_LINE, 0, _MAX_HEADER_BYTES)
    if header_end < 0 or not _VERSION_PATTERN.match(stream.ahead):
        raise ValueError("not a WARC header")
    record, content_length = _parse_header(
        stream.ahead[:header_end].decode(errors="replace")
    )
    start = header_end + len(_BLANK_LINE)
    end = start + content_length
    if not stream.has(end + len(_BLANK_LINE)) or not stream.ahead.startswith(
        _BLANK_LINE, end
    ):
        raise ValueError("the record does not end where its length says")
    if record.get("content_type", "").lower().startswith("application/http"):
        http_head_end = stream.ahead.find(_BLANK_LINE, start, end + len(_BLANK_LINE))
        record["http_head"] = stream.ahead[start:http_head_end].decode(errors="replace")
        start = http_head_end + len(_BLANK_LINE)
    record["payload"] = bytes(stream.ahead[start:end])
    stream.skip(end + len(_BLANK_LINE))
    return record


def _parse_header(header: str) -> tuple[dict, int]:
    record = {"concurrent_to": [], "headers": []}
    content_length = ""
    for line in re.sub(r"\r\n[ \t]+", " ", header).split(_LINE_END)[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in _COLUMN_BY_HEADER:
            record.setdefault(_COLUMN_BY_HEADER[name], value)
        elif name == CONCURRENT_TO.lower():
            record["concurrent_to"].append(value)
        elif name == "content-length":
            content_length = value
        else:
            record["headers"].append(line)
    if not content_length.isdecimal():
        raise ValueError("the record has no valid length")
    return record, int(content_length)
