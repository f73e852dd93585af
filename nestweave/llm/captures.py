"""Group WARC records into captures: the request, response and metadata of a single fetch.

Records from one fetch reference each other through ``WARC-Concurrent-To`` and may be in different
files. They are joined on those identifiers, and response payloads are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    length,
    lit,
    md5,
    pmod,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from nestweave.llm.columns import wrap_rows, unwrap_rows, encode_utf8
from nestweave.operators.graph import symmetrize_edges
from nestweave.operators.nesting import CHUNK_COLUMN, get_max_entries
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

# Record types that contain or reference the fetched content.
RESPONSE_TYPES = ("response", "revisit", "resource")
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``(capture_id, piece, response, requests, metadata)``.

    ``records`` must have ``record_id``, ``type`` and ``concurrent_to`` columns. It is read several
    times, so materialize it first. All columns are nested regardless of name and must be sortable;
    drop the payload if it is not needed. Empty input produces no rows.

    Each response, revisit or resource record defines a capture keyed by its id. A request or
    metadata record is assigned to the capture it is linked to in either direction, directly or,
    failing that, through one intermediate record. Ties go to the smallest capture id. Records with
    no matching response are grouped under the first id they reference, or their own id, with a
    null ``response``. Other record types, including null, are filtered out.

    A missing record id is replaced with a content hash. Responses that share an id form one
    capture, and requests and metadata are deduplicated. A capture that exceeds the session's array
    size limit is split into additional rows with a higher ``piece`` and a null ``response``.
    """
    df = records.where(col("type").isin(*RESPONSE_TYPES, "request", "metadata")).select(
        struct("*").alias("record"), "record_id", "type", "concurrent_to"
    )
    df = df.withColumn("id", coalesce("record_id", md5(to_json("record"))))
    is_response = col("type").isin(*RESPONSE_TYPES)
    responses = df.where(is_response)
    related_records = df.where(~is_response)

    edges = symmetrize_edges(
        df.select("id", explode("concurrent_to")).toDF("src", "dst")
    )
    capture_ids = responses.select("id", col("id").alias("capture_id")).distinct()
    direct_matches = scratch.materialize(
        _propagate_capture_ids(capture_ids, edges), "linked"
    )
    joined_df = lookup_join(related_records, direct_matches, "id", "left")
    saved = scratch.save(joined_df, "companions", loose=count_if(isnull("capture_id")))
    assigned_df = (
        _resolve_indirect_captures(saved.table, direct_matches, edges)
        if saved.metrics["loose"]
        else saved.table
    )

    keyed_responses = responses.select(
        "record", "type", col("id").alias("capture_id"), lit(0).alias(CHUNK_COLUMN)
    )
    combined_df = keyed_responses.unionByName(
        _split_large_captures(assigned_df).select(keyed_responses.columns)
    )

    def collect_distinct_records(condition: Column) -> Column:
        return sort_array(array_distinct(collect_list(when(condition, col("record")))))

    return combined_df.groupBy("capture_id", CHUNK_COLUMN).agg(
        F.min(when(is_response, col("record"))).alias("response"),
        collect_distinct_records(col("type") == "request").alias("requests"),
        collect_distinct_records(col("type") == "metadata").alias("metadata"),
    )


def resolve_revisits(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Add an ``original`` column with the record that a capture's revisit refers to, or null."""
    responses_by_id = records.where(col("type").isin(*RESPONSE_TYPES)).groupBy(
        col("record_id").alias("id")
    )
    originals = responses_by_id.agg(F.min(struct("*")).alias("original"))
    wrapped_df = wrap_rows(
        captures, id=coalesce("response.refers_to", concat(lit("-"), "capture_id"))
    )
    referenced_ids = records.select(col("refers_to").alias("id")).dropna()
    referenced_originals = originals.join(referenced_ids.distinct(), "id", "left_semi")
    joined_df = lookup_join(
        wrapped_df, referenced_originals, "id", "left", like=referenced_ids
    )
    return unwrap_rows(joined_df, {"original": col("original")})


def build_page_records(
    pages: DataFrame,
    date: Column,
    min_revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id and a WARC record with fetch time ``date``, deduplicating payloads.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a response and the rest become revisits of it. Null ids sort last, and ties are
    broken by record id. Null HTML becomes an empty payload and a null URL is omitted. Record ids
    are deterministic, so duplicate rows produce identical records. Other columns are ignored.
    """
    df = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("target_uri"),
        encode_utf8(html_column).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    record_key = to_json(struct("id", "target_uri", "digest"))
    df = df.withColumn("record_id", record_id(record_key))

    dedup_candidates = df.where(length("payload") >= min_revisit_bytes).select(
        "id", "digest", "record_id"
    )
    with scratch.temporary(dedup_candidates, "digests") as digests:
        original_id = F.min(struct(isnull("id"), "id", "record_id"))["record_id"].alias(
            "refers_to"
        )
        digest_groups = digests.groupBy("digest").agg(
            original_id, count("*").alias("copies")
        )
        duplicate_groups = scratch.materialize_if_large(
            digest_groups.where(col("copies") > 1), "shared"
        )
        duplicates = lookup_join(digests, duplicate_groups, "digest").where(
            col("record_id") != col("refers_to")
        )
        revisits = scratch.materialize(
            duplicates.select("record_id", "refers_to").distinct(), "later"
        )
        joined_df = lookup_join(df, revisits, "record_id", "left", like=digests)

    is_original = col("refers_to").isNull()
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return joined_df.select(
        col("id").alias(id_column),
        when(is_original, "response").otherwise("revisit").alias("type"),
        "record_id",
        date.alias("date"),
        "target_uri",
        "refers_to",
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(~is_original, lit([f"WARC-Profile: {IDENTICAL_PAYLOAD_PROFILE}"])).alias(
            "headers"
        ),
        concat(lit(header_prefix), length("payload").cast("string")).alias("http_head"),
        when(is_original, col("payload")).alias("payload"),
    )


def record_id(name: Column) -> Column:
    """Derive a deterministic record id from ``name``, formatted as a name-based UUID."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _propagate_capture_ids(capture_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, capture_id)`` with the smallest capture id among each record's neighbors."""
    neighbor_captures = lookup_join(
        edges, capture_ids.withColumnRenamed("id", "neighbor"), "neighbor"
    )
    return neighbor_captures.groupBy("id").agg(F.min("capture_id").alias("capture_id"))


def _resolve_indirect_captures(
    related_records: DataFrame, direct_matches: DataFrame, edges: DataFrame
) -> DataFrame:
    """Fill in ``capture_id`` for records that are not directly linked to a response."""
    indirect_matches = _propagate_capture_ids(direct_matches, edges).toDF(
        "id", "indirect"
    )
    capture_id = coalesce("capture_id", "indirect", get("concurrent_to", 0), "id")
    assigned_df = lookup_join(
        related_records, indirect_matches, "id", "left"
    ).withColumn("capture_id", capture_id)
    return scratch.materialize(assigned_df, "companions")


def _split_large_captures(records: DataFrame) -> DataFrame:
    """Hash-partition a capture's records into chunks when there are too many for one row."""
    num_chunks = ceil(count("*") / get_max_entries(records))
    chunk_counts = records.groupBy("capture_id").agg(num_chunks.alias("pieces"))
    large_captures = scratch.materialize_if_large(
        chunk_counts.where(col("pieces") > 1), "large"
    )
    chunk_index = pmod(F.hash("id"), coalesce("pieces", lit(1))).cast("int")
    return lookup_join(records, large_captures, "capture_id", "left").withColumn(
        CHUNK_COLUMN, chunk_index
    )
