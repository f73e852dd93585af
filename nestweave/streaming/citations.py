"""Streaming jobs that maintain the citation graph and its feed health metrics.

Both jobs read a stream of ``(line_id, fetched_at, line)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from nestweave.jobs.citations import find_new_graph_rows
from nestweave.operators.graph import citation_graph
from nestweave.sources.citations import parse_citations
from nestweave.sources.lines import clear_valid_line_text
from nestweave.sources.running import MAX_PARTS, BatchChanges, IncrementalAggregate
from nestweave.sources.store import Store
from nestweave.streaming.sink import write_stream_to_store

FIRST_SEEN_CITATIONS = IncrementalAggregate(
    "first_sightings",
    "src BIGINT, dst BIGINT, first_fetched_at TIMESTAMP",
    {"first_fetched_at": F.min},
    max_parts=MAX_PARTS,
)
FEED_HEALTH = IncrementalAggregate(
    "feed_health",
    "fetch_date DATE, line_count BIGINT, rejected BIGINT, mentions BIGINT",
    {"line_count": F.sum, "rejected": F.sum, "mentions": F.sum},
)

_SECONDS_PER_DAY = 86_400


def upsert_citations(
    lines: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Add new ``vertices`` and ``edges`` to a graph store and maintain ``FIRST_SEEN_CITATIONS``.

    Invalid lines go to ``feed_quarantine``.
    """

    def compute_changes(store: Store, batch: DataFrame) -> BatchChanges:
        valid_records = batch.where("valid")
        citations = valid_records.select("paper", explode("reference"), "fetched_at")
        return FIRST_SEEN_CITATIONS.add(
            store,
            citations.toDF("src", "dst", "first_fetched_at"),
            **find_new_graph_rows(store, *citation_graph(valid_records)),
            feed_quarantine=batch.where(~col("valid")).select(lines.columns),
        )

    parsed = clear_valid_line_text(parse_citations(lines))
    return write_stream_to_store(parsed, location, "citations", compute_changes, every)


def monitor_feed(
    lines: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FEED_HEALTH``: counts of lines, invalid lines and cited IDs per UTC fetch date."""
    utc_day = floor(unix_seconds("fetched_at") / _SECONDS_PER_DAY).cast("int")
    metrics = parse_citations(lines).select(
        date_from_unix_date(utc_day).alias("fetch_date"),
        lit(1).alias("line_count"),
        (~col("valid")).cast("int").alias("rejected"),
        coalesce(array_size("reference"), lit(0)).alias("mentions"),
    )
    return write_stream_to_store(
        metrics, location, "feed_health", FEED_HEALTH.add, every
    )
