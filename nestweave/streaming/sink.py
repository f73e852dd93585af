"""A streaming sink that commits each micro-batch to a store exactly once.

The stored tables are the only state. There is no watermark, so late data is never dropped.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nestweave.sources import files, scratch
from nestweave.sources.running import BatchChanges
from nestweave.sources.store import Store

# A table that batches append to is compacted into one directory once it exceeds this many.
MAX_FOLDERS = 500


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint and store diverge, which would lose or duplicate rows."""


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox`` using the given schema."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)


def write_stream_to_store(
    stream: DataFrame,
    location: str,
    name: str,
    compute_changes: Callable[[Store, DataFrame], BatchChanges],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the result of ``compute_changes`` for each micro-batch.

    Without a ``trigger_interval``, the query processes all available input and stops.

    The batch ID is committed atomically with its changes, so a batch replayed after a restart is
    either skipped or applied to a store with none of its data. Batch IDs are specific to one
    checkpoint, so the stream fails if the checkpoint was reset or if the store was rolled back
    without it.
    """
    progress_key = f"progress of {name}"
    checkpoint_dir = f"{location}/_streams/{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store.open(batch.sparkSession, location)
        query_id = json.loads(
            files.read_text(store.spark, f"{checkpoint_dir}/metadata")
        )["id"]
        last_commit = store.notes.get(progress_key, {"query": query_id, "batch": -1})
        if last_commit["query"] != query_id or batch_id not in (
            last_commit["batch"],
            last_commit["batch"] + 1,
        ):
            raise CheckpointMismatch(
                f"{checkpoint_dir} offers batch {batch_id} of {query_id} after {last_commit}"
            )
        if batch_id == last_commit["batch"]:
            return
        progress = {progress_key: {"query": query_id, "batch": batch_id}}
        try:
            with scratch.scope(store.spark):
                changes = compute_changes(store, batch.persist())
                store = store.commit(changes.replace, changes.append, progress)
        finally:
            batch.unpersist()
        tables_to_compact = (
            table for table in changes.append if len(store.folders(table)) > MAX_FOLDERS
        )
        store.commit({table: store.read(table) for table in tables_to_compact})

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{location}/_streams/{name}").start()
