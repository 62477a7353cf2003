"""Read file streams and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from casewatch.folders import escape_glob_path
from casewatch.sources.store import Changes, Store

FILES_PER_BATCH = 1000

_PROGRESS = "_streams"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts new files regardless of their modification time."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in a directory."""
    reader = create_file_stream_reader(spark).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.schema(schema).parquet(escape_glob_path(input_dir))


def create_checkpointed_writer(
    stream_df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Create a stream writer whose checkpoint location is inside the store."""
    return stream_df.writeStream.option(
        "checkpointLocation", store.root.child(f"{_PROGRESS}/{name}")
    )


def create_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Changes], object],
) -> DataStreamWriter:
    """Create a writer that runs ``process_batch`` on each batch and checkpoints inside the store.

    The batch ID is committed atomically with its changes, making writes idempotent. If the job
    stops before Spark updates its checkpoint, the replayed batch leaves the store unchanged.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Track progress per query ID: a new checkpoint has a new ID and restarts batch IDs at zero.
        query_id = json.loads(store.root.read_text(f"{_PROGRESS}/{name}/metadata"))[
            "id"
        ]
        if batch_id <= store.snapshot().progress.get(query_id, -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as changes:
            process_batch(batch_df, changes)
            changes.progress[query_id] = batch_id

    return create_checkpointed_writer(stream_df, store, name).foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
