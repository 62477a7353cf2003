"""Streaming jobs that maintain the case tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from casewatch.cases import decode
from casewatch.codebook import CASE_SCHEMA, ORIGIN_SCHEMA, PUBLICATION_ORDER
from casewatch.folders import NO_CHECKSUM_OPTIONS, FileInfo, Folder, escape_glob_path
from casewatch.jobs.load import load_batches
from casewatch.sources.extracts import DIALECT, SUFFIX, Dialect, list_extracts
from casewatch.sources.lines import HIDDEN_FILE_PREFIXES
from casewatch.sources.store import Changes, Store, Table
from casewatch.streaming.runner import (
    create_checkpointed_writer,
    create_file_stream_reader,
    create_store_writer,
)
from casewatch.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)

LATEST_CASES = UpsertTable(
    Table("latest_cases", f"{CASE_SCHEMA}, {ORIGIN_SCHEMA}", sort_by=("case_id",)),
    key=("case_id",),
    order=PUBLICATION_ORDER,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_extracts(
    folder: str, store: Store, dialect: Dialect = DIALECT
) -> DataStreamWriter:
    """Watch a folder and load each new extract using the batch loader.

    Files must arrive fully written and under a new name. Spark's file source skips names starting
    with ``_`` or ``.``, so each micro-batch lists those explicitly, and a heartbeat stream ensures
    that every trigger runs a batch. Replays are idempotent because loaded files are skipped.
    """
    spark = store.spark
    input_path = Folder(store.spark, folder).path
    file_name = substring_index("path", "/", -1)
    file_stream = (
        create_file_stream_reader(spark)
        .options(
            recursiveFileLookup=True, pathGlobFilter=f"*{SUFFIX}", **NO_CHECKSUM_OPTIONS
        )
        .load(escape_glob_path(input_path), "binaryFile", _BINARY_FILE_SCHEMA)
        .filter(col("path") == concat(lit(f"{input_path}/"), file_name))
        .select(
            file_name.alias("name"),
            "path",
            "length",
            unix_millis("modificationTime").alias("ms"),
        )
    )
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )

    def load_files(batch_df: DataFrame, _: int) -> None:
        files = [FileInfo(*row) for row in batch_df.collect() if row.path]
        files += [
            file
            for prefix in HIDDEN_FILE_PREFIXES
            for file in list_extracts(spark, input_path, prefix)
        ]
        for file_batch in load_batches(files, store, dialect=dialect):
            log.info(
                "committed %d files, up to %s", len(file_batch), file_batch[-1].name
            )

    stream = file_stream.unionByName(heartbeat.select(), allowMissingColumns=True)
    return create_checkpointed_writer(stream, store, "ingest_extracts").foreachBatch(
        load_files
    )


def upsert_cases(raw: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each case's latest published row into ``LATEST_CASES``, in any arrival order."""

    def upsert_batch(batch_df: DataFrame, changes: Changes) -> None:
        LATEST_CASES.upsert(changes, LATEST_CASES.current(batch_df))

    return create_store_writer(
        decode(raw), store, LATEST_CASES.table.name, upsert_batch
    )
