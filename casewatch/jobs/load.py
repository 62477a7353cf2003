"""Load CSV extracts into the case table, with an audit log that accounts for every line.

A load only writes to the store's tables. Reused intermediate results are cached on the executors,
so even a killed load leaves no staging data behind.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from casewatch.cases import normalise_day_first_dates, select_attributes
from casewatch.codebook import (
    CASE_COLUMNS,
    CASE_VALUE_COLUMNS,
    REQUIRED_FIELDS,
    REQUIRED_HEADER,
)
from casewatch.folders import FileInfo, create_files_df
from casewatch.functions.columns import sum_columns
from casewatch.jobs.tables import CASES, LOAD_LOG, LOADED_FILES, REJECTED_LINES
from casewatch.scratch import cached
from casewatch.sources.extracts import (
    DIALECT,
    MAX_BATCH_BYTES,
    Dialect,
    Extracts,
    has_columns,
    batch_files,
    list_extracts,
)
from casewatch.sources.store import Changes, Store

log = logging.getLogger(__name__)


def load_folder(
    folder: str,
    store: Store,
    piece_bytes: int = MAX_BATCH_BYTES,
    dialect: Dialect = DIALECT,
) -> DataFrame:
    """Insert new cases from a folder's extracts and return the audit rows for this run.

    Records are deduplicated by key, keeping the first by file name and then line number. An
    interrupted load resumes when rerun. A folder without extracts logs a warning and does not fail.
    """
    initial_snapshot = store.snapshot()
    files = list_extracts(store.spark, folder)
    if not files:
        log.warning("there is no extract in %s", folder)
    for batch in load_batches(files, store, piece_bytes, dialect):
        log.info("committed %d files, up to %s", len(batch), batch[-1].name)
    if not store.snapshot().has(CASES):
        with store.commit() as changes:
            changes.create(CASES)
    return store.snapshot().read_beyond(LOAD_LOG, initial_snapshot)


def load_batches(
    files: Sequence[FileInfo],
    store: Store,
    piece_bytes: int = MAX_BATCH_BYTES,
    dialect: Dialect = DIALECT,
) -> Iterator[Sequence[FileInfo]]:
    """Load files in name order in batches of about ``piece_bytes``, yielding each committed batch.

    A batch's cases, audit rows, rejected lines and file list are written in a single commit.
    Files that were already committed and have not changed since are skipped.
    """
    for batch in batch_files(_get_pending_files(files, store), piece_bytes):
        with store.commit(
            work=sha256(repr((batch, dialect)).encode()).hexdigest()[:32]
        ) as changes:
            load_extracts(Extracts.from_piece(store.spark, batch, dialect), changes)
            changes.append(
                LOADED_FILES, create_files_df(store.spark, batch).coalesce(1)
            )
        yield batch


def load_extracts(extracts: Extracts, changes: Changes) -> DataFrame:
    """Insert new cases from the extracts, then write and return one audit row per file.

    An extract that lacks a required field is ``skipped``. In the others, each data line is counted
    in the first matching category: ``rejected`` (too many fields, quarantined), ``bad_key``,
    ``duplicate`` (within its file), ``already_present`` (in the table or an earlier file) or
    ``inserted``.
    """
    with cached(_parse_extracts(extracts)) as lines, cached(
        _deduplicate_records(lines, changes)
    ) as deduplicated:
        changes.append(
            CASES, deduplicated.filter("is_new").withColumn("published_at", lit(None))
        )
        audit = _build_load_audit(extracts.headers, lines, deduplicated)
        version = lit(changes.version + 1)
        written_audit = changes.append(
            LOAD_LOG, audit.withColumn("store_version", version)
        )
        file_counts = count("*"), count_if(col("status") == "skipped")
        n_files, n_skipped, n_lines, n_inserted, n_rejected = written_audit.select(
            *file_counts, *sum_columns("data_lines", "inserted", "rejected")
        ).first()
        if n_rejected:
            changes.append(REJECTED_LINES, lines.filter("complete AND over_long"))
            log.warning(
                "%d over-long lines went to the table %s",
                n_rejected,
                REJECTED_LINES.name,
            )
    log.info("read %d lines and inserted %d cases", n_lines or 0, n_inserted or 0)
    if not n_files:
        log.warning("there is no extract among the files: none has a header")
    if n_skipped:
        log.warning(
            "%d extracts lack a required field; see the table %s",
            n_skipped,
            LOAD_LOG.name,
        )
    return written_audit


def _get_pending_files(files: Sequence[FileInfo], store: Store) -> list[FileInfo]:
    snapshot = store.snapshot()
    if files and snapshot.has(LOADED_FILES):
        files_df = create_files_df(store.spark, files)
        pending_df = files_df.join(
            snapshot.read(LOADED_FILES), files_df.columns, "left_anti"
        )
        files = [FileInfo(*row) for row in pending_df.collect()]
    return sorted(set(files))


def _parse_extracts(extracts: Extracts) -> DataFrame:
    """Parse each data line into a row with only the columns that the load needs.

    The key is set only for loadable records, and ``line_text`` only for lines with too many fields.
    """
    fields = {name: get("values", index) for index, name in enumerate(REQUIRED_FIELDS)}
    fields["nu_notific"] = when(
        col("complete") & ~col("over_long"), fields["nu_notific"]
    )
    raw = extracts.data_lines(REQUIRED_HEADER).withColumns(fields)
    if extracts.dialect.day_first_dates:
        raw = normalise_day_first_dates(raw)
    metadata_columns = (
        "source_file",
        "line_no",
        "expected_fields",
        "seen_fields",
        "over_long",
        "complete",
    )
    line_text = when(col("over_long"), col("line_text"))
    return select_attributes(
        raw, [*CASE_COLUMNS, *metadata_columns], line_text=line_text
    )


def _deduplicate_records(lines: DataFrame, changes: Changes) -> DataFrame:
    """Return each key's first record, source ``files`` and ``is_new`` flag, using one shuffle.

    Keys are checked against all years, since a duplicate notification may have a different date.
    """
    keyed_records = lines.filter(isnotnull("case_id"))
    first_record = F.min(
        struct("source_file", col("line_no").alias("source_row"), *CASE_VALUE_COLUMNS)
    )
    existing_keys = changes.read_matching(CASES, keyed_records, "case_id").selectExpr(
        "case_id", "true AS stored"
    )
    return (
        keyed_records.groupBy("case_id")
        .agg(first_record.alias("first"), collect_set("source_file").alias("files"))
        .join(existing_keys, "case_id", "left")
        .select("case_id", "first.*", "files", isnull("stored").alias("is_new"))
    )


def _build_load_audit(
    headers: DataFrame, lines: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Aggregate headers, parsed lines and deduplicated records into one audit row per file."""
    files = headers.select(
        "source_file", has_columns(REQUIRED_HEADER).alias("complete")
    )
    records = lines.select("source_file", "over_long", "case_id")
    keys_per_file = deduplicated.withColumn("file", explode("files")).selectExpr(
        "file AS source_file", "is_new AND file = source_file AS inserts"
    )
    is_complete = bool_or("complete")
    n_lines = count("over_long")
    n_over_long = count_if("over_long")
    n_keyed = count("case_id")
    n_distinct = count("inserts")
    n_inserted = count_if("inserts")
    return (
        files.unionByName(records, allowMissingColumns=True)
        .unionByName(keys_per_file, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            when(is_complete, "loaded").otherwise("skipped").alias("status"),
            n_lines.alias("data_lines"),
            when(is_complete, n_over_long).otherwise(0).alias("rejected"),
            when(is_complete, n_lines - n_over_long - n_keyed)
            .otherwise(0)
            .alias("bad_key"),
            (n_keyed - n_distinct).alias("duplicate"),
            (n_distinct - n_inserted).alias("already_present"),
            n_inserted.alias("inserted"),
        )
    )
