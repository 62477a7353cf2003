"""Materialise intermediate tables in the shared folder and prepare documents for the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    struct,
)

from casewatch.folders import ManagedFolder, escape_glob_path
from casewatch.scratch import create_work_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can hold megabytes of packed arrays, so the writer must check the page size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

Materialiser = Callable[[DataFrame], DataFrame]


def saved(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder, where they survive executor loss, and read them back."""
    return _write(rows, create_work_folder(rows.sparkSession, "table").path)


def make_rolling_saver() -> Materialiser:
    """Return a function like ``saved`` that deletes its previous table after writing the next."""
    folders: list[ManagedFolder] = []

    def save(rows: DataFrame) -> DataFrame:
        folders.append(create_work_folder(rows.sparkSession, "table"))
        materialised = _write(rows, folders[-1].path)
        while len(folders) > 1:
            folders.pop(0).remove()
        return materialised

    return save


@contextmanager
def staging() -> Iterator[Materialiser]:
    """Yield a function like ``saved`` whose tables are deleted when the ``with`` block exits."""
    with ExitStack() as stack:

        def materialise(rows: DataFrame) -> DataFrame:
            folder = stack.enter_context(
                create_work_folder(rows.sparkSession, "staging")
            )
            return _write(rows, folder.path)

        yield materialise


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to Parquet and read them back.

    Shuffle cleanup is enabled during the write because the shuffle files are not needed afterwards.
    """
    spark = rows.sparkSession
    prev_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, prev_setting)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def sanitise_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the full sanitised ``text`` and ``extra_cols``.

    Other columns are dropped to avoid name collisions.
    """
    return documents.select(col("doc_id").cast("bigint"), sanitise_text(), *extra_cols)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and keep the row with the lexicographically greatest text per ``doc_id``.

    Ties are broken by a hash of all columns, so task retries pick the same row. Ids are checked
    first so that texts are shuffled only if there are duplicates.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    max_row = max_by(
        struct("*"), struct(sanitise_text(), md5(struct("*").cast("string")))
    )
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
