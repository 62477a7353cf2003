"""Working space that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from casewatch.folders import Folder, ManagedFolder, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if not active_dir or not active_dir.startswith(
            f"{Folder(spark, configured_dir).path}/"
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not active_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewatch-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a work folder under the shared checkpoint folder."""
    return ManagedFolder(spark, get_shared_folder(spark), f"{prefix}-")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, for results that are read several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back, which resets the size estimate.

    A checkpoint inherits the planner's size estimate, and each join multiplies estimates. In a
    loop they soon grow to millions of digits, and query planning hangs.
    """
    return write_and_read(rows, create_work_folder(rows.sparkSession, "table").path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as Parquet for the duration of a ``with`` block.

    Prefer this to ``materialize`` for large intermediate results: readers can prune columns,
    the planner knows the actual size, and the storage is freed on exit.
    """
    with create_work_folder(rows.sparkSession, "staging") as folder:
        yield write_and_read(rows, folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of a ``with`` block.

    Lineage is preserved, so partitions are recomputed after executor loss, and no data outlives
    the application.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back.

    Partitioned writes use a few concurrent file writers per task. With Spark's default single
    writer, each task would first sort its rows by partition and spill several times their stored
    size.
    """
    with (
        setting(rows.sparkSession, _OPEN_FILES_SETTING, "4")
        if partition_by
        else nullcontext()
    ):
        rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))
