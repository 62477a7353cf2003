"""Versioned Parquet tables with atomic multi-table commits.

Spark's append and overwrite modes expose partial output when a job is interrupted. Here every
write goes to a new folder, and a job commits by publishing a small JSON manifest of active files::

    <location>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <location>/_commits/<version>.json

Readers use the latest manifest. Superseded files stay on disk, so running readers are unaffected
and earlier versions remain readable. Each location supports one writer at a time; a concurrent
writer that started from the same version fails on commit.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, substring_index
from pyspark.sql.types import StructType

from casewatch.folders import Folder, ManagedFolder, escape_glob_path
from casewatch.functions.columns import quoted
from casewatch.operators.frames import empty_frame
from casewatch.operators.joins import with_join_hint, prefilter_by_keys


@dataclass(frozen=True)
class Table:
    """The schema and physical layout of a stored table.

    ``partition_by`` maps each partition column, which must be in the schema, to the expression
    that computes it. Files are sorted by ``sort_by``, which lets scans skip row groups.
    """

    name: str
    schema: str
    sort_by: tuple[str, ...] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)


class Snapshot:
    """All tables of a store at one version, and the job ``progress`` committed with them."""

    def __init__(self, spark: SparkSession, root: Folder, version: int):
        self._spark = spark
        self._root = root
        self.version = version
        manifest = (
            json.loads(root.read_text(_get_commit_path(version))) if version else {}
        )
        # Per table: the size of each active file, and any columns added to the declared schema.
        self.files: dict[str, dict[str, int]] = manifest.get("files", {})
        self.added_columns: dict[str, dict[str, str]] = manifest.get(
            "added_columns", {}
        )
        self.progress: dict[str, Any] = manifest.get("progress", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.files

    def size_bytes(self, table: Table) -> int:
        """Return the total size of the table's active files."""
        return sum(self._sizes(table).values())

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._scan(table, self._sizes(table))

    def read_matching(self, table: Table, source_df: DataFrame, key: str) -> DataFrame:
        """Read the target side of a merge: at least the rows whose key occurs in ``source_df``."""
        target_df = self.read(table)
        return (
            prefilter_by_keys(target_df, source_df, key).hint("merge")
            if self._sizes(table)
            else target_df
        )

    def read_beyond(self, table: Table, other: Snapshot) -> DataFrame:
        """Read the table's files that are active in this snapshot but not in ``other``."""
        return self._scan(table, self._sizes(table).keys() - other._sizes(table).keys())

    def _sizes(self, table: Table) -> dict[str, int]:
        return self.files.get(table.name, {})

    def _added(self, table: Table) -> dict[str, str]:
        return self.added_columns.get(table.name, {})

    def _schema(self, table: Table) -> str:
        return ", ".join([table.schema, *map(" ".join, self._added(table).items())])

    def _scan(self, table: Table, files: Collection[str]) -> DataFrame:
        if not files:
            return empty_frame(self._spark, self._schema(table))
        base_path = self._root.child(table.name)
        reader = self._spark.read.schema(f"{self._schema(table)}, write string")
        paths = (escape_glob_path(f"{base_path}/{file}") for file in sorted(files))
        return reader.option("basePath", base_path).parquet(*paths).drop("write")


class Changes(Snapshot):
    """An open transaction. It reads its own writes, which stay invisible to others until commit."""

    def __init__(
        self, spark: SparkSession, root: Folder, version: int, work: str | None = None
    ):
        super().__init__(spark, root, version)
        self._named_folder = work and f"write={version + 1}-{work}"
        self._written: list[ManagedFolder] = []
        self._touched: set[str] = set()

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        self.files.setdefault(table.name, {})

    def widen(self, table: Table, columns: Mapping[str, str]) -> None:
        """Add columns to the schema from a name-to-type mapping. Rows that lack them get nulls."""
        self.added_columns[table.name] = self._added(table) | dict(columns)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows without modifying existing files, and return the written rows."""
        aligned_df = self._shaped(table, rows)
        if table.partition_by or table.sort_by:
            # Rebalancing merges small partitions and splits skewed ones into evenly sized files.
            aligned_df = aligned_df.hint("rebalance", *table.partition_by)
        return self._write(table, aligned_df)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, and return the written rows."""
        self.files[table.name] = {}
        return self.append(table, rows)

    def compact(self, table: Table, rows: DataFrame) -> None:
        """Overwrite like ``replace``, range-partitioning the files by the ``sort_by`` columns."""
        self.files[table.name] = {}
        aligned_df = self._shaped(table, rows)
        self._write(
            table, aligned_df.repartitionByRange(*table.partition_by, *table.sort_by)
        )

    def replace_keys(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows whose key is in the single-column ``keys``, then insert ``rows``.

        Only files that contain a matching key are rewritten. ``keys`` is read several times.
        """
        if file_sizes := self._sizes(table):
            (key,), hinted_keys = keys.columns, with_join_hint(keys)
            path = substring_index(
                "_metadata.file_path", "/", -2 - len(table.partition_by)
            )
            key_locations = prefilter_by_keys(
                self.read(table).select(key, path.alias("file")), keys, key
            )
            matches = (
                key_locations.join(hinted_keys, key, "left_semi")
                .select("file")
                .distinct()
            )
            files_to_rewrite = {row.file for row in matches.collect()}
            unmatched_df = self._scan(table, files_to_rewrite).join(
                hinted_keys, key, "left_anti"
            )
            rows = unmatched_df.unionByName(rows, allowMissingColumns=True)
            self.files[table.name] = {
                file: file_sizes[file] for file in file_sizes.keys() - files_to_rewrite
            }
        self.append(table, rows)

    def drop(self, name: str) -> None:
        """Drop the named table if it exists."""
        self.files.pop(name, None)
        self.added_columns.pop(name, None)

    def discard(self) -> None:
        """Roll back this run's writes. The transaction must not be committed afterwards."""
        has_conflict = self._root.has(_get_commit_path(self.version + 1))
        for folder in self._written:
            if not (has_conflict and folder.name == self._named_folder):
                folder.remove()

    def _shaped(self, table: Table, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self._schema(table))
        column_exprs = {
            name: lit(None) for name in self._added(table) if name not in rows.columns
        }
        column_exprs |= {name: expr(sql) for name, sql in table.partition_by.items()}
        return (
            rows.withColumns(column_exprs)
            .selectExpr(*map(quoted, schema.names))
            .to(schema)
        )

    def _write(self, table: Table, rows: DataFrame) -> DataFrame:
        table_dir = Folder(self._spark, self._root.child(table.name))
        folder_name = None if table.name in self._touched else self._named_folder
        self._touched.add(table.name)
        if not (folder_name and table_dir.has(f"{folder_name}/_SUCCESS")):
            folder_name = self._new_folder(table_dir, folder_name)
            if table.sort_by:
                rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
            rows.write.partitionBy(*table.partition_by).parquet(
                table_dir.child(folder_name)
            )
        part_files = table_dir.find(
            f"{folder_name}/{'*/' * len(table.partition_by)}part-*"
        )
        added_files = {
            file.path.removeprefix(f"{table_dir.path}/"): file.size_bytes
            for file in part_files
        }
        self.files[table.name] = self._sizes(table) | added_files
        return self._scan(table, added_files)

    def _new_folder(self, table_dir: Folder, preferred_name: str | None) -> str:
        """Use ``preferred_name`` if free, else a unique name, leaving partial output untouched."""
        if preferred_name and not table_dir.has(preferred_name):
            self._written.append(
                ManagedFolder(self._spark, table_dir.path, preferred_name, unique=False)
            )
        else:
            self._written.append(ManagedFolder(self._spark, table_dir.path, "write="))
        return self._written[-1].name


class Store:
    """The versioned tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def version(self) -> int:
        """Return the latest version. Versions are contiguous, so binary search can find it."""

        def is_missing(version: int) -> bool:
            return not self.root.has(_get_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at the given version, defaulting to the latest."""
        return Snapshot(
            self.spark, self.root, self.version() if version is None else version
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self, work: str | None = None) -> Iterator[Changes]:
        """Commit all changes in a ``with`` block atomically on exit, or roll back if it fails.

        A job can pass a digest of its input as ``work``. Its first output folder in each table is
        then named after the digest, so a killed job can reuse completed writes on restart.
        """
        changes = Changes(self.spark, self.root, self.version(), work)
        try:
            yield changes
        except BaseException:
            changes.discard()
            raise
        manifest = {
            name: getattr(changes, name)
            for name in ("files", "added_columns", "progress")
        }
        try:
            self.root.write_text(
                _get_commit_path(changes.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            changes.discard()
            raise RuntimeError(
                f"another job changed {self.root.path}; run again"
            ) from error


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"
