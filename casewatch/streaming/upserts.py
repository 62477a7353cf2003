"""Streaming upsert tables whose amortized write cost scales with batch size, not table size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casewatch.operators.dedupe import last_per_key
from casewatch.sources.store import Changes, Store, Table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table to which batches append new row versions.

    The current row for each ``key`` is the latest by ``order``, provided it satisfies the SQL
    predicate ``is_live``. Compaction removes all other rows whenever the table doubles in size,
    which bounds the total rewrite cost at twice the data written by the batches.
    """

    table: Table
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_live: str = "true"

    def read(self, store: Store) -> DataFrame:
        """Read the current row for each key."""
        return self.current(store.read(self.table))

    def current(self, versions: DataFrame) -> DataFrame:
        """Return each key's latest row if it is live. Requires all versions of the given keys."""
        latest = last_per_key(versions, self.key, self.order)
        return latest.filter(expr(self.is_live)).select(*versions.columns)

    def upsert(self, changes: Changes, versions: DataFrame) -> None:
        """Append row versions, which may arrive out of order, and compact the table if needed."""
        changes.append(self.table, versions)
        compacted_size_key = f"{self.table.name}_compact_bytes"
        size_bytes = changes.size_bytes(self.table)
        if size_bytes > 2 * changes.progress.setdefault(compacted_size_key, size_bytes):
            changes.compact(self.table, self.current(changes.read(self.table)))
            changes.progress[compacted_size_key] = changes.size_bytes(self.table)
