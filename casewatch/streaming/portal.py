"""Streaming change events derived from size checks on the portal's files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc
from pyspark.sql.streaming import DataStreamWriter

from casewatch.collection.portal import deduplicate_checks, detect_size_changes
from casewatch.operators.joins import with_join_hint
from casewatch.scratch import cached
from casewatch.sources.store import Changes, Store, Table
from casewatch.streaming.runner import create_store_writer
from casewatch.streaming.upserts import UpsertTable

_CHECK_KEY = ("url", "checked_at")
_CHECK_COLUMNS = (*_CHECK_KEY, "size_bytes")
_EVENT_COLUMNS = ("event", "size_bytes", "previous_size")

# A row version with a null event is a tombstone that retracts the previous version.
FILE_EVENTS = UpsertTable(
    Table(
        "file_events",
        "url string, checked_at timestamp_ntz, event string, size_bytes bigint, "
        "previous_size bigint, store_version bigint",
        sort_by=_CHECK_KEY,
    ),
    key=_CHECK_KEY,
    order=("store_version",),
    is_live="event IS NOT NULL",
)
CHECK_HISTORY = Table(
    "file_events_checks",
    "url string, checked_at timestamp_ntz, size_bytes bigint, month date",
    sort_by=("checked_at",),
    partition_by={"month": "trunc(date(checked_at), 'month')"},
)


def follow_file_changes(checks: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``FILE_EVENTS``, which records each URL's first appearance and size changes.

    A late-arriving check can add or retract events, so the full check history is retained. A URL's
    events are recomputed only from its earliest check in the batch onwards, using the size from
    its last preceding event as the baseline. Older monthly partitions are pruned, and only changed
    rows are written.
    """

    def process_batch(batch_df: DataFrame, changes: Changes) -> None:
        new_checks = changes.append(CHECK_HISTORY, deduplicate_checks(batch_df))
        with cached(
            new_checks.groupBy("url").agg(F.min("checked_at").alias("since"))
        ) as cutoffs:
            (min_cutoff,) = cutoffs.select(F.min("since").cast("string")).first()
            if min_cutoff is not None:
                _update_events(cutoffs, min_cutoff, changes)

    return create_store_writer(
        checks.select(*_CHECK_COLUMNS), store, FILE_EVENTS.table.name, process_batch
    )


def _update_events(cutoffs: DataFrame, min_cutoff: str, changes: Changes) -> None:
    affected_urls = with_join_hint(cutoffs)
    needs_recompute = col("checked_at") >= col("since")
    cutoff_ts = lit(min_cutoff).cast("timestamp_ntz")
    history_filter = (col("month") >= trunc(cutoff_ts, "month")) & (
        col("checked_at") >= cutoff_ts
    )
    recent_checks = (
        changes.read(CHECK_HISTORY)
        .filter(history_filter)
        .join(affected_urls, "url")
        .filter(needs_recompute)
    )
    versions = changes.read_matching(FILE_EVENTS.table, cutoffs, "url").join(
        affected_urls, "url"
    )

    with cached(FILE_EVENTS.current(versions)) as stored_events:
        last_event = F.max(struct("checked_at", "size_bytes")).alias("last")
        baseline = (
            stored_events.filter(~needs_recompute)
            .groupBy("url", "since")
            .agg(last_event)
            .select("*", "last.*")
        )
        checks = recent_checks.select(*_CHECK_COLUMNS).union(
            baseline.select(*_CHECK_COLUMNS)
        )
        with cached(deduplicate_checks(checks)) as unique_checks:
            recomputed_events = (
                detect_size_changes(unique_checks)
                .join(affected_urls, "url")
                .filter(needs_recompute)
            )
            changed_events = _diff_events(
                stored_events.filter(needs_recompute), recomputed_events
            )
            next_version = lit(changes.version + 1)
            FILE_EVENTS.upsert(
                changes, changed_events.withColumn("store_version", next_version)
            )


def _diff_events(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return inserted and updated events, plus a tombstone for each deleted event."""
    before, after = (
        df.select(*_CHECK_KEY, struct(*_EVENT_COLUMNS))
        for df in (old_events, new_events)
    )
    return (
        before.toDF(*_CHECK_KEY, "old")
        .join(after.toDF(*_CHECK_KEY, "new"), list(_CHECK_KEY), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*_CHECK_KEY, "new.*")
    )
