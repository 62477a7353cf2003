"""Incrementally maintain a summary of the case table by day and state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from casewatch.analysis.indicators import COUNT_COLUMNS, aggregate_daily_counts
from casewatch.jobs.tables import CASES, DAILY_SUMMARY
from casewatch.operators.series import merge_counts
from casewatch.sources.store import Store

_SUMMARY_KEYS = ("notified_on", "state")


def refresh_daily_summary(store: Store) -> DataFrame:
    """Refresh the daily summary from the current case table and return it.

    The first call aggregates all cases. Later calls read only the files added or removed since
    the last refresh, whichever job wrote them, so loads are never double-counted and corrections
    are applied. ``added`` is the net change in cases per day and state since the first call.
    """
    with store.commit() as txn:
        previous_snapshot = store.snapshot(txn.progress.get(DAILY_SUMMARY.name, 0))
        added_expr = count("*") if txn.has(DAILY_SUMMARY) else lit(0)
        added_counts = aggregate_daily_counts(
            txn.read_beyond(CASES, previous_snapshot), ["state"], added=added_expr
        )
        removed_counts = aggregate_daily_counts(
            previous_snapshot.read_beyond(CASES, txn), ["state"], added=added_expr
        )
        retractions = removed_counts.withColumns(
            {name: -col(name) for name in (*COUNT_COLUMNS, "added")}
        )
        summary = merge_counts(
            [txn.read(DAILY_SUMMARY), added_counts, retractions], _SUMMARY_KEYS
        )
        txn.progress[DAILY_SUMMARY.name] = txn.version
        return txn.replace(DAILY_SUMMARY, summary.filter("cases > 0"))
