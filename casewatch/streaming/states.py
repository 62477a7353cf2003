"""Streaming per-state aggregates over decoded cases. Each case must arrive exactly once.

Spark's state store holds one row of counts per state and date, regardless of case volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from casewatch.analysis.alerts import detect_rapid_growth
from casewatch.analysis.indicators import (
    aggregate_daily_counts,
    compute_indicators_from_counts,
)
from casewatch.analysis.series import STATE_KEYS, count_cases_by_state
from casewatch.scratch import materialize
from casewatch.sources.store import Changes, Store, Table
from casewatch.streaming.runner import create_store_writer

STATE_INDICATORS = Table(
    "state_indicators",
    "state string, latest_date date, growth_pct double, mortality_pct double, icu_pct double, "
    "vaccination_pct double, deaths bigint, total bigint",
)
GROWTH_ALERTS = Table(
    "growth_alerts",
    "state string, date date, recent_cases bigint, previous_cases bigint, growth_pct double",
)


def track_state_indicators(cases: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``STATE_INDICATORS`` with each state's headline indicators and latest date."""

    def process_batch(daily_counts: DataFrame, changes: Changes) -> None:
        indicators = compute_indicators_from_counts(
            daily_counts, STATE_KEYS, latest_date=F.max("notified_on")
        )
        changes.replace(STATE_INDICATORS, indicators)

    writer = create_store_writer(
        aggregate_daily_counts(cases, STATE_KEYS),
        store,
        STATE_INDICATORS.name,
        process_batch,
    )
    return writer.outputMode("complete")


def raise_growth_alerts(
    cases: DataFrame, store: Store, min_growth_pct: int = 10
) -> DataStreamWriter:
    """Maintain ``GROWTH_ALERTS``. Late-arriving cases can add or retract alerts for past dates."""

    def process_batch(daily_counts: DataFrame, changes: Changes) -> None:
        changes.replace(
            GROWTH_ALERTS,
            detect_rapid_growth(materialize(daily_counts), min_growth_pct),
        )

    daily_counts = count_cases_by_state(cases, "date")
    return create_store_writer(
        daily_counts, store, GROWTH_ALERTS.name, process_batch
    ).outputMode("complete")
