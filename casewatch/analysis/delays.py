"""Notification and data-entry delays, and nowcasting of under-reported recent weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    product,
    sequence,
    try_divide,
    when,
)

from casewatch.cases import get_first_rows
from casewatch.functions.columns import sum_if
from casewatch.functions.dates import days_between, week_of, weeks_between, year_of
from casewatch.operators.frames import with_totals
from casewatch.scratch import materialize

_PERCENTILES = (50, 90, 99)


def compute_notification_delay_quantiles(
    raw: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute percentiles of days from symptom onset to notification, by notifying state and year.

    Percentiles are approximated from mergeable sketches, with a relative rank error of about
    ``1 / accuracy``.
    """
    delay = days_between("onset_on", "notified_on")
    quantiles = percentile_approx(delay, [p / 100 for p in _PERCENTILES], accuracy)
    return (
        get_first_rows(raw, "care_state", "onset_on", "notified_on")
        .filter(delay >= 0)
        .groupBy(col("care_state").alias("state"), year_of("notified_on").alias("year"))
        .agg(
            count("*").alias("cases"),
            *(
                quantiles[index].alias(f"p{p}_days")
                for index, p in enumerate(_PERCENTILES)
            ),
        )
    )


def nowcast_recent_weeks(raw: DataFrame, num_weeks: int = 12) -> DataFrame:
    """Adjust each state's latest weekly counts for cases that have not been entered yet.

    Uses the chain-ladder method: a development factor for each week of delay is estimated from
    older weeks, and each recent count is multiplied by its remaining factors.
    """
    reporting_triangle = materialize(
        get_first_rows(raw, "state", "notified_on", "entered_on")
        .filter(col("entered_on") >= col("notified_on"))
        .withColumns(
            {"week": week_of("notified_on"), "entry_week": week_of("entered_on")}
        )
        .groupBy("state", "week", "entry_week")
        .count()
    )
    cases = col("count")
    step = col("step")
    age_weeks = col("age")
    delay = weeks_between("week", "entry_week")
    cumulative_counts = (
        with_totals(reporting_triangle, today=F.max("entry_week"))
        .withColumn("step", explode(sequence(lit(0), lit(num_weeks - 1))))
        .groupBy("state", "week", weeks_between("week", "today").alias("age"), step)
        .agg(
            F.sum(cases).alias("reported"),
            sum_if(delay <= step, cases).alias("before"),
            sum_if(delay <= step + 1, cases).alias("after"),
        )
    )
    total_before, total_after = (
        F.sum(when(age_weeks > step, col(name))).over(Window.partitionBy("state", step))
        for name in ("before", "after")
    )
    return (
        cumulative_counts.withColumn(
            "factor", coalesce(try_divide(total_after, total_before), lit(1.0))
        )
        .filter(age_weeks <= step)
        .groupBy("state", "week", "reported")
        .agg((col("reported") * product("factor")).alias("estimated"))
    )
