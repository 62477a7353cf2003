"""Detection of outbreaks, epidemic waves, rapid growth and hospital case clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
)

from casewatch.analysis.series import (
    STATE_KEYS,
    count_cases_by_period,
    count_cases_by_state,
)
from casewatch.cases import get_first_rows
from casewatch.codebook import died
from casewatch.functions.columns import sum_if, sum_columns
from casewatch.functions.dates import weeks_between
from casewatch.functions.rates import growth_percent
from casewatch.operators.frames import with_totals
from casewatch.operators.series import rolling_sum, with_runs
from casewatch.scratch import materialize

_MUNICIPALITY_KEYS = ("municipality_code",)


def detect_outbreaks(
    raw: DataFrame, baseline_weeks: int = 8, num_stddevs: int = 3, min_cases: int = 5
) -> DataFrame:
    """Return the weeks in which a municipality's resident cases exceed a rolling threshold.

    The test, cases > mean + num_stddevs * sd, is squared and evaluated in integer arithmetic, so
    floating-point error cannot trigger an alert for a week exactly at the threshold.
    """
    by, n = _MUNICIPALITY_KEYS, baseline_weeks
    resident_cases = get_first_rows(raw, "notified_on", "home_code").withColumnRenamed(
        "home_code", *by
    )
    weekly_counts = materialize(
        count_cases_by_period(resident_cases.dropna(), "week", by)
    )

    cases = col("cases").cast("decimal(13, 0)")
    total = col("total")
    scaled_excess = n * cases - total
    scaled_variance = n * col("squares") - total * total
    return (
        with_totals(weekly_counts, first_week=F.min("week"))
        .withColumn("total", rolling_sum(cases, "week", by, 7 * n, 7))
        .withColumn("squares", rolling_sum(cases * cases, "week", by, 7 * n, 7))
        .filter((cases >= min_cases) & (weeks_between("first_week", "week") >= n))
        .filter(
            (scaled_excess > 0)
            & (
                (n - 1) * scaled_excess * scaled_excess
                > n * num_stddevs**2 * scaled_variance
            )
        )
        .select(
            *weekly_counts.columns,
            (total.cast("double") / n).alias("baseline_mean"),
            sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_sd"),
        )
    )


def detect_epidemic_waves(
    cases: DataFrame, factor: float = 1.5, min_weeks: int = 3
) -> DataFrame:
    """Return each state's epidemic waves with their peak week, total cases and total deaths.

    A wave is at least ``min_weeks`` consecutive weeks above ``factor`` times the state's mean.
    """
    weekly_counts = materialize(count_cases_by_state(cases, "week", deaths=died()))
    weeks_above_threshold = (
        with_totals(
            weekly_counts, all_weeks=weeks_between(F.min("week"), F.max("week")) + 1
        )
        .withColumn("all_cases", F.sum("cases").over(Window.partitionBy("state")))
        .filter(col("cases") * col("all_weeks") > factor * col("all_cases"))
    )
    return (
        with_runs(weeks_above_threshold, "week", STATE_KEYS, max_gap_days=7)
        .groupBy("state", "run")
        .agg(
            count("*").alias("weeks"),
            F.min("week").alias("start_week"),
            F.max("week").alias("end_week"),
            *sum_columns("cases", "deaths"),
            min_by("week", struct(-col("cases"), "week")).alias("peak_week"),
            F.max("cases").alias("peak_cases"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("run", "weeks")
    )


def detect_rapid_growth(daily_counts: DataFrame, min_growth_pct: int = 10) -> DataFrame:
    """Return the dates on which a state's rolling week-over-week growth reaches ``min_growth_pct``.

    ``daily_counts`` must be materialised, with columns ``state``, ``date`` and ``cases``. Each
    count is exploded to the 14 dates whose lookback window includes it, so dates without cases
    are covered too.
    """
    lag_days = col("age")
    recent = col("recent_cases")
    previous = col("previous_cases")
    return (
        with_totals(daily_counts, latest=F.max("date"))
        .withColumn("age", explode(sequence(lit(0), lit(13))))
        .withColumn("date", date_add("date", lag_days))
        .filter(col("date") <= col("latest"))
        .groupBy("state", "date")
        .agg(
            sum_if(lag_days < 7, col("cases")).alias("recent_cases"),
            sum_if(lag_days >= 7, col("cases")).alias("previous_cases"),
        )
        .filter((previous > 0) & (100 * recent >= (100 + min_growth_pct) * previous))
        .withColumn("growth_pct", growth_percent(recent, previous))
    )


def detect_case_clusters(
    daily_counts: DataFrame, max_gap_days: int = 7, min_cases: int = 2
) -> DataFrame:
    """Group each municipality's cases into clusters, splitting at gaps over ``max_gap_days``.

    ``daily_counts`` must have the columns ``municipality_code``, ``date`` and ``cases``.
    """
    return (
        with_runs(daily_counts, "date", _MUNICIPALITY_KEYS, max_gap_days)
        .groupBy(*_MUNICIPALITY_KEYS, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *sum_columns("cases"),
        )
        .filter(col("cases") >= min_cases)
        .drop("run")
    )
