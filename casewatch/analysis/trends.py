"""Case trends by state: period comparisons, moving averages, growth rates and change points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    last_day,
    least,
    lit,
    log1p,
    min_by,
    percentile,
    regr_slope,
    regr_sxx,
    sqrt,
    try_divide,
    when,
)

from casewatch.analysis.series import (
    STATE_KEYS,
    count_cases_by_period,
    count_cases_by_state,
)
from casewatch.functions.columns import zero_if_null, sum_columns
from casewatch.functions.dates import days_between, month_of, weeks_between
from casewatch.functions.rates import growth_percent, percent
from casewatch.operators.frames import with_totals
from casewatch.operators.series import fill_gaps, rolling_sum, with_runs
from casewatch.scratch import materialize

MAX_REPORTING_GAP_WEEKS = 8

_STATE_PERIOD_KEYS = ("state", "open_week")


def compute_weekly_state_trends(cases: DataFrame) -> DataFrame:
    """Compute week-over-week and year-over-year (52-week) case growth for each state."""
    return (
        count_cases_by_period(cases, "week", STATE_KEYS)
        .withColumn("previous_cases", rolling_sum("cases", "week", STATE_KEYS, 7, 7))
        .withColumn(
            "year_ago_cases", rolling_sum("cases", "week", STATE_KEYS, 364, 364)
        )
        .withColumn("week_growth_pct", growth_percent("cases", "previous_cases"))
        .withColumn("year_growth_pct", growth_percent("cases", "year_ago_cases"))
    )


def compute_daily_moving_average(cases: DataFrame) -> DataFrame:
    """Return gap-filled daily counts per state with a 7-day moving average and running total."""
    cumulative_window = Window.partitionBy("state").orderBy("date")
    window_7d = cumulative_window.rowsBetween(-6, Window.currentRow)
    return (
        fill_gaps(
            count_cases_by_period(cases, "date", STATE_KEYS),
            "date",
            "cases",
            STATE_KEYS,
        )
        .withColumn(
            "mean_7d",
            when(count("*").over(window_7d) == 7, avg("cases").over(window_7d)),
        )
        .withColumn("cumulative_cases", F.sum("cases").over(cumulative_window))
    )


def fit_growth_rate(cases: DataFrame) -> DataFrame:
    """Fit a least-squares line to ln(1 + daily cases) for each state and month.

    The fit covers every day of the month within the table's date range. Gap filling is not needed
    because zero-case days contribute nothing to the sums and the days are evenly spaced.
    """
    daily_counts = materialize(count_cases_by_period(cases, "date", STATE_KEYS))
    start_date = greatest("month", "earliest")
    end_date = least(last_day("month"), "latest")
    centered_day = (datediff("date", start_date) + datediff("date", end_date)) / 2
    log_cases, days = log1p("cases"), col("days")
    slope = try_divide(F.sum(centered_day * log_cases), days * (days * days - 1) / 12)
    return (
        with_totals(daily_counts, earliest=F.min("date"), latest=F.max("date"))
        .withColumn("month", month_of("date"))
        .withColumn("days", days_between(start_date, end_date) + 1)
        .groupBy("state", "month", days)
        .agg(
            *sum_columns("cases"),
            exp(slope).alias("daily_factor"),
            exp(F.sum(log_cases) / days + slope * (days - 1) / 2).alias("end_level"),
        )
    )


def build_complete_weekly_series(
    cases: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return gap-filled weekly counts per state for each reporting period, up to ``as_of``.

    A nationwide gap of more than ``MAX_REPORTING_GAP_WEEKS`` ends a reporting period and is not
    zero-filled. Each period's incomplete last week, ``open_week``, is excluded, so an isolated
    case with a mistyped year adds no rows.
    """
    if as_of:
        cases = cases.filter(col("notified_on") <= as_of)
    weekly = materialize(count_cases_by_state(cases, "week"))
    calendar = with_runs(
        weekly.select("week").distinct(), "week", [], 7 * (MAX_REPORTING_GAP_WEEKS + 1)
    )
    open_week = F.max("week").over(Window.partitionBy("run")).alias("open_week")
    periods = weekly.join(calendar.select("week", open_week), "week")
    filled = fill_gaps(periods, "week", "cases", _STATE_PERIOD_KEYS, until="open_week")
    return filled.filter(col("week") < col("open_week"))


def detect_trend_change_points(
    cases: DataFrame,
    half_window_weeks: int = 4,
    min_growth_pct: float = 3.0,
    min_weeks: int = 3,
    as_of: date | None = None,
) -> DataFrame:
    """Find the weeks when a state's trend changes between ``rising``, ``steady`` and ``falling``.

    Each week's slope is fitted over a centered window of ``half_window_weeks`` on either side. A
    week is rising or falling if the absolute slope exceeds both ``min_growth_pct`` of the window
    mean per week and two Poisson standard errors. Over hundreds of weeks this yields false
    positives, so each segment must also exceed three standard errors at least once. A trend must
    last ``min_weeks`` to count as a change point. Only weeks from ``build_complete_weekly_series``
    are used, since an incomplete week would always look like a decline.
    """
    period_window = Window.partitionBy(*_STATE_PERIOD_KEYS).orderBy("week")
    centered_window = period_window.rowsBetween(-half_window_weeks, half_window_weeks)
    week_offset = weeks_between("open_week", "week")
    fitted = build_complete_weekly_series(cases, as_of).select(
        *_STATE_PERIOD_KEYS,
        "week",
        avg("cases").over(centered_window).alias("level"),
        regr_slope("cases", week_offset).over(centered_window).alias("slope"),
        regr_sxx("cases", week_offset).over(centered_window).alias("spread"),
    )

    level, slope = col("level"), col("slope")
    std_error = sqrt(try_divide(level, "spread"))
    threshold = greatest(min_growth_pct / 100 * level, 2 * std_error)
    direction = when(slope > threshold, "rising").when(-slope > threshold, "falling")
    trend = when(bool_or(F.abs(slope) > 3 * std_error), col("lean")).otherwise("steady")
    classified = fitted.withColumn("lean", direction.otherwise("steady"))
    segments = (
        with_runs(classified, "week", [*_STATE_PERIOD_KEYS, "lean"], max_gap_days=7)
        .groupBy(*_STATE_PERIOD_KEYS, "lean", "run")
        .agg(
            F.min("week").alias("week"),
            count("*").alias("weeks"),
            trend.alias("trend"),
            min_by(level, "week").alias("weekly_cases"),
            zero_if_null(percent(F.sum(slope), F.sum(level))).alias(
                "weekly_growth_pct"
            ),
        )
    )
    return (
        segments.filter(col("weeks") >= min_weeks)
        .withColumn("previous_trend", F.lag("trend").over(period_window))
        .filter(col("trend") != col("previous_trend"))
        .select(
            "state",
            "week",
            "previous_trend",
            "trend",
            "weekly_cases",
            "weekly_growth_pct",
        )
    )


def compute_endemic_channel(
    cases: DataFrame,
    baseline_years: int = 5,
    half_window_weeks: int = 2,
    as_of: date | None = None,
) -> DataFrame:
    """Compare each state's complete weeks with their seasonal baseline.

    The baseline is the same week, plus or minus ``half_window_weeks``, in up to ``baseline_years``
    previous years. ``zone`` is ``epidemic`` above the upper quartile, ``alert`` above the median,
    ``low`` below the lower quartile and ``expected`` otherwise. A state's first year has no rows.
    """
    offsets = range(-half_window_weeks, half_window_weeks + 1)
    lags = [
        7 * (52 * year + offset)
        for year in range(1, baseline_years + 1)
        for offset in offsets
    ]
    case_count, lag = col("cases"), col("lag")
    quartiles = percentile(when(lag > 0, case_count), [0.25, 0.5, 0.75])
    quartile_columns = ("lower_quartile", "median", "upper_quartile")
    lower, median, upper = map(col, quartile_columns)
    zone = when(case_count > upper, "epidemic").when(case_count > median, "alert")
    return (
        build_complete_weekly_series(cases, as_of)
        .withColumn("lag", explode(lit([0, *lags])))
        .groupBy("state", date_add("week", lag).alias("week"))
        .agg(
            F.max(when(lag == 0, case_count)).alias("cases"),
            count_if(lag > 0).alias("past_weeks"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(quartile_columns)
            ),
        )
        .filter(case_count.isNotNull() & (col("past_weeks") >= len(offsets)))
        .withColumn("zone", zone.when(case_count < lower, "low").otherwise("expected"))
        .drop("past_weeks")
    )
