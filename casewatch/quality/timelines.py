"""Date quality checks: formats, chronological order and reporting gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    inline,
    isnull,
    lead,
    lit,
    regexp_replace,
    struct,
    to_date,
)

from casewatch.analysis.series import count_cases_by_period
from casewatch.cases import get_date_fields, get_first_rows
from casewatch.functions.columns import sum_if, sum_columns
from casewatch.functions.parsing import is_missing, iso_date
from casewatch.operators.joins import lookup_join
from casewatch.scratch import materialize

# Pairs of case events where the first must not be later than the second.
EVENT_ORDER = (
    ("born_on", "onset_on"),
    ("onset_on", "notified_on"),
    ("notified_on", "entered_on"),
    ("onset_on", "closed_on"),
    ("icu_from", "icu_until"),
    ("icu_until", "closed_on"),
)


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Count each format (``shape``, e.g. ``99/99/9999``) per file and date field, with an example.

    ``readable`` counts the values that cleaning can parse as dates. Identical values are aggregated
    first, so each is parsed only once per file and field.
    """
    format_pattern = regexp_replace(regexp_replace("text", r"\p{L}", "a"), r"\d", "9")
    return (
        raw_df.unpivot("source_file", get_date_fields(raw_df), "field", "text")
        .filter(~is_missing("text"))
        .groupBy("source_file", "field", "text")
        .count()
        .groupBy("source_file", "field", format_pattern.alias("shape"))
        .agg(
            F.sum("count").alias("occurrences"),
            sum_if(iso_date("text").isNotNull(), col("count")).alias("readable"),
            F.min("text").alias("example"),
        )
    )


def find_timeline_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return one row per case and ``EVENT_ORDER`` pair whose dates are out of order."""
    events = dict.fromkeys(event for pair in EVENT_ORDER for event in pair)
    pairs = (struct(*map(lit, pair), *map(to_date, pair)) for pair in EVENT_ORDER)
    output_cols = ("first_event", "second_event", "first_date", "second_date")
    return (
        get_first_rows(raw_df, *events)
        .select("case_id", inline(array(*pairs)).alias(*output_cols))
        .filter(col("first_date") > col("second_date"))
    )


def find_reporting_gaps(
    raw_df: DataFrame, min_expected: float = 7, as_of: date | None = None
) -> DataFrame:
    """Find each municipality's reporting gaps with at least ``min_expected`` expected cases.

    The expected count is the municipality's overall share of cases times the national count during
    the gap, so low-incidence seasons are not flagged. Observing zero cases when seven are expected
    happens by chance about once in a thousand times.
    A gap is ``ongoing`` if it extends to the latest national notification on or before ``as_of``.
    Cases dated after their file's publication are treated as data entry errors and excluded.
    """
    code_col = "municipality_code"
    is_future_dated = (col("notified_on") > col("published_at")).eqNullSafe(True)
    valid_rows = get_first_rows(
        raw_df, "care_code", "notified_on", "published_at"
    ).filter(~is_future_dated)
    cases = valid_rows.select(col("care_code").alias(code_col), "notified_on")
    if as_of:
        cases = cases.filter(col("notified_on") <= as_of)
    daily_counts = materialize(
        count_cases_by_period(cases.dropna(), "date", [code_col])
    )

    global_window = Window.partitionBy()
    running_total = F.sum("cases").over(global_window.orderBy("date"))
    national_daily_counts = daily_counts.groupBy("date").agg(*sum_columns("cases"))
    national_totals = national_daily_counts.select(
        "date",
        (running_total - col("cases")).alias("before"),
        running_total.alias("after"),
        F.sum("cases").over(global_window).alias("total"),
        F.max("date").over(global_window).alias("today"),
    )

    municipality_window = Window.partitionBy(code_col)
    next_report = lead(struct("date", "before")).over(
        municipality_window.orderBy("date")
    )
    national_cases_in_gap = coalesce("next.before", "total") - col("after")
    return (
        lookup_join(daily_counts, materialize(national_totals), ["date"])
        .withColumns(
            {
                "next": next_report,
                "share": F.sum("cases").over(municipality_window) / col("total"),
            }
        )
        .select(
            code_col,
            date_add("date", 1).alias("silent_from"),
            coalesce(date_sub("next.date", 1), "today").alias("silent_until"),
            isnull("next").alias("ongoing"),
            (col("share") * national_cases_in_gap).alias("expected_cases"),
        )
        .filter(col("expected_cases") >= min_expected)
    )
