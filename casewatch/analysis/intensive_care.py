"""ICU occupancy and length of stay. A stay is valid if its exit date is after its entry date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    percentile,
    posexplode_outer,
    when,
)

from casewatch.cases import ICU_DATE_COLUMNS, get_first_rows, stay_days
from casewatch.operators.frames import with_totals
from casewatch.operators.series import fill_gaps
from casewatch.scratch import materialize


def compute_icu_daily_census(raw: DataFrame) -> DataFrame:
    """Count ICU patients per notifying state and day, up to the latest notification date.

    Each stay becomes an admission and an exit event rather than a row per day, so a mistyped exit
    year cannot inflate the row count. The census is the running total of admissions minus exits.
    """
    # Keep a null-date row for cases without a stay, as they may have the latest notification date.
    events = posexplode_outer(when(stay_days().isNotNull(), array(*ICU_DATE_COLUMNS)))
    daily_counts = materialize(
        get_first_rows(raw, "care_state", "notified_on", *ICU_DATE_COLUMNS)
        .select("*", events.alias("is_exit", "date"))
        .groupBy(col("care_state").alias("state"), "date")
        .agg(
            count_if(col("is_exit") == 0).alias("admissions"),
            count_if(col("is_exit") == 1).alias("exits"),
            F.max("notified_on").alias("last_notified"),
        )
    )
    net_admissions = F.sum(col("admissions") - col("exits"))
    census = (
        with_totals(daily_counts, today=F.max("last_notified"))
        .filter(col("date") <= col("today"))
        .withColumn(
            "patients", net_admissions.over(Window.partitionBy("state").orderBy("date"))
        )
    )
    filled_census = fill_gaps(census, "date", "admissions", ["state"], until="today")
    return filled_census.filter(col("patients") > 0).select(
        "state", "date", "patients", "admissions"
    )


def compute_icu_stay_distribution(raw: DataFrame) -> DataFrame:
    """Compute mean, median, p90 and maximum length of stay by notifying state and classification.

    Percentiles are exact and are computed from a histogram with one row per length of stay.
    """
    days, stay_count = col("days"), col("count")
    percentiles = percentile(days, [0.5, 0.9], stay_count)
    return (
        get_first_rows(raw, "care_state", "classification", *ICU_DATE_COLUMNS)
        .withColumn("days", stay_days())
        .filter(days.isNotNull())
        .groupBy(col("care_state").alias("state"), "classification", days)
        .count()
        .groupBy("state", "classification")
        .agg(
            F.sum(stay_count).alias("stays"),
            (F.sum(days * stay_count) / F.sum(stay_count)).alias("mean_days"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
            F.max(days).alias("max_days"),
        )
    )
