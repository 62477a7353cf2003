"""Estimation of the effective reproduction number (Rt) from symptom onset dates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, posexplode, sqrt

from casewatch.cases import get_first_rows
from casewatch.functions.columns import sum_if
from casewatch.functions.dates import week_of
from casewatch.functions.rates import Z_95
from casewatch.operators.frames import with_totals
from casewatch.operators.series import build_time_series
from casewatch.scratch import materialize

# Unnormalised weights for 1 to 14 days between symptom onset in a primary and a secondary case,
# following a gamma density with a mean of 4.5 days.
SERIAL_INTERVAL = tuple(days**2 * math.exp(-days / 1.5) for days in range(1, 15))


def estimate_reproduction_numbers(
    raw: DataFrame, serial_interval: Sequence[float] = SERIAL_INTERVAL
) -> DataFrame:
    """Estimate Rt by home state and week of onset, with a 95% credible interval.

    Uses the estimator of Cori et al. (2013): weekly cases divided by the infection pressure from
    earlier cases, with a Gamma(1, 1) prior. Cases with a null state or date are excluded, as are
    those with onset after notification, which are assumed to be data-entry errors. Estimates for
    the latest weeks are biased low until their cases have been entered.
    """
    cases = get_first_rows(raw, "state", "onset_on", "notified_on").dropna()
    valid_cases = cases.filter(col("onset_on") <= col("notified_on"))
    daily_counts = materialize(
        build_time_series(
            valid_cases, "onset_on", "date", ["state"], count=F.count("*")
        )
    )

    weights = lit([0.0, *(weight / sum(serial_interval) for weight in serial_interval)])
    count = col("count")
    target_date = date_add("date", "days")
    shape = col("cases") + 1
    rate = col("pressure") + 1
    return (
        with_totals(daily_counts, latest=F.max("date"))
        .select("*", posexplode(weights).alias("days", "share"))
        .filter(target_date <= col("latest"))
        .groupBy("state", week_of(target_date).alias("week"))
        .agg(
            sum_if(col("days") == 0, count).alias("cases"),
            F.sum(count * col("share")).alias("pressure"),
        )
        .filter(col("pressure") > 0)
        .select(
            "state",
            "week",
            "cases",
            (shape / rate).alias("reproduction_number"),
            _gamma_quantile(shape, rate, -Z_95).alias("lower"),
            _gamma_quantile(shape, rate, Z_95).alias("upper"),
        )
    )


def _gamma_quantile(shape: Column, rate: Column, z: float) -> Column:
    """Return the Wilson-Hilferty approximation of the gamma quantile for z-score ``z``."""
    return shape / rate * F.pow(1 - 1 / (9 * shape) + z / sqrt(9 * shape), 3)
