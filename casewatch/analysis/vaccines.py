"""COVID and influenza vaccine effect estimates from stratified 2x2 contingency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    inline,
    isnotnull,
    lit,
    month,
    nullifzero,
    sqrt,
    struct,
    try_divide,
)

from casewatch.cases import AGE_COLUMNS, age_band, get_first_rows
from casewatch.codebook import (
    COVID,
    DEATH,
    INFLUENZA,
    NO,
    OTHER_CAUSES,
    RECOVERY,
    YES,
    died,
)
from casewatch.functions.columns import sum_columns
from casewatch.functions.dates import year_of
from casewatch.functions.rates import Z_95

# (vaccine name, target illness, vaccination status column)
VACCINES = (("covid", COVID, "covid_vaccinated"), ("flu", INFLUENZA, "flu_vaccinated"))


def estimate_vaccination_risk_ratio(raw: DataFrame) -> DataFrame:
    """Estimate the risk ratio of death for vaccinated vs. unvaccinated cases of the target illness.

    ``adjusted_ratio`` is the Mantel-Haenszel ratio, stratified by age band and state of residence.
    """
    is_vaccinated = col("dosed")
    conditions = {
        "vaccinated": is_vaccinated,
        "vaccinated_deaths": is_vaccinated & died(),
        "unvaccinated": ~is_vaccinated,
        "unvaccinated_deaths": ~is_vaccinated & died(),
    }
    strata = (
        _unpivot_vaccination_status(raw, "outcome", "state")
        .filter(col("has_illness") & col("outcome").isin(RECOVERY, DEATH))
        .groupBy("vaccine", "year", age_band(), "state")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    n, a, m, b = (col(name).cast("double") for name in conditions)
    return strata.groupBy("vaccine", "year").agg(
        *sum_columns(*conditions),
        try_divide(F.sum(a) * F.sum(m), F.sum(b) * F.sum(n)).alias("crude_ratio"),
        try_divide(F.sum(a * m / (n + m)), F.sum(b * n / (n + m))).alias(
            "adjusted_ratio"
        ),
    )


def estimate_vaccine_effectiveness(raw: DataFrame) -> DataFrame:
    """Estimate yearly vaccine effectiveness against severe illness, with 95% confidence intervals.

    Uses a test-negative design: patients with another known cause are the controls, since they
    presented to the same hospitals in the same way. The Mantel-Haenszel odds ratio is stratified
    by age band and month, with the Robins-Breslow-Greenland variance estimator.
    """
    is_vaccinated = col("dosed")
    has_illness = col("has_illness")
    conditions = {
        "vaccinated_cases": is_vaccinated & has_illness,
        "unvaccinated_cases": ~is_vaccinated & has_illness,
        "vaccinated_controls": is_vaccinated & ~has_illness,
        "unvaccinated_controls": ~is_vaccinated & ~has_illness,
    }
    strata = (
        _unpivot_vaccination_status(raw)
        .filter(has_illness | col("classification").isin(*OTHER_CAUSES))
        .groupBy("vaccine", "year", age_band(), month("notified_on"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    a, b, c, d = (col(name).cast("double") for name in conditions)
    stratum_size = a + b + c + d
    r = a * d / stratum_size
    s = b * c / stratum_size
    p = (a + d) / stratum_size
    sum_r = nullifzero(F.sum(r))
    sum_s = nullifzero(F.sum(s))
    variance = (
        F.sum(p * r) / sum_r**2
        + F.sum(p * s + (1 - p) * r) / (sum_r * sum_s)
        + F.sum((1 - p) * s) / sum_s**2
    ) / 2
    odds_ratio = F.sum(r) / sum_s
    error_factor = exp(Z_95 * sqrt(variance))
    return strata.groupBy("vaccine", "year").agg(
        *sum_columns(*conditions),
        (100 - 100 * odds_ratio).alias("effectiveness_pct"),
        (100 - 100 * odds_ratio * error_factor).alias("lower_pct"),
        (100 - 100 * odds_ratio / error_factor).alias("upper_pct"),
    )


def _unpivot_vaccination_status(raw: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per case and vaccine, excluding undated cases and unknown statuses."""
    status_columns = [column for _, _, column in VACCINES]
    entries = (
        struct(lit(name), lit(illness), column) for name, illness, column in VACCINES
    )
    structs = (
        entry.cast("struct<vaccine:string,illness:string,answer:string>")
        for entry in entries
    )
    return (
        get_first_rows(
            raw,
            "notified_on",
            "classification",
            *AGE_COLUMNS,
            *status_columns,
            *attributes,
        )
        .select("*", inline(array(*structs)))
        .filter(isnotnull("notified_on") & col("answer").isin(YES, NO))
        .select(
            "*",
            year_of("notified_on").alias("year"),
            (col("answer") == YES).alias("dosed"),
            (col("classification") == col("illness")).alias("has_illness"),
        )
    )
