"""Short-term forecasts of weekly case counts by state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from casewatch.analysis.series import count_cases_by_state
from casewatch.functions.columns import zero_if_null, sum_if
from casewatch.functions.dates import weeks_between
from casewatch.models.result import ModelResult
from casewatch.operators.frames import with_totals
from casewatch.scratch import materialize

# Weekly decay factors (fraction of weight retained): fast decay for the current level, slow decay
# for a state's baseline share of national cases.
_LEVEL_DECAY = 0.4
_SHARE_DECAY = 0.96
# A state's recent counts outweigh its baseline share once they exceed this many cases.
_PRIOR_CASES = 5


def weekly_case_forecast(cases: DataFrame, horizon: int = 4) -> ModelResult:
    """Forecast ``horizon`` weeks from the last, incomplete week and backtest on the preceding ones.

    The forecast is an exponentially smoothed level. Recent counts in small states are mostly
    noise, so each state's level is shrunk towards its baseline share of the national level. Each
    forecast uses only the weeks before its origin.
    """
    national_window = Window.partitionBy("split")
    baseline_share = zero_if_null(
        try_divide("usual", F.sum("usual").over(national_window))
    )
    recent = col("recent")
    expected = col("expected")
    level = (
        expected * (recent + _PRIOR_CASES) / (expected + _PRIOR_CASES) / col("weight")
    )
    predictions = materialize(
        _aggregate_histories(materialize(count_cases_by_state(cases, "week")), horizon)
        .withColumn("expected", baseline_share * F.sum(recent).over(national_window))
        .select("*", posexplode("actuals").alias("step", "actual"))
        .select(
            "state",
            date_add("origin", 7 * col("step")).alias("week"),
            "split",
            when(col("split") == "test", col("actual")).alias("actual"),
            level.alias("forecast"),
        )
    )
    mae = avg(F.abs(col("forecast") - col("actual")))
    metrics = predictions.agg(
        count("actual").alias("weeks"), mae.alias("mean_absolute_error")
    )
    return ModelResult("weekly forecast", predictions, metrics.first().asDict())


def _aggregate_histories(weekly_counts: DataFrame, horizon: int) -> DataFrame:
    """Compute decayed sums before ``origin`` and actuals from it onwards, per state and split."""
    cases = col("cases")
    lag_weeks = weeks_between("week", "origin")

    def sum_with_decay(decay: float) -> Column:
        return sum_if(lag_weeks > 0, cases * F.pow(decay, lag_weeks - 1))

    origins = create_map(
        lit("test"), date_sub("last", 7 * horizon), lit("future"), "last"
    )
    history_weeks = greatest(weeks_between(F.min("first"), "origin"), lit(1))
    return (
        with_totals(weekly_counts, first=F.min("week"), last=F.max("week"))
        .select("*", explode(origins).alias("split", "origin"))
        .groupBy("state", "split", "origin")
        .agg(
            sum_with_decay(_LEVEL_DECAY).alias("recent"),
            sum_with_decay(_SHARE_DECAY).alias("usual"),
            ((1 - F.pow(_LEVEL_DECAY, history_weeks)) / (1 - _LEVEL_DECAY)).alias(
                "weight"
            ),
            array(
                *(sum_if(lag_weeks == -step, cases) for step in range(horizon))
            ).alias("actuals"),
        )
    )
