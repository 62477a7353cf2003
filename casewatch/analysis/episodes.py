"""Record linkage for patients with multiple notification numbers, e.g. after a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from casewatch.cases import get_first_rows
from casewatch.codebook import FEMALE, MALE
from casewatch.operators.graph import label_components
from casewatch.operators.joins import with_join_hint
from casewatch.operators.series import with_runs
from casewatch.scratch import materialize


def link_patient_episodes(raw: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Label each case with its episode's minimum ``case_id`` and case count.

    Two cases are linked if they share sex, birth date and either home or notifying municipality,
    and were notified within ``max_gap_days``. An episode is a connected component of these links.

    To avoid a pairwise join, the dates within each blocking key are sessionised into runs, and
    each case gets one edge to the minimum ``case_id`` of its run. This yields the same components
    with at most two edges per case.
    """
    cases = materialize(
        get_first_rows(raw, "sex", "born_on", "notified_on", "home_code", "care_code")
    )
    blocking_keys = ["born_on", "place", "role", "male"]
    daily_keys = [*blocking_keys, "notified_on"]
    candidates = (
        cases.filter(col("sex").isin(MALE, FEMALE))
        .withColumn("male", col("sex") == MALE)
        .select("*", posexplode(array("home_code", "care_code")).alias("role", "place"))
        .select("case_id", *daily_keys)
        .dropna()
    )
    daily_counts = candidates.groupBy(*daily_keys).agg(
        F.min("case_id").alias("least"), count("*").alias("cases")
    )
    run_window = Window.partitionBy(*blocking_keys, "run")
    runs = with_runs(daily_counts, "notified_on", blocking_keys, max_gap_days).select(
        *daily_keys,
        F.min("least").over(run_window).alias("dst"),
        F.sum("cases").over(run_window).alias("cases"),
    )
    multi_case_runs = materialize(runs.filter(col("cases") > 1))
    edges = candidates.join(with_join_hint(multi_case_runs), daily_keys).select(
        col("case_id").alias("src"), "dst"
    )
    labels = label_components(cases.select(col("case_id").alias("node")), edges)
    return labels.toDF("case_id", "episode_id", "episode_cases")
