"""Compare models and estimates on the sample tables with simple baselines and exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from casewatch.plans import models, places, quality
from casewatch.plans.catalog import with_shared_ctes
from tests.comparison import get_data_dir, run_sql


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request):
    return get_data_dir(request.param)


def exact(folder: str, statement: str) -> pd.DataFrame:
    return run_sql(folder, with_shared_ctes(statement)).to_pandas()


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def test_death_risk_is_calibrated_and_beats_age_baseline(spark, folder):
    ages_sql = """
        SELECT case_id, nu_idade_n_number AS amount, coalesce(if(amount BETWEEN 0 AND 120,
            CASE tp_idade_number WHEN 2 THEN amount // 12 WHEN 3 THEN amount END, NULL), 0) AS age
        FROM first_rows"""
    predictions = (
        models.death_risk_model(spark, folder).where("split = 'test'").toPandas()
    )
    test_rows = predictions.merge(exact(folder, ages_sql))
    auc, age_auc = (
        area_under_roc(test_rows[name], test_rows.died) for name in ("risk", "age")
    )
    assert auc > age_auc + 0.02
    assert test_rows.risk.mean() == pytest.approx(test_rows.died.mean(), abs=0.03)


def test_icu_stay_beats_median_baseline(spark, folder):
    predictions = models.icu_stay_model(spark, folder).toPandas()
    test_rows = predictions[predictions.split == "test"]
    median_stay = predictions[predictions.split == "train"].stay_days.median()
    error = np.log(test_rows.predicted_days / test_rows.stay_days).abs().mean()
    assert error < np.log(median_stay / test_rows.stay_days).abs().mean()


def test_cause_model_beats_majority_class_baseline(spark, folder):
    predictions = models.impute_classification(spark, folder).toPandas()
    test_rows = predictions[predictions.split == "test"]
    majority_class = predictions[predictions.split == "train"].known_code.mode()[0]
    accuracy = (test_rows.predicted_code == test_rows.known_code).mean()
    assert accuracy > (test_rows.known_code == majority_class).mean() + 0.15


def test_forecast_beats_prior_year_mean_baseline(spark, folder):
    test_rows = (
        models.weekly_case_forecast(spark, folder).where("split = 'test'").toPandas()
    )
    baseline_sql = f"""SELECT state, count(*) / 52 AS usual FROM held_cases
        WHERE DATE '{test_rows.week.min()}' - week BETWEEN 7 AND 364 GROUP BY 1"""
    joined = test_rows.merge(exact(folder, baseline_sql), "left").fillna({"usual": 0})
    assert (joined.forecast - joined.actual).abs().mean() < (
        joined.usual - joined.actual
    ).abs().mean()


def test_seasonal_clusters_are_compact_and_stable(spark, folder):
    clusters_df = models.seasonal_profile_clusters(spark, folder)
    result = clusters_df.toPandas().set_index("municipality_code")
    cases = exact(
        folder, "SELECT home_code AS code, month(notified_on) AS month FROM first_rows"
    )
    profiles = pd.crosstab(cases.code, cases.month, normalize="index").loc[result.index]
    centroids = profiles.groupby(result.cluster).mean()
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert len(centroids) == 4
    assert np.isclose(min_distances, result.distance).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_approx_overlaps_are_close_to_exact_values(spark, folder):
    overlaps_sql = """
        WITH keys AS (
            SELECT source_file, case_id, count(*) OVER (PARTITION BY source_file) AS size
            FROM decoded WHERE case_id IS NOT NULL GROUP BY 1, 2)
        SELECT a.source_file AS file_a, b.source_file AS file_b,
            count(*) / (a.size + b.size - count(*)) AS exact
        FROM keys AS a JOIN keys AS b USING (case_id)
        WHERE file_a < file_b GROUP BY 1, 2, a.size, b.size"""
    estimates = quality.approx_extract_overlap(spark, folder).toPandas()
    pairs = estimates.merge(exact(folder, overlaps_sql), "outer").fillna({"exact": 0})
    assert len(estimates) > 0
    assert pairs[pairs.overlap.isna()].exact.lt(0.15).all()
    assert (pairs.overlap - pairs.exact).abs().max() < 0.05


def test_approx_cardinality_is_close_to_exact_counts(spark, folder):
    counts_sql = """
        SELECT column_name, count(*) AS non_null, count(DISTINCT text) AS exact
        FROM (FROM filled_rows WHERE complete IS NULL) UNPIVOT (text FOR column_name IN (
            COLUMNS(* EXCLUDE (complete, source_file, source_row, published_at))))
        GROUP BY ALL"""
    estimates = quality.approx_column_cardinality(spark, folder).toPandas()
    joined = estimates.merge(exact(folder, counts_sql), "left").fillna({"exact": 0})
    assert list(joined.distinct_values) == pytest.approx(
        list(joined.exact), rel=0.05, abs=2
    )


def test_weighted_review_sample_matches_population_mortality(spark, folder):
    sample = quality.review_sample(spark, folder).toPandas()
    died = exact(folder, "SELECT outcome FROM stored_cases").outcome == "Óbito"
    assert sample.weight.sum() == pytest.approx(len(died))
    weighted_mortality = np.average(sample.outcome == "Óbito", weights=sample.weight)
    assert weighted_mortality == pytest.approx(died.mean(), abs=0.01)


def test_hub_scores_match_exact_pagerank(spark, folder):
    scores = (
        places.referral_hub_rank(spark, folder)
        .toPandas()
        .set_index("municipality_code")
        .score
    )
    referrals = exact(folder, "FROM flows WHERE home_code <> care_code")
    flow = referrals.pivot(index="care_code", columns="home_code", values="cases")
    flow = flow.reindex(index=scores.index, columns=scores.index).fillna(0)
    transition_matrix = (flow / flow.sum()).fillna(1 / len(flow))
    teleport = np.full(len(flow), 0.15 / len(flow))
    solution = np.linalg.solve(np.eye(len(flow)) - 0.85 * transition_matrix, teleport)
    assert list(scores) == pytest.approx(solution, rel=1e-4)
