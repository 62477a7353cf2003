"""Test the models on synthetic patients with known ground truth and on held-out rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from random import Random
from statistics import mean, median

import numpy as np
import pytest

from casewatch.analysis.trends import detect_trend_change_points
from casewatch.models import patients
from casewatch.models.forecast import weekly_case_forecast
from casewatch.models.seasons import seasonal_profile_clusters
from tests.brute_force import area_under_roc
from tests.builders import make_cases_df, date_at_offset, make_raw_df, rows

EDGE_CASE_ROWS = [
    {},
    {"nu_idade_n": "x", "sg_uf_not": "never seen", "dt_entuti": date_at_offset(0)},
]


@pytest.fixture(scope="module")
def forms():
    rng = Random(0)

    def make_patient():
        age = rng.randrange(90)
        low_oxygen = rng.random() < 0.4
        wave = rng.randrange(4)
        cause = patients.KNOWN_CAUSES[wave if rng.random() < 0.8 else rng.randrange(4)]
        stay_days = math.ceil(rng.lognormvariate(2.5 if low_oxygen else 1, 0.3))
        return {
            "nu_idade_n": age,
            "tp_idade": 3,
            "saturacao": 1 if low_oxygen else 2,
            "dt_notific": date_at_offset(90 * wave),
            "classi_fin": rng.choice([cause, cause, cause, 4]),
            "evolucao": 2 if rng.random() < age / 400 + 0.4 * low_oxygen else 1,
            "dt_entuti": date_at_offset(0),
            "dt_saiduti": date_at_offset(stay_days if rng.random() < 0.98 else 60_000),
        }

    return [make_patient() for _ in range(2500)]


def test_death_risk_is_calibrated_and_beats_age_baseline(spark, forms):
    result = patients.predict_death_risk(make_raw_df(spark, forms + EDGE_CASE_ROWS))
    predictions = result.predictions.collect()
    assert Counter(row.split for row in predictions) == {
        "train": 2000,
        "test": 500,
        "open": 2,
    }
    assert all(0 <= row.risk <= 1 for row in predictions)

    test_rows = [row for row in predictions if row.split == "test"]
    auc = area_under_roc([(row.risk, row.died) for row in test_rows])
    age_auc = area_under_roc(
        [(forms[row.case_id - 1]["nu_idade_n"], row.died) for row in test_rows]
    )
    assert auc > age_auc + 0.1
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert mean(row.risk - row.died for row in test_rows) == pytest.approx(0, abs=0.04)


def test_held_out_labels_do_not_leak_into_training(spark, forms):
    relabeled = [
        form | {"evolucao": 2} if n % 5 == 0 else form
        for n, form in enumerate(forms, 1)
    ]
    risks = [
        dict(
            rows(
                patients.predict_death_risk(
                    make_raw_df(spark, records[:500])
                ).predictions,
                "case_id",
                "risk",
            )
        )
        for records in (forms, relabeled)
    ]
    assert risks[0] == pytest.approx(risks[1])


def test_icu_stay_beats_median_baseline_despite_mistyped_years(spark, forms):
    predictions = patients.predict_icu_stay(
        make_raw_df(spark, forms + EDGE_CASE_ROWS)
    ).predictions.collect()
    assert len(predictions) == len(forms) + 1
    assert all(0 < row.predicted_days < 30 for row in predictions)

    median_stay = median(row.stay_days for row in predictions if row.split == "train")
    test_rows = [row for row in predictions if row.split == "test"]
    error = mean(abs(math.log(row.predicted_days / row.stay_days)) for row in test_rows)
    assert error < 0.7 * mean(
        abs(math.log(median_stay / row.stay_days)) for row in test_rows
    )


def test_icu_stay_model_fits_long_stays(spark):
    stays = [(1 + n % 2, 400 * (1 + n % 2) + n % 7) for n in range(200)]
    records = [
        {
            "saturacao": s,
            "dt_entuti": date_at_offset(0),
            "dt_saiduti": date_at_offset(n),
        }
        for s, n in stays
    ]
    predictions = patients.predict_icu_stay(
        make_raw_df(spark, records)
    ).predictions.collect()
    assert all(
        row.predicted_days == pytest.approx(row.stay_days, rel=0.05)
        for row in predictions
    )


def test_cause_model_learns_dominant_cause_per_wave(spark, forms):
    predictions = patients.predict_cause(
        make_raw_df(spark, forms + EDGE_CASE_ROWS)
    ).predictions.collect()
    assert len(predictions) == len(forms) + 2
    assert all(0.25 <= row.probability <= 1 for row in predictions)
    test_rows = [row for row in predictions if row.split == "test"]
    assert mean(row.predicted_code == row.known_code for row in test_rows) > 0.75


@pytest.mark.parametrize(
    "known", [{}, {"evolucao": 1, "classi_fin": 2, "dt_saiduti": date_at_offset(4)}]
)
def test_models_handle_zero_or_one_labeled_row(spark, known):
    raw_df = make_raw_df(spark, [{"dt_entuti": date_at_offset(0), **known}])
    assert patients.predict_death_risk(
        raw_df
    ).predictions.first().risk == pytest.approx(0 if known else 0.5)
    stay = patients.predict_icu_stay(raw_df).predictions.first()
    assert stay.predicted_days == pytest.approx(4 if known else 1)
    assert patients.predict_cause(raw_df).predictions.first().predicted_code == (
        2 if known else 1
    )


def make_weekly_cases_df(spark, counts_by_state):
    records = [
        {"state": state, "notified_on": date_at_offset(7 * week + n % 7)}
        for state, counts in counts_by_state.items()
        for week, count in enumerate(counts)
        for n in range(count)
    ]
    return make_cases_df(
        spark, [*records, {"state": "undated"}, {"notified_on": date_at_offset(9999)}]
    )


def test_forecast_tracks_level_shift_without_lookahead(spark):
    history = [5] * 44 + [60] * 8
    forecasts = []
    for test_counts in ([60, 58, 0, 61], [1, 1, 1, 1]):
        cases_df = make_weekly_cases_df(
            spark, {"AA": [*history, *test_counts, 3], "late": [0] * 56 + [1]}
        )
        forecasts.append(rows(weekly_case_forecast(cases_df).predictions))

    assert [row[:4] for row in forecasts[0][:8]] == [
        ("AA", date_at_offset(7 * week), "test" if week < 56 else "future", actual)
        for week, actual in enumerate([60, 58, 0, 61, None, None, None, None], 52)
    ]
    assert [row[4] for row in forecasts[0][:4]] == pytest.approx([60] * 4, abs=1)
    assert [row[4] for row in forecasts[0][8:]] == [0] * 8
    assert forecasts[1][0][4] == pytest.approx(forecasts[0][0][4])
    assert forecasts[1][4][4] < 5


def test_forecast_saves_test_set_error(spark, tmp_path):
    weekly_case_forecast(
        make_weekly_cases_df(spark, {"AA": [5] * 20 + [7] * 4 + [1]})
    ).reported(tmp_path)
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == {"weeks": 4, "mean_absolute_error": pytest.approx(2)}


def test_detects_change_points_in_wave_but_not_in_noise(spark):
    wave = (
        [20] * 20
        + list(range(20, 200, 12))
        + list(range(200, 20, -12))
        + [20] * 20
        + [1]
    )
    noise = np.random.default_rng(0).poisson(20, 70).tolist()
    cases_df = make_weekly_cases_df(spark, {"wave": wave, "noise": noise, "one": [1]})
    change_points = rows(detect_trend_change_points(cases_df))
    assert [(row[0], *row[2:4]) for row in change_points] == [
        ("wave", "steady", "rising"),
        ("wave", "rising", "steady"),
        ("wave", "steady", "falling"),
        ("wave", "falling", "steady"),
    ]
    assert [
        (row[1] - date_at_offset(0)).days / 7 for row in change_points
    ] == pytest.approx([20, 35, 35, 50], abs=3)
    mistyped_df = make_cases_df(
        spark, [{"state": "noise", "notified_on": date_at_offset(0).replace(year=2052)}]
    )
    assert (
        rows(detect_trend_change_points(cases_df.union(mistyped_df))) == change_points
    )


def test_clusters_municipalities_by_seasonal_profile(spark):
    rng = Random(0)
    dates = {
        code: [
            date_at_offset(90 * (code % 4) + rng.randrange(70))
            for _ in range(19 if code == 24 else 40)
        ]
        for code in range(25)
    }
    records = [
        {"co_mun_res": code, "dt_notific": date}
        for code in dates
        for date in dates[code]
    ]
    result = rows(
        seasonal_profile_clusters(make_raw_df(spark, records + EDGE_CASE_ROWS * 20))
    )

    eligible_codes = range(24)
    monthly_counts = np.array(
        [
            np.bincount([d.month - 1 for d in dates[n]], minlength=12)
            for n in eligible_codes
        ]
    )
    assert [row[:4] for row in result] == [
        (n, 40, monthly_counts[n].argmax() + 1, n % 4) for n in eligible_codes
    ]
    distances = [
        np.linalg.norm(monthly_counts[n] - monthly_counts[n % 4 :: 4].mean(0)) / 40
        for n in eligible_codes
    ]
    assert [row[4] for row in result] == pytest.approx(distances)


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_at_distinct_profiles(spark, distinct):
    records = [
        {"co_mun_res": code, "dt_notific": date_at_offset(40 * (code % distinct))}
        for code in range(6)
    ]
    result_df = seasonal_profile_clusters(make_raw_df(spark, records * 20))
    assert rows(result_df, "municipality_code", "cluster", "distance") == [
        (code, code % distinct, 0) for code in range(6)
    ]
