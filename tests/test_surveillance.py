"""Tests for epidemiological metrics, using synthetic cases with known expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from casewatch.analysis.alerts import detect_outbreaks
from casewatch.analysis.delays import nowcast_recent_weeks
from casewatch.analysis.episodes import link_patient_episodes
from casewatch.analysis.intensive_care import compute_icu_daily_census
from casewatch.analysis.severity import (
    compute_closed_case_fatality,
    estimate_survival_curves,
)
from casewatch.analysis.transmission import estimate_reproduction_numbers
from casewatch.analysis.trends import compute_endemic_channel
from casewatch.analysis.vaccines import estimate_vaccine_effectiveness
from casewatch.quality.profiles import select_column_block
from casewatch.quality.revisions import compute_point_in_time_indicators
from casewatch.quality.timelines import (
    profile_date_formats,
    find_reporting_gaps,
    find_timeline_conflicts,
)
from tests.builders import RAW_FIELDS, make_cases_df, date_at_offset, make_raw_df, rows


def test_weekly_count_equal_to_threshold_raises_no_alert(spark):
    weekly_counts = {
        1: [5] * 9,
        2: [5] * 8 + [6],
        3: [0] * 8 + [5],
        4: [0] * 8 + [4],
        5: [0] * 7 + [9],
    }
    records = [
        {"co_mun_res": municipality, "dt_notific": date_at_offset(7 * week)}
        for municipality, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    alerts = rows(detect_outbreaks(make_raw_df(spark, records)))
    assert alerts == [
        (2, date_at_offset(56), 6, 5, 0),
        (3, date_at_offset(56), 5, 0, 0),
    ]


def test_nowcast_doubles_latest_week_when_half_of_cases_are_a_week_late(spark):
    offsets = [(0, 0), (0, 7), (7, 7), (7, 14), (14, 14), (14, 0)]
    raw_df = make_raw_df(
        spark,
        [
            {
                "dt_notific": date_at_offset(notified),
                "dt_digita": date_at_offset(entered),
            }
            for notified, entered in offsets
        ],
    )
    assert rows(nowcast_recent_weeks(raw_df), "week", "reported", "estimated") == [
        (date_at_offset(0), 2, 2),
        (date_at_offset(7), 2, 2),
        (date_at_offset(14), 1, 2),
    ]


def test_icu_census_caps_stay_with_mistyped_exit_year_at_as_of_date(spark):
    stays = [(0, 2), (1, 60_000), (1, 1), (2, 1), (5, 6)]
    records = [
        {"dt_entuti": date_at_offset(start), "dt_saiduti": date_at_offset(end)}
        for start, end in stays
    ]
    census_df = compute_icu_daily_census(
        make_raw_df(spark, [*records, {"dt_notific": date_at_offset(3)}])
    )
    assert rows(census_df, "date", "patients", "admissions") == [
        (date_at_offset(0), 1, 1),
        (date_at_offset(1), 2, 1),
        (date_at_offset(2), 1, 0),
        (date_at_offset(3), 1, 0),
    ]


def test_survival_curve_censors_patients_discharged_alive(spark):
    outcomes = [(1, 2), (1, 1), (2, 3), (3, 2), (9, 9), (-1, 2)]
    records = [
        {
            "dt_sin_pri": date_at_offset(0),
            "dt_evoluca": date_at_offset(day),
            "evolucao": code,
        }
        for day, code in outcomes
    ]
    curve = rows(
        estimate_survival_curves(make_raw_df(spark, records)),
        "day",
        "at_risk",
        "survival",
    )
    assert curve == [(1, 4, 0.75), (3, 1, 0)]


def test_episodes_link_transitively_by_residence_or_notifying_municipality(spark):
    patient = {"cs_sexo": "F", "dt_nasc": date_at_offset(-9000)}
    # Consecutive cases share the municipality of residence or of notification, but not both.
    linked_cases = [
        patient
        | {
            "dt_notific": date_at_offset(14 * n),
            "co_mun_res": n // 2,
            "co_mun_not": (n + 1) // 2,
        }
        for n in range(40)
    ]
    unmatched_cases = [
        linked_cases[-1] | {"dt_notific": date_at_offset(14 * 39 + 15)},
        linked_cases[0] | {"cs_sexo": "M"},
        {},
    ]
    episodes = rows(
        link_patient_episodes(make_raw_df(spark, linked_cases + unmatched_cases))
    )
    assert episodes == [(n, 1, 40) for n in range(1, 41)] + [
        (n, n, 1) for n in (41, 42, 43)
    ]


def test_fatality_rate_excludes_open_cases(spark):
    outcomes = ["Óbito", "Óbito por outras causas", *["Cura"] * 8, "Ignorado", None]
    records = [
        {"notified_on": date_at_offset(0), "state": "AA", "outcome": outcome}
        for outcome in outcomes
    ]
    cases_df = make_cases_df(spark, [*records, {"notified_on": date_at_offset(0)}])
    open_only_row, with_closed_row = rows(compute_closed_case_fatality(cases_df))
    assert open_only_row[2:] == (1, 0, 0, None, None, None)
    assert with_closed_row[2:] == pytest.approx((12, 10, 1, 10, 1.79, 40.42), abs=0.01)


def test_vaccine_effectiveness_is_50_percent_when_odds_halve_in_each_age_group(spark):
    # Age is a confounder: older patients are vaccinated and infected more often, so the crude odds ratio exceeds 1.
    contingency_tables = {5: (2, 16, 20, 80), 80: (80, 40, 16, 4)}
    cells = [(5, 1), (5, 2), (2, 1), (3, 2)]
    records = [
        {
            "nu_idade_n": age,
            "tp_idade": 3,
            "classi_fin": classification,
            "vacina_cov": vaccination_status,
        }
        for age, counts in contingency_tables.items()
        for (classification, vaccination_status), count in zip(
            cells, counts, strict=True
        )
        for _ in range(count)
    ]
    excluded_records = [
        {"classi_fin": 4, "vacina_cov": 1},
        {"classi_fin": 1, "vacina_cov": 1},
        {},
    ]
    raw_df = make_raw_df(
        spark,
        [
            record | {"dt_notific": date_at_offset(0)}
            for record in records + excluded_records
        ],
    )
    ((*counts, effectiveness, lower, upper),) = rows(
        estimate_vaccine_effectiveness(raw_df)
    )
    assert counts == ["covid", 2024, 82, 56, 36, 84]
    assert effectiveness == pytest.approx(50)
    assert lower < 0 < 50 < upper < 100


def test_reproduction_number_is_two_when_cases_double_each_generation(spark):
    onsets = [
        date_at_offset(2 * generation)
        for generation in range(11)
        for _ in range(2**generation)
    ]
    records = [
        {"sg_uf": "AA", "dt_sin_pri": onset, "dt_notific": date_at_offset(30)}
        for onset in onsets
    ]
    mistyped_record = records[0] | {"dt_sin_pri": date_at_offset(9000)}
    result_df = estimate_reproduction_numbers(
        make_raw_df(spark, [*records, mistyped_record, {}]), serial_interval=[0, 1]
    )
    _, week, case_count, estimate, lower, upper = rows(result_df)[-1]
    assert (week, case_count, estimate) == (
        date_at_offset(14),
        1920,
        pytest.approx(2, abs=0.01),
    )
    assert 1.9 < lower < 2 < upper < 2.1


def test_endemic_channel_uses_same_season_of_previous_year_as_baseline(spark):
    counts = [1, 2, 3, 4, 5] * 10 + [1, 2, 3, 4] + [0, 3, 4, 5] + [9]
    records = [
        {"state": "AA", "notified_on": date_at_offset(7 * week)}
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    mistyped_records = [
        {"state": "AA", "notified_on": date_at_offset(0).replace(year=year)}
        for year in (1924, 2052)
    ]
    cases_df = make_cases_df(spark, [*records, *mistyped_records, {}])
    expected = [
        ("AA", date_at_offset(7 * week), counts[week], 2, 3, 4, zone)
        for week, zone in enumerate(["low", "expected", "alert", "epidemic"], 54)
    ]
    assert rows(compute_endemic_channel(cases_df)) == expected
    assert (
        rows(compute_endemic_channel(cases_df, as_of=date_at_offset(7 * 56)))
        == expected[:2]
    )


def test_point_in_time_indicators_do_not_apply_corrections_retroactively(spark):
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 1)
    versions = [
        (1, may, 9),
        (2, may, 2),
        (1, june, 1),
        (1, june, 2),
        (3, june, 1),
        ("x", june, 2),
    ]
    records = [
        {"nu_notific": case_id, "published_at": published_at, "evolucao": outcome}
        for case_id, published_at, outcome in versions
    ]
    result_df = compute_point_in_time_indicators(make_raw_df(spark, records))
    assert rows(result_df, "published_at", "total", "deaths") == [
        (may, 2, 1),
        (june, 3, 2),
    ]


def test_reporting_gaps_are_flagged_only_while_other_municipalities_report(spark):
    reporting_days = [*range(100), *range(300, 400)]
    days_by_municipality = {
        1: reporting_days,
        2: reporting_days[:20] + reporting_days[70:150],
        3: [0],
    }
    records = [
        {"co_mun_not": code, "dt_notific": date_at_offset(day)}
        for code in days_by_municipality
        for day in days_by_municipality[code]
    ]
    expected_cases = pytest.approx(50 * 100 / 301)
    mistyped_record = {"co_mun_not": 1, "dt_notific": "2052-01-07"}
    records = [record | {"published_at": None} for record in records]
    assert rows(
        find_reporting_gaps(make_raw_df(spark, [*records, mistyped_record, {}]))
    ) == [
        (2, date_at_offset(20), date_at_offset(69), False, expected_cases),
        (2, date_at_offset(350), date_at_offset(399), True, expected_cases),
    ]


def test_date_format_profile_reports_unparseable_values(spark):
    date_strings = ["2024-01-02", "2024-02-30", "03/01/2024", "3 fév", "NA"]
    result_df = profile_date_formats(
        make_raw_df(spark, [{"dt_nasc": text} for text in date_strings])
    )
    assert rows(result_df, "shape", "occurrences", "readable", "example") == [
        ("9 aaa", 1, 0, "3 fév"),
        ("99/99/9999", 1, 0, "03/01/2024"),
        ("9999-99-99", 2, 1, "2024-01-02"),
    ]


def test_timeline_conflicts_ignore_equal_or_null_dates(spark):
    records = [
        {"dt_nasc": date_at_offset(birth_offset), "dt_sin_pri": date_at_offset(0)}
        for birth_offset in (-1, 0, 1)
    ]
    conflicts_df = find_timeline_conflicts(make_raw_df(spark, [*records, {}]))
    assert rows(conflicts_df) == [
        (3, "born_on", "onset_on", date_at_offset(1), date_at_offset(0))
    ]


def test_column_blocks_cover_each_raw_field_once(spark):
    blocks = [
        select_column_block(make_raw_df(spark, []), block_index).columns
        for block_index in range(5)
    ]
    assert [len(block) for block in blocks] == [10, 10, 10, 8, 0]
    assert tuple(name for block in blocks for name in block) == RAW_FIELDS
