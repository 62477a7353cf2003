from __future__ import annotations

from datetime import datetime

import pytest

from casewatch.analysis.indicators import headline_indicators
from casewatch.analysis.series import get_latest_daily_cases
from casewatch.cases import (
    AGE_COLUMNS,
    age,
    age_band,
    get_first_rows,
    get_latest_versions,
    prepare_cases,
)
from tests.builders import make_cases_df, date_at_offset, make_raw_df, rows


def test_missing_codes_use_defaults_and_unknown_codes_become_null(spark):
    raw_df = make_raw_df(
        spark,
        [
            {"evolucao": "NA", "sg_uf": ""},
            {
                "cs_sexo": "m",
                "evolucao": "7",
                "classi_fin": "9",
                "uti": " ",
                "sg_uf": "sp ",
            },
            {"cs_sexo": "F", "evolucao": "2.0", "classi_fin": " 05", "uti": "1E0"},
        ],
    )
    columns = ("case_id", "sex", "outcome", "classification", "icu", "state")
    assert rows(prepare_cases(raw_df), *columns) == [
        (1, "Ignorado", "Ignorado", "SRAG não especificado", "Ignorado", None),
        (2, None, None, None, None, "sp "),
        (3, "Feminino", "Óbito", "SRAG por COVID-19", "Sim", None),
    ]


def test_deduplication_picks_first_by_file_name_and_latest_by_publication_time(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2025, 6, 1)
    raw_df = make_raw_df(
        spark,
        [
            {
                "nu_notific": "12",
                "source_file": "b.csv",
                "published_at": early,
                "sg_uf": "old",
            },
            {"nu_notific": "12.0", "source_file": "a.csv", "published_at": late},
            {
                "nu_notific": " 12 ",
                "source_file": "a.csv",
                "published_at": late,
                "sg_uf": "new",
            },
            {"nu_notific": "12.5"},
            {"nu_notific": None},
        ],
    ).repartition(3)
    assert rows(prepare_cases(raw_df), "case_id", "state") == [(12, None)]
    assert rows(get_latest_versions(raw_df), "case_id", "state") == [(12, "new")]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="uti, sg_uf"):
        prepare_cases(make_raw_df(spark, [{}]).drop("sg_uf", "uti"))


def test_derives_age_and_age_band(spark):
    inputs = [
        (40, 1),
        (23, 2),
        (120, 2),
        (89, 3),
        (120, 3),
        (121, 3),
        (5, 4),
        (None, 1),
        (-1, 3),
    ]
    raw_df = make_raw_df(
        spark, [{"nu_idade_n": amount, "tp_idade": unit} for amount, unit in inputs]
    )
    ages = rows(
        get_first_rows(raw_df, *AGE_COLUMNS).select("case_id", age(), age_band())
    )
    expected_valid = [(0, 0), (1, 0), (10, 10), (89, 80), (120, 90)]
    assert [row[1:] for row in ages] == expected_valid + [(None, None)] * 4


def test_growth_rate_requires_fourteen_dates_with_cases(spark):
    dated_records = [
        {"notified_on": date_at_offset(3 * n)} for n in range(1, 15) for _ in range(n)
    ]
    assert (
        headline_indicators(make_cases_df(spark, [*dated_records, {}]))
        .first()
        .growth_pct
        == 175
    )
    assert (
        headline_indicators(make_cases_df(spark, [*dated_records[1:], {}]))
        .first()
        .growth_pct
        is None
    )


def test_empty_input_returns_zero_counts_and_null_rates(spark):
    assert rows(headline_indicators(make_cases_df(spark, []))) == [
        (None, None, None, None, 0, 0)
    ]


def test_latest_daily_cases_skip_dates_without_cases(spark):
    cases_df = make_cases_df(
        spark, [{"notified_on": date_at_offset(2 * n)} for n in range(31)]
    )
    assert rows(get_latest_daily_cases(cases_df)) == [
        (date_at_offset(2 * n), 1, n) for n in range(1, 31)
    ]
