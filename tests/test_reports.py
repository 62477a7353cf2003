"""Test reports, validation output and ad hoc SQL queries. The news data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.errors import ParseException

from casewatch.jobs.questions import query_cases
from casewatch.jobs.report import publish_state_reports, surveillance_report
from casewatch.quality.validation import quarantine_invalid_rows
from casewatch.sources.datasets import SCHEMAS
from tests.builders import make_cases_df, date_at_offset, make_df, make_raw_df, rows
from tests.usage import stages_of


@pytest.fixture
def cases(spark):
    return make_cases_df(
        spark,
        [
            {
                "notified_on": date_at_offset(0),
                "sex": "Feminino",
                "outcome": "Óbito",
                "state": "AA",
            },
            {
                "notified_on": date_at_offset(0),
                "outcome": "Óbito por outras causas",
                "state": "AA",
            },
            {
                "notified_on": date_at_offset(60),
                "sex": "Masculino",
                "icu": "Sim",
                "state": "AA",
            },
            {"icu": "Sim"},
        ],
    )


def test_report_includes_metrics_and_latest_news(spark, cases, tmp_path):
    tools_json = '[{"search_results": [{"url": "https://a.example"}, {}]}]'
    responses = [
        (9, datetime(2025, 1, 1), "gripe", "older", None),
        (1, datetime(2025, 2, 1), "gripe", "tied", None),
        (2, datetime(2025, 2, 1), "gripe", "\n Atenção | *alta*\xa0", tools_json),
    ]
    news_df = make_df(spark, SCHEMAS["news_responses"], responses)
    (report,) = surveillance_report(cases, news_df, str(tmp_path)).collect()

    assert list(map(tuple, report.daily_cases)) == [
        (date_at_offset(0), 2),
        (date_at_offset(60), 1),
    ]
    assert (report.news_summary, report.sources) == (
        "Atenção | *alta*",
        ["https://a.example", ""],
    )
    assert json.loads(report.payload) == {
        "metrics": {
            "growth_pct": None,
            "mortality_pct": 25,
            "icu_pct": 50,
            "vaccination_pct": 0,
            "deaths": 1,
            "total": 4,
        },
        "monthly_cases_all": [
            {"month": "2024-01-01", "cases": 2},
            {"month": "2024-03-01", "cases": 1},
        ],
        "monthly_cases_by_sex": [
            {"month": "2024-01-01", "male_cases": 0, "female_cases": 1},
            {"month": "2024-03-01", "male_cases": 1, "female_cases": 0},
        ],
    }
    expected_parts = [
        "25.00%",
        "| 2024-01-07 | 2 |",
        "| 2024-03 | 1 |",
        report.news_summary,
    ]
    assert sorted(expected_parts, key=report.report.index) == expected_parts
    assert [path.read_text("utf-8") for path in tmp_path.glob("*.md")] == [
        report.report
    ]


def test_report_handles_empty_input_and_keeps_previous_reports(spark, tmp_path):
    empty_dfs = make_cases_df(spark, []), make_df(spark, SCHEMAS["news_responses"], [])
    for _ in range(2):
        (report,) = surveillance_report(*empty_dfs, str(tmp_path)).collect()
    assert (report.daily_cases, report.news_summary, report.sources) == ([], "", [])
    assert len(list(tmp_path.glob("*.md"))) == 2


def test_state_reports_preserve_null_fields(cases, tmp_path):
    publish_state_reports(cases, str(tmp_path / "states"))
    lines = "".join(
        path.read_text() for path in tmp_path.glob("states/*.json")
    ).splitlines()
    records = {record["state"]: record for record in map(json.loads, lines)}
    assert set(records) == {"AA", None}
    assert records[None]["daily_cases"] == []
    assert records[None]["metrics"]["growth_pct"] is None


def test_every_row_is_either_passed_or_quarantined(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [{"dt_notific": date_at_offset(0)}, {"uti": "7", "observa": "kept whole"}],
    )
    violations_df = quarantine_invalid_rows(raw_df, str(tmp_path / "out"))
    assert rows(violations_df, "source_row", "field", "problem", "raw_value") == [
        (2, "dt_notific", "bad_date", None),
        (2, "uti", "unknown_code", "7"),
    ]
    for verdict, expected in (
        ("passed", (1, None)),
        ("quarantined", (2, "kept whole")),
    ):
        output_df = spark.read.parquet(str(tmp_path / "out" / f"verdict={verdict}"))
        assert rows(output_df, "source_row", "observa") == [expected]


def test_quarantine_writes_partitions_without_sorting(spark, tmp_path):
    records = [{"dt_notific": date_at_offset(0) if n % 2 else None} for n in range(200)]
    raw_df = make_raw_df(spark, records)
    with stages_of(spark) as stages:
        violations_df = quarantine_invalid_rows(raw_df, str(tmp_path / "out"))
    assert sum(stage.outputRecords() for stage in stages) == 200
    assert sum(stage.peakExecutionMemory() for stage in stages) == 0
    assert violations_df.count() == 100


def test_ad_hoc_queries_accept_parameters_and_are_read_only(cases):
    query = "WITH mine AS (SELECT * FROM cases WHERE state = :state) SELECT count(*) FROM mine;"
    assert rows(query_cases(cases, query, {"state": "AA"})) == [(3,)]
    assert rows(query_cases(cases, "-- first\nSELECT count(*) FROM cases; -- all")) == [
        (4,)
    ]
    mutating_statements = (
        "DROP VIEW cases",
        "WITH t AS (SELECT 1) INSERT INTO u TABLE t",
        "SELECT 1; RESET",
    )
    for statement in mutating_statements:
        with pytest.raises(ParseException):
            query_cases(cases, statement)
