"""Tests for the typed table, public release, residence matching and source warnings, using synthetic data."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from casewatch.jobs import standardise
from casewatch.jobs.open_data import (
    ALWAYS_PUBLISHED_COLUMNS,
    QUASI_IDENTIFIERS,
    validate_group_sizes,
    publish_cases,
)
from casewatch.quality.homes import write_residences
from casewatch.quality.sources import collect_source_warnings
from casewatch.sources.datasets import SCHEMAS
from tests.builders import HEADER, date_at_offset, make_df, make_raw_df, rows, write_csv


@pytest.fixture
def register(spark):
    municipalities = [
        (1, "São José", 10, "AA"),
        (2, "Vila", 10, "AA"),
        (3, "Serra", 20, "AA"),
        (4, "VILA", 30, "BB"),
        (5, "Serra", 20, "aa"),
    ]
    return make_df(spark, SCHEMAS["municipalities"], municipalities)


def test_infers_column_type_matching_90_percent_of_values(tmp_path, store, monkeypatch):
    monkeypatch.setattr("casewatch.sources.extracts.PIECE_FILES", 1)
    lines = [f"{n}.0;{n}.5;2024-01-0{n};{n};NA" for n in range(1, 9)]
    write_csv(
        tmp_path,
        "in/a.csv",
        "N;X;DAY;MIXED;VOID",
        *lines,
        '"N";X;DAY;MIXED;VOID',
        ";" * 5,
    )
    write_csv(tmp_path, "in/b.csv", "a `b.c;MIXED;N", "é;one;-3", "é;two;1.5")
    for _ in range(2):
        profile_df = standardise.standardise_folder(str(tmp_path / "in"), store)

    assert list(map(tuple, profile_df.sort("position").collect())) == [
        ("N", 0, "bigint", 9, 1, -3, 8, None, None),
        ("X", 1, "double", 8, 0, 1.5, 8.5, None, None),
        ("DAY", 2, "date", 8, 0, None, None, date(2024, 1, 1), date(2024, 1, 8)),
        ("MIXED", 3, "string", 10, 0, None, None, None, None),
        ("VOID", 4, "empty", 0, 0, None, None, None, None),
        ("a `b.c", 5, "string", 2, 0, None, None, None, None),
    ]
    typed_rows = rows(standardise.read_typed_records(store))
    assert (len(typed_rows), typed_rows[0]) == (
        10,
        ("a.csv", 2, 1, 1.5, date(2024, 1, 1), "1", None, None),
    )
    assert rows(store.read(standardise.REJECTED_VALUES)) == [("b.csv", 3, "N", "1.5")]
    assert rows(
        standardise.describe_column_block(store, 1, block_size=4), "position"
    ) == [(4,), (5,)]


def test_generalises_residence_until_groups_have_five_cases(
    spark, register, tmp_path, caplog
):
    residence_codes = [1] * 5 + [2] * 2 + [3] * 4 + [4] * 3 + [99, None]
    male_records = [
        {"cs_sexo": "M", "dt_notific": date_at_offset(0), "co_mun_res": code}
        for code in residence_codes
    ]
    female_records = [
        {"cs_sexo": "F", "co_mun_res": code} for code in (1, 1, 1, 2, 2, 3)
    ]
    with caplog.at_level(logging.INFO, "casewatch"):
        release_df = publish_cases(
            make_raw_df(spark, male_records + female_records),
            register,
            str(tmp_path / "out"),
        )

    assert Counter(rows(release_df, "level", "place", "month", "sex")) == {
        ("municipality", "1", date(2024, 1, 1), "Masculino"): 5,
        ("state", "AA", date(2024, 1, 1), "Masculino"): 6,
        ("country", None, date(2024, 1, 1), "Masculino"): 5,
        ("region", "10", None, "Feminino"): 5,
        ("suppressed", None, None, None): 1,
    }
    output_table = pq.read_table(tmp_path / "out")
    assert output_table.column_names == [
        "level",
        "place",
        *QUASI_IDENTIFIERS,
        *ALWAYS_PUBLISHED_COLUMNS,
    ]
    assert "'suppressed': 1" in caplog.text
    with pytest.raises(ValueError, match="fewer than 6"):
        validate_group_sizes(release_df, min_group=6)


def test_matches_residence_by_code_then_name_then_state(spark, register, tmp_path):
    residences = [
        ("4.0", "Serra", "AA"),
        (99, " vila ", "aa"),
        (None, "SÃO JOSÉ", "zz"),
        (None, "Serra", "AA"),
        (None, "São José", "BB"),
        (None, "Vila", "NA"),
        (None, "Sao Jose", None),
    ]
    raw_df = make_raw_df(
        spark,
        [dict(zip(("co_mun_res", "id_mn_resi", "sg_uf"), row)) for row in residences],
    )
    assert rows(write_residences(raw_df, register, str(tmp_path / "homes"))) == [
        (1, "code", 4, 30, "BB", True),
        (2, "name", 2, 10, "AA", True),
        (3, "name", 1, 10, "AA", True),
        (4, "state", None, None, "AA", False),
        (5, "state", None, None, "BB", False),
        (6, "none", None, None, None, False),
        (7, "none", None, None, None, False),
    ]


def test_warns_when_portal_and_folder_have_no_usable_data(spark, caplog):
    old = datetime(2025, 1, 1)
    new = datetime(2025, 2, 1)
    fetches = [
        (3, "moved", old, "<a href=a.csv>"),
        (
            1,
            "moved",
            new,
            "<a href=b.csv?v=2><a href=a.CSV><a href=a.CSV><a href=c.zip>",
        ),
        (2, "down", new, ""),
    ]
    files = [
        ("a.txt", 1, HEADER),
        ("b.csv", 1, " "),
        ("c.csv", 1, "UTI"),
        ("d.csv", 1, HEADER),
    ]
    pages_df = make_df(spark, SCHEMAS["portal_pages"], fetches)
    lines_df = make_df(spark, SCHEMAS["extract_lines"], [*files, ("d.csv", 2, "1.5")])
    assert rows(collect_source_warnings(pages_df, lines_df)) == [
        ("empty_page", "down", []),
        ("empty_portal", None, []),
        ("incomplete", "c.csv", []),
        ("no_cases", "d.csv", []),
        ("no_links", "moved", ["a.CSV", "b.csv?v=2"]),
        ("not_extract", "a.txt", []),
        ("not_extract", "b.csv", []),
    ]
    assert "not_extract: 2" in caplog.text
