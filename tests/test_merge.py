from __future__ import annotations

from datetime import date, datetime

import pytest

from casewatch.jobs import merge
from casewatch.jobs.backfill import DETAIL_COLUMN_TYPES, backfill_details
from casewatch.jobs.summary import refresh_daily_summary
from casewatch.jobs.tables import CASES, WITHDRAWN_CASES
from casewatch.jobs.withdrawals import remove_withdrawn_cases
from casewatch.sources.store import Changes
from tests.builders import make_cases_df, make_raw_df, rows

STORED_CASES = [
    (1, date(2023, 5, 1)),
    (2, date(2024, 5, 1)),
    (3, date(2025, 5, 1)),
    (4, None),
]
JUNE = date(2025, 6, 1)


@pytest.fixture
def stored(spark):
    return make_cases_df(
        spark, [{"notified_on": notified} for _, notified in STORED_CASES]
    )


@pytest.fixture
def seeded(stored, store):
    merge.replace_cases(stored, store)
    return store


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark, [{"nu_notific": key, "dt_notific": JUNE} for key in (2, 5, 5, "x")]
    )


@pytest.fixture
def reissues(spark):
    """Extract versions in which case 1 remains, 2 and 9 are removed, and 3 changes series."""
    april = {
        "published_at": datetime(2025, 4, 30),
        "id_municip": "VILA",
        "dt_ut_dose": JUNE,
    }
    may = {"published_at": datetime(2025, 5, 2), "dt_sin_pri": JUNE, "nu_idade_n": 30}
    records = [
        *(
            april | {"source_file": "A-30-04.csv", "nu_notific": key}
            for key in (1, 2, 3, 9)
        ),
        may | {"source_file": "A-02-05.csv", "nu_notific": "1.0", "tp_idade": 2},
        april | {"source_file": "B.csv", "nu_notific": 3},
    ]
    return make_raw_df(spark, records)


def read_case_dates(store):
    return rows(merge.read_cases(store), "case_id", "notified_on")


def read_superseded_years(store):
    return rows(store.snapshot(1).read_beyond(CASES, store.snapshot()), "year")


def test_replace_cases_is_idempotent(stored, seeded):
    merge.replace_cases(stored, seeded)
    description = merge.describe_cases(seeded).collect()
    assert len(description) == 9
    assert tuple(description[1]) == ("notified_on", 1, "date", 4, 3)


def test_append_preserves_existing_rows_and_files(raw, seeded):
    assert rows(merge.append_new_cases(raw, seeded), "case_id") == [(5,)]
    assert merge.append_new_cases(raw, seeded).isEmpty()
    assert read_case_dates(seeded) == [*STORED_CASES, (5, JUNE)]
    assert read_superseded_years(seeded) == []


def test_upsert_applies_corrections_once(raw, seeded):
    assert rows(merge.upsert_corrections(raw, seeded)) == [
        (2, "updated"),
        (5, "inserted"),
    ]
    assert rows(merge.upsert_corrections(raw, seeded)) == [
        (2, "unchanged"),
        (5, "unchanged"),
    ]
    assert read_case_dates(seeded) == [
        STORED_CASES[0],
        (2, JUNE),
        *STORED_CASES[2:],
        (5, JUNE),
    ]
    assert read_superseded_years(seeded) == [(2024,)]


@pytest.mark.parametrize(
    "job", [merge.upsert_corrections, backfill_details, remove_withdrawn_cases]
)
def test_failed_job_leaves_tables_unchanged(reissues, seeded, monkeypatch, job):
    replace_keys = Changes.replace_keys
    before = rows(seeded.read(CASES))

    def write_then_fail(*args, **kwargs):
        replace_keys(*args, **kwargs)
        raise ConnectionError

    monkeypatch.setattr(Changes, "replace_keys", write_then_fail)
    with pytest.raises(ConnectionError):
        job(reissues, seeded)
    assert (rows(seeded.read(CASES)), rows(seeded.read(WITHDRAWN_CASES))) == (
        before,
        [],
    )


def test_withdraws_cases_missing_from_all_latest_extracts(reissues, seeded):
    assert rows(remove_withdrawn_cases(reissues, seeded), "case_id") == [(2,)]
    assert remove_withdrawn_cases(reissues, seeded).isEmpty()
    assert read_case_dates(seeded) == [STORED_CASES[0], *STORED_CASES[2:]]
    archived = rows(seeded.read(WITHDRAWN_CASES), "case_id", "notified_on", "last_file")
    assert archived == [(*STORED_CASES[1], "A-30-04.csv")]
    for _ in range(2):
        merge.drop_table(WITHDRAWN_CASES.name, seeded)
    assert not seeded.snapshot().has(WITHDRAWN_CASES)


def test_backfill_is_idempotent_and_preserved_by_append_and_compaction(
    reissues, raw, seeded
):
    backfill_details(reissues, seeded)
    files = seeded.snapshot().files
    backfill_details(reissues, seeded)
    assert seeded.snapshot().files == files

    merge.append_new_cases(raw, seeded)
    merge.compact_cases(seeded)
    assert read_case_dates(seeded) == [*STORED_CASES, (5, JUNE)]
    assert rows(seeded.read(CASES), "case_id", *DETAIL_COLUMN_TYPES) == [
        (1, JUNE, None, None, None, 2, "A-02-05.csv"),
        *((key, None, None, JUNE, "VILA", None, "A-30-04.csv") for key in (2, 3)),
        *((key, *[None] * 6) for key in (4, 5)),
    ]


def test_reload_rewrites_only_changed_year_partitions(raw, seeded):
    for _ in range(2):
        merge.reload_year(raw, seeded, 2025)
        assert read_case_dates(seeded) == [
            STORED_CASES[0],
            (2, JUNE),
            STORED_CASES[3],
            (5, JUNE),
        ]
    assert read_superseded_years(seeded) == [(2024,), (2025,)]


def test_summary_reflects_appends_and_upserts_without_double_counting(raw, seeded):
    def refresh_summary():
        return rows(refresh_daily_summary(seeded), "notified_on", "cases", "added")

    initial = refresh_summary()
    assert initial == [
        (None, 1, 0),
        *((notified, 1, 0) for _, notified in STORED_CASES[:3]),
    ]
    for _ in range(2):
        merge.append_new_cases(raw, seeded)
        assert refresh_summary() == [*initial, (JUNE, 1, 1)]
    merge.upsert_corrections(raw, seeded)
    assert refresh_summary() == [initial[0], initial[1], initial[3], (JUNE, 2, 2)]


def test_compaction_merges_files_and_preserves_rows(raw, seeded):
    merge.append_new_cases(raw, seeded)
    table = rows(seeded.read(CASES))
    summary = rows(refresh_daily_summary(seeded))
    assert len(seeded.read(CASES).inputFiles()) == 5
    merge.compact_cases(seeded)
    assert len(seeded.read(CASES).inputFiles()) == 4
    assert (rows(seeded.read(CASES)), rows(refresh_daily_summary(seeded))) == (
        table,
        summary,
    )
