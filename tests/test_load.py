"""Tests for the load and update jobs, using synthetic extracts."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from casewatch.folders import list_folder_files
from casewatch.jobs import load
from casewatch.jobs.merge import read_cases, replace_cases
from casewatch.jobs.tables import CASES, LOAD_LOG, REJECTED_LINES
from casewatch.jobs.update import update_case_database, update_from_portal
from casewatch.sources.datasets import SCHEMAS
from casewatch.sources.extracts import Dialect
from casewatch.sources.remote import download
from casewatch.sources.store import Changes, Store
from tests.builders import HEADER, make_cases_df, make_df, rows, write_csv

EXPECTED_AUDIT = [
    ("a.csv", "loaded", 9, 1, 2, 1, 0, 5),
    ("b.csv", "loaded", 2, 0, 0, 0, 1, 1),
    ("c.csv", "skipped", 2, 0, 0, 0, 0, 0),
    ("d.csv", "loaded", 0, 0, 0, 0, 0, 0),
]
EXPECTED_CASES = [
    (1, date(2024, 1, 5), "Masculino", "Óbito", "SP"),
    (2, date(2024, 1, 5), "Feminino", "Óbito por outras causas", "RJ"),
    (3, date(2024, 3, 10), "Ignorado", "Ignorado", None),
    (4, None, None, None, "MG"),
    (5, date(2024, 3, 11), "Feminino", "Ignorado", None),
    (7, date(2024, 3, 11), "Ignorado", "Óbito", "PR"),
]


@pytest.fixture
def folder(tmp_path):
    extracts_dir = tmp_path / "extracts"
    write_csv(
        extracts_dir,
        "a.csv",
        HEADER,
        "1;2024-01-05;M;2;5;1;1;2;SP",
        "2;2024-01-05;F;3;1;2;2;1;RJ",
        "3;2024-03-10;;NA;;;;;",
        "4;not-a-date;m;7;9;abc;1.0;9;MG",
        "1;2024-02-01;F;1;1;2;2;2;BA",
        ";2024-01-06;M;2;5;1;1;1;SP",
        "x9;2024-01-06;M;2;5;1;1;1;SP",
        "5;2024-03-11;F",
        "6;2024-03-12;M;2;5;1;1;1;SP;extra",
    )
    reordered_header = "SG_UF;" + HEADER.removesuffix(";SG_UF")
    write_csv(
        extracts_dir,
        "b.csv",
        reordered_header,
        "RJ;2;2023-01-05;F;2",
        "PR;7;2024-03-11;I;2.0;2;1;9;2",
    )
    write_csv(extracts_dir, "c.csv", "NU_NOTIFIC", "8", "9;9")
    write_csv(extracts_dir, "d.csv", HEADER)
    return extracts_dir


def read_loaded_cases(store):
    return rows(read_cases(store), "case_id", "notified_on", "sex", "outcome", "state")


def test_load_audit_accounts_for_every_line(folder, store, caplog):
    assert (
        rows(load.load_folder(str(folder), store).drop("store_version"))
        == EXPECTED_AUDIT
    )
    assert read_loaded_cases(store) == EXPECTED_CASES
    assert rows(store.read(REJECTED_LINES), "source_file", "line_no") == [("a.csv", 10)]
    assert "1 extracts lack a required field" in caplog.text

    assert load.load_folder(str(folder), store).isEmpty()
    write_csv(folder, "d.csv", HEADER, "1;2020-01-01", "10")
    audit_df = load.load_folder(str(folder), store)
    assert rows(audit_df, "source_file", "already_present", "inserted") == [
        ("d.csv", 1, 1)
    ]
    assert read_loaded_cases(store)[:-1] == EXPECTED_CASES


def test_empty_folder_creates_empty_table_and_warns(tmp_path, store, caplog):
    load.load_folder(str(tmp_path), store)
    assert "there is no extract" in caplog.text
    assert store.snapshot().has(CASES)
    assert read_cases(store).isEmpty()


def test_reloads_files_after_table_is_replaced(spark, folder, store):
    load.load_folder(str(folder), store)
    replace_cases(make_cases_df(spark, []), store)
    load.load_folder(str(folder), store)
    assert read_loaded_cases(store) == EXPECTED_CASES


def test_dialect_sets_encoding_and_date_format(tmp_path, store):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n1;05/01/2024;;;;;;;Ç\n2;2024-01-06", "utf-8"
    )
    load.load_folder(
        str(tmp_path), store, dialect=Dialect("UTF-8", day_first_dates=True)
    )
    cases = rows(read_cases(store), "notified_on", "state")
    assert cases == [(date(2024, 1, 5), "Ç"), (date(2024, 1, 6), None)]


@pytest.mark.parametrize("killed", [False, True])
def test_load_resumes_after_mid_batch_failure(
    folder, store, scratch, monkeypatch, killed
):
    root = Path(urlparse(store.root.path).path)
    original_load_extracts = load.load_extracts

    def fail_in_second_batch(extracts, changes):
        original_load_extracts(extracts, changes)
        if changes.version == 1:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, "load_extracts", fail_in_second_batch)
        if killed:
            patch.setattr(Changes, "discard", lambda changes: None)
        load.load_folder(str(folder), store, piece_bytes=1)
    assert read_loaded_cases(store) == EXPECTED_CASES[:-1]

    reopened_store = Store(store.spark, store.root.path)
    assert load.load_folder(str(folder), reopened_store, piece_bytes=1).count() == 3
    assert read_loaded_cases(reopened_store) == EXPECTED_CASES
    assert rows(reopened_store.read(LOAD_LOG).drop("store_version")) == EXPECTED_AUDIT
    assert not scratch.exists()
    snapshot_files = {
        root / name / file
        for name, files in reopened_store.snapshot().files.items()
        for file in files
    }
    assert set(root.rglob("*.parquet")) == snapshot_files


def make_portal_pages_df(spark, *names):
    html = "".join(f'<a href="/{name}">' for name in names)
    return make_df(
        spark, SCHEMAS["portal_pages"], [(1, "page", datetime(2025, 1, 1), html)]
    )


def test_update_fetches_changed_files_and_continues_after_failure(
    spark, tmp_path, store
):
    folder = tmp_path / "my extracts"
    server_dir = tmp_path / "server"
    size = write_csv(folder, "current.csv", HEADER, "1;;F", "2").stat().st_size
    write_csv(folder, "changed.csv", HEADER, "99")
    write_csv(server_dir, "current.csv", HEADER, "98")
    write_csv(server_dir, "changed.csv", HEADER, "3")
    write_csv(server_dir, "nova edição.csv", HEADER, "4")
    base_url = server_dir.as_uri()
    pages_df = make_portal_pages_df(
        spark, "current.csv", "changed.csv", "nova edição.csv", "gone.csv", "gone.csv"
    )
    remote_file = (f"{base_url}/current.csv", "current.csv", size, datetime(2025, 1, 1))
    remote_files_df = make_df(spark, SCHEMAS["remote_files"], [remote_file])
    replace_cases(make_cases_df(spark, [{"sex": "Masculino"}]), store)

    def run_update():
        local_files_df = list_folder_files(spark, str(folder))
        return update_case_database(
            pages_df,
            remote_files_df,
            local_files_df,
            download,
            str(folder),
            store,
            base_url,
        )

    assert rows(run_update().fetches.selectExpr("file_name", "error IS NULL")) == [
        ("changed.csv", True),
        ("gone.csv", False),
        ("nova edição.csv", True),
    ]
    expected = [(1, "Masculino"), (2, "Ignorado"), (3, "Ignorado"), (4, "Ignorado")]
    assert rows(read_cases(store), "case_id", "sex") == expected
    assert [path.read_text()[-3:] for path in folder.glob("_superseded/*/*.csv")] == [
        "99\n"
    ]

    assert set(rows(run_update().audit, "inserted")) == {(0,)}
    assert rows(read_cases(store), "case_id", "sex") == expected


def test_warns_when_portal_has_no_data_links(tmp_path, store, caplog):
    page_url = write_csv(tmp_path, "index.html", '<a href="/a.csv?version=2">').as_uri()
    report = update_from_portal(
        [page_url], tmp_path.as_uri(), str(tmp_path / "extracts"), store
    )
    assert report.fetches.isEmpty() and "link to no CSV file" in caplog.text


def test_portal_update_redownloads_only_when_file_size_changes(tmp_path, store):
    # Simulate the portal with a local directory accessed through file:// URLs.
    site_dir = tmp_path / "site"
    folder = str(tmp_path / "extracts")
    page_url = write_csv(
        site_dir, "index.html", '<a href="/a.csv"><a href="/b.csv">'
    ).as_uri()
    write_csv(site_dir, "a.csv", HEADER, "1")
    write_csv(site_dir, "b.csv", HEADER, "2")

    def update_and_list_downloads():
        return rows(
            update_from_portal([page_url], site_dir.as_uri(), folder, store).fetches,
            "file_name",
        )

    assert update_and_list_downloads() == [("a.csv",), ("b.csv",)]
    write_csv(site_dir, "b.csv", HEADER, "2", "3")
    assert update_and_list_downloads() == [("b.csv",)]
    assert rows(read_cases(store), "case_id") == [(1,), (2,), (3,)]
    with pytest.raises(OSError, match="could not read"):
        update_from_portal([f"{page_url}.gone"], site_dir.as_uri(), folder, store)


def test_fetches_and_loads_files_with_colon_or_leading_underscore_in_name(
    tmp_path, store
):
    site_dir = tmp_path / "site"
    page_url = write_csv(
        site_dir, "index.html", '<a href="/_a.csv"><a href="/at 10:30.csv">'
    ).as_uri()
    write_csv(site_dir, "_a.csv", HEADER, "1")
    write_csv(site_dir, "at 10:30.csv", HEADER, "2")
    update_from_portal([page_url], site_dir.as_uri(), str(tmp_path / "extracts"), store)
    assert rows(store.read(CASES), "case_id", "source_file") == [
        (1, "_a.csv"),
        (2, "at 10:30.csv"),
    ]
