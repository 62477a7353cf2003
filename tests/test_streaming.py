"""Tests for streaming jobs across restarts, with late-arriving data and replayed batches."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from casewatch.codebook import CASE_SCHEMA
from casewatch.jobs.tables import CASES, LOAD_LOG
from casewatch.sources.datasets import SCHEMAS
from casewatch.streaming import cases, notifications, portal, states
from casewatch.streaming.feeds import SMALL_STATE_PARTITIONS, follow_feed
from casewatch.streaming.runner import run_available_now, read_feed
from tests.builders import (
    HEADER,
    RAW_SCHEMA,
    date_at_offset,
    make_raw_records,
    rows,
    table,
    write_csv,
)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Write records to a new file, then run the job from its checkpoint on all available input."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(job, schema, records):
        pq.write_table(table(schema, records), input_dir / f"{next(file_ids)}.parquet")
        run_available_now(job(read_feed(spark, str(input_dir), schema), store))

    return run_batch


@pytest.fixture
def lose_last_acknowledgement(tmp_path):
    """Simulate a crash after the store commit but before Spark's checkpoint commit."""

    def delete_last_checkpoint_commit():
        last_commit = max(tmp_path.glob("store/_streams/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    return delete_last_checkpoint_commit


@contextmanager
def unreadable(paths):
    """Temporarily overwrite the files with zeros so that any job that reads them fails."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield list(contents)
    for path, content in contents.items():
        path.write_bytes(content)


def test_extracts_are_ingested_exactly_once(store, tmp_path, lose_last_acknowledgement):
    input_dir = tmp_path / "inbox"
    write_csv(input_dir, "a.csv", HEADER, "1;;F", "1;;M", "2" + ";" * 9)
    write_csv(input_dir, "b.csv", "NU_NOTIFIC", "3")
    for ignored_path in ("old/c.csv", "c.CSV", "folder.csv/c.csv"):
        write_csv(input_dir, ignored_path, HEADER, "4")
    run_available_now(cases.ingest_extracts(str(input_dir), store))
    lose_last_acknowledgement()
    write_csv(input_dir, "d.csv", f"CS_SEXO;{HEADER}", "M;1", "M;5")
    run_available_now(cases.ingest_extracts(str(input_dir), store))

    assert rows(store.read(CASES), "case_id", "sex", "source_file") == [
        (1, "Feminino", "a.csv"),
        (5, "Masculino", "d.csv"),
    ]
    assert rows(
        store.read(LOAD_LOG), "source_file", "status", "rejected", "inserted"
    ) == [
        ("a.csv", "loaded", 1, 1),
        ("b.csv", "skipped", 0, 0),
        ("d.csv", "loaded", 0, 1),
    ]


def test_hidden_files_are_ingested_in_name_order_even_without_new_visible_files(
    store, tmp_path
):
    input_dir = tmp_path / "inbox"
    for case_ids, name in (
        ("12", "a.csv"),
        ("23", "_b.csv"),
        ("34", ".c.csv"),
        ("15", "b 10:30.csv"),
    ):
        write_csv(input_dir, name, HEADER, *case_ids)
    run_available_now(cases.ingest_extracts(str(input_dir), store))
    write_csv(input_dir, "_alone.csv", HEADER, "6")
    run_available_now(cases.ingest_extracts(str(input_dir), store))
    source_files = [
        name for _, name in rows(store.read(CASES), "case_id", "source_file")
    ]
    assert source_files == [
        "a.csv",
        "_b.csv",
        ".c.csv",
        ".c.csv",
        "b 10:30.csv",
        "_alone.csv",
    ]
    assert store.read(LOAD_LOG).count() == 5


def test_late_older_version_does_not_overwrite_newer_version(feed, store):
    def make_versions(*entries):
        return make_raw_records(
            {
                "nu_notific": case_id,
                "published_at": datetime(2025, month, 1),
                "sg_uf": state,
            }
            for case_id, month, state in entries
        )

    feed(
        cases.upsert_cases,
        RAW_SCHEMA,
        make_versions((1, 5, "new"), (1, 4, "old"), (2, 5, "old")),
    )
    feed(
        cases.upsert_cases,
        RAW_SCHEMA,
        make_versions((1, 3, "older"), (2, 6, None), (3, 1, "only")),
    )
    latest = rows(cases.LATEST_CASES.read(store), "case_id", "state")
    assert latest == [(1, "new"), (2, None), (3, "only")]


def test_small_upsert_does_not_read_or_rewrite_existing_files(
    feed, store, tmp_path, configure
):
    configure("spark.sql.files.maxRecordsPerFile", "100")
    feed(cases.upsert_cases, RAW_SCHEMA, make_raw_records([{"sg_uf": "old"}] * 1000))
    corrections = [
        {"nu_notific": case_id, "sg_uf": "new"} for case_id in range(50, 1000, 100)
    ]
    with unreadable(tmp_path.glob("store/latest_cases/*/*.parquet")) as existing_files:
        feed(cases.upsert_cases, RAW_SCHEMA, make_raw_records(corrections, "b.csv"))
    assert len(store.snapshot().files["latest_cases"]) == len(existing_files) + 1 == 11
    state_counts_df = cases.LATEST_CASES.read(store).groupBy("state").count()
    assert rows(state_counts_df) == [("new", 10), ("old", 990)]


def test_compaction_removes_outdated_versions_when_table_doubles(feed, store):
    for name in "abc":
        feed(
            cases.upsert_cases,
            RAW_SCHEMA,
            make_raw_records([{"sg_uf": name}] * 50, f"{name}.csv"),
        )
    assert rows(cases.LATEST_CASES.read(store), "state") == [("c",)] * 50
    assert store.read(cases.LATEST_CASES.table).count() < 150


def test_daily_counts_use_first_record_per_case_exactly_once(
    feed, store, lose_last_acknowledgement
):
    first_batch = [
        {"dt_notific": date_at_offset(900), "evolucao": 2},
        {"dt_notific": "unreadable"},
    ]
    feed(notifications.count_daily_cases, RAW_SCHEMA, make_raw_records(first_batch))
    lose_last_acknowledgement()
    late_batch = [{"dt_notific": date_at_offset(0)}] * 3
    feed(
        notifications.count_daily_cases,
        RAW_SCHEMA,
        make_raw_records(late_batch, "b.csv"),
    )
    counts = rows(store.read(notifications.DAILY_CASES))
    assert counts == [
        (date_at_offset(0), None, 1, 0, 0),
        (date_at_offset(900), None, 1, 1, 0),
    ]


def test_late_case_merges_two_clusters(feed, store):
    def run_batch(*offsets):
        nosocomial_fields = {"nosocomial": 1, "co_mun_not": 5}
        records = [
            {"nu_notific": n, "dt_notific": date_at_offset(n), **nosocomial_fields}
            for n in offsets
        ]
        feed(
            notifications.detect_hospital_clusters,
            RAW_SCHEMA,
            make_raw_records(records),
        )
        return rows(store.read(notifications.HOSPITAL_CLUSTERS))

    assert run_batch(0, 7, 21, 22, 30) == [
        (5, date_at_offset(0), date_at_offset(7), 2),
        (5, date_at_offset(21), date_at_offset(22), 2),
    ]
    assert run_batch(14, 0) == [(5, date_at_offset(0), date_at_offset(22), 5)]


def test_state_indicators_are_idempotent_on_replay(
    feed, store, lose_last_acknowledgement
):
    feed(
        states.track_state_indicators,
        CASE_SCHEMA,
        [(1, date_at_offset(9), None, "Óbito"), (2,)],
    )
    lose_last_acknowledgement()
    feed(
        states.track_state_indicators,
        CASE_SCHEMA,
        [(3, date_at_offset(0)), (4, date_at_offset(0))],
    )
    assert rows(store.read(states.STATE_INDICATORS)) == [
        (None, date_at_offset(9), None, 25, 0, 0, 1, 4)
    ]


def test_small_state_store_partition_count_ignores_session_config(
    spark, store, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "500")
    (tmp_path / "feed").mkdir()
    pq.write_table(
        table(CASE_SCHEMA, [(1, date_at_offset(0))]), tmp_path / "feed" / "a.parquet"
    )
    run_available_now(follow_feed("state-indicators", str(tmp_path / "feed"), store))
    assert rows(store.read(states.STATE_INDICATORS), "total") == [(1,)]
    assert (
        len(list(tmp_path.glob("store/_streams/*/state/0/[0-9]*")))
        == SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_case_retracts_growth_alert(feed, store):
    def run_batch(offsets):
        records = [
            {"notified_on": date_at_offset(offset), "state": "AA"} for offset in offsets
        ]
        feed(states.raise_growth_alerts, CASE_SCHEMA, records)
        return rows(store.read(states.GROWTH_ALERTS))

    assert run_batch([0] * 10 + [7] * 11) == [("AA", date_at_offset(7), 11, 10, 10)]
    assert run_batch([0]) == []


def test_late_file_check_is_applied_in_event_time_order(feed, store):
    def run_batch(*checks):
        records = [
            (url, "a.csv", size, datetime(2025, 1, day)) for url, day, size in checks
        ]
        feed(portal.follow_file_changes, SCHEMAS["remote_files"], records)
        events_df = portal.FILE_EVENTS.read(store)
        return rows(
            events_df.selectExpr("url", "day(checked_at)", "event", "previous_size")
        )

    first = run_batch(("a", 2, 10), ("a", 4, 20), ("a", 4, None), ("b", 1, None))
    assert first == [
        ("a", 2, "new", None),
        ("a", 4, "changed", 10),
        ("b", 1, "new", None),
    ]
    second = run_batch(("a", 1, 10), ("a", 3, 20))
    assert second == [
        ("a", 1, "new", None),
        ("a", 3, "changed", 10),
        ("b", 1, "new", None),
    ]
    assert run_batch(("a", 3, 30), ("a", 1, 5)) == [
        *second[:2],
        ("a", 4, "changed", 30),
        second[2],
    ]


def test_in_order_file_check_skips_earlier_months_and_writes_only_its_event(
    feed, store, tmp_path
):
    def run_batch(urls, months):
        checks = [
            (url, "a.csv", month // 6, datetime(2025, month, 1))
            for url in urls
            for month in months
        ]
        feed(portal.follow_file_changes, SCHEMAS["remote_files"], checks)

    run_batch("abcdefgh", range(1, 12))
    previous_snapshot = store.snapshot()
    with unreadable(
        tmp_path.glob("store/file_events_checks/*/*/*.parquet")
    ) as history_files:
        run_batch("c", [12])
    written_df = store.snapshot().read_beyond(
        portal.FILE_EVENTS.table, previous_snapshot
    )
    assert (len(history_files), rows(written_df)) == (
        11,
        [("c", datetime(2025, 12, 1), "changed", 2, 1, 2)],
    )
