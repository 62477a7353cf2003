"""Tests for every CLI command, using synthetic extracts."""

from __future__ import annotations

import pyarrow.parquet as pq

from casewatch.cli import main
from tests.builders import (
    HEADER,
    RAW_SCHEMA,
    date_at_offset,
    make_raw_records,
    rows,
    table,
    write_csv,
)


def test_load_watch_report_and_query_commands(spark, tmp_path, dirty_folder, capsys):
    extracts_path, store_path, output_path = (
        str(tmp_path / name) for name in ("in", "store", "out")
    )
    write_csv(
        tmp_path, "in/a.csv", f"OBSERVA;{HEADER}", '"two', 'lines";1;2024-01-05;F'
    )
    main(["load", extracts_path, store_path, "--multiline"])
    assert "loaded" in capsys.readouterr().out

    write_csv(tmp_path, "inbox/b.csv", HEADER, "2;2024-01-06;F")
    main(["watch", str(tmp_path / "inbox"), store_path])
    main(
        [
            "sql",
            store_path,
            "SELECT sex, count(*) AS n FROM cases GROUP BY sex",
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path)) == [("Feminino", 2)]

    news_path = f"{dirty_folder}/news_responses.parquet"
    main(["report", store_path, str(tmp_path / "reports"), "--news", news_path])
    assert "| Cases | 2 |" in next(tmp_path.glob("reports/*.md")).read_text("utf-8")

    main(["list"])
    main(["query", "headline_indicators", dirty_folder])
    assert "mortality_pct" in capsys.readouterr().out


def test_case_table_maintenance_commands(spark, tmp_path, capsys):
    raw_path, store_path, output_path = (
        str(tmp_path / name) for name in ("raw.parquet", "store", "out")
    )
    pq.write_table(
        table(RAW_SCHEMA, make_raw_records([{"dt_notific": date_at_offset(0)}, {}])),
        raw_path,
    )
    main(["reload", raw_path, store_path, "2024"])
    main(["correct", raw_path, store_path])
    assert "unchanged" in capsys.readouterr().out

    main(["compact", store_path])
    main(["summarise", store_path, "--output", output_path])
    assert rows(spark.read.parquet(output_path), "notified_on", "cases") == [
        (None, 1),
        (date_at_offset(0), 1),
    ]


def test_profiles_folder_without_loading_it(spark, tmp_path):
    write_csv(tmp_path, "a.csv", "UTI", "1")
    write_csv(tmp_path, "b.csv", "UTI", "1.0")
    main(["profile", "drift", str(tmp_path), "--output", str(tmp_path / "out")])
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("b.csv", "UTI", "bigint", "double")
    ]


def test_streams_from_staged_folder(spark, tmp_path):
    raw_path, store_path, output_path = (
        str(tmp_path / name) for name in ("raw", "store", "out")
    )
    write_csv(
        tmp_path,
        "a.csv",
        HEADER,
        f"1;{date_at_offset(0)};F;2",
        f"1;{date_at_offset(1)}",
    )
    main(["stage", str(tmp_path), raw_path])
    main(["follow", "daily-cases", raw_path, store_path])
    main(["show", "daily_cases", store_path, "--output", output_path])
    assert rows(spark.read.parquet(output_path)) == [(date_at_offset(0), None, 1, 1, 0)]


def test_sql_queries_latest_versions_from_stream(spark, tmp_path):
    feed_path, store_path, output_path = (
        tmp_path / name for name in ("feed", "store", "out")
    )
    versions = make_raw_records({"nu_notific": 1, "cs_sexo": sex} for sex in "MF")
    feed_path.mkdir()
    pq.write_table(table(RAW_SCHEMA, versions), feed_path / "a.parquet")
    main(["follow", "latest-cases", str(feed_path), str(store_path)])
    main(
        [
            "sql",
            str(store_path),
            "SELECT case_id, sex FROM cases",
            "--latest",
            "--output",
            str(output_path),
        ]
    )
    assert rows(spark.read.parquet(str(output_path))) == [(1, "Feminino")]


def test_backfill_withdraw_and_drop_commands(spark, tmp_path, dirty_folder, capsys):
    raw_path = f"{dirty_folder}/notifications.parquet"
    store_path = str(tmp_path / "store")
    main(["correct", raw_path, store_path])
    main(["backfill", raw_path, store_path])
    main(["withdraw", raw_path, store_path])
    main(["show", "cases", store_path])
    assert "last_dose_on" in capsys.readouterr().out

    main(["drop", "withdrawn_cases", store_path])
    main(["drop", "never_written", store_path])
    main(["show", "withdrawn_cases", store_path, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_column_block_and_publish_commands(spark, tmp_path, dirty_folder, capsys):
    raw_path = f"{dirty_folder}/notifications.parquet"
    store_path = str(tmp_path / "store")
    write_csv(tmp_path, "a.csv", f"{HEADER};TENTH;ELEVENTH", ";" * 10 + "2024-01-05")
    main(["standardise", str(tmp_path), store_path, "--rows", "0"])
    main(["columns", store_path, "1"])
    main(["fields", raw_path, "3"])
    stdout = capsys.readouterr().out
    assert "ELEVENTH" in stdout and "asma" in stdout and "TENTH" not in stdout

    main(
        [
            "publish",
            raw_path,
            f"{dirty_folder}/municipalities.parquet",
            str(tmp_path / "open"),
        ]
    )
    assert "case_id" not in spark.read.parquet(str(tmp_path / "open")).columns
