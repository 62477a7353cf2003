"""Tests for reading and writing files on disk, using synthetic data that includes malformed lines."""

from __future__ import annotations

import csv
import io
import os
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, transform

from casewatch.cases import get_latest_versions
from casewatch.functions.delimited import split_fields, unquote
from casewatch.jobs.raw_tables import write_notifications, write_raw_table
from casewatch.sources.datasets import SCHEMAS
from casewatch.sources.extracts import Dialect, Extracts, read_extract_batches
from casewatch.sources.multiline import join_quoted_lines
from tests.builders import make_df, rows, write_csv

LINE_SCHEMA = SCHEMAS["extract_lines"]


def test_maps_fields_using_per_file_headers(spark, tmp_path):
    write_csv(
        tmp_path,
        "a.csv",
        "",
        "A;B;A",
        "ç; x ;no",
        "NA",
        "  ",
        "1;2;3;",
        "A;B;A",
        end="\r\n",
    )
    write_csv(tmp_path, "b.csv", '"B";"C"', '"a""b;c";\\')
    write_csv(tmp_path, "header only.csv", "A")
    write_csv(tmp_path, "empty.csv")
    for ignored_path in (
        "c.CSV",
        "c.csv.txt",
        "old/c.csv",
        "year=1/c.csv",
        "folder.csv/c.csv",
    ):
        write_csv(tmp_path, ignored_path, "A", "no")

    extracts = Extracts.from_folder(spark, str(tmp_path))
    assert rows(extracts.headers, "source_file") == [
        ("a.csv",),
        ("b.csv",),
        ("header only.csv",),
    ]
    assert rows(extracts.records(["A", "B"])) == [
        ("a.csv", 3, "ç", " x "),
        ("a.csv", 4, None, None),
        ("a.csv", 7, "A", "B"),
        ("b.csv", 2, None, 'a"b;c'),
    ]
    assert rows(extracts.rejected_lines()) == [("a.csv", 6, 3, 4, "1;2;3;")]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.files.openCostInBytes", "0")
    write_csv(tmp_path, "a.csv", *[" " * 70] * 9, "N", *map(str, range(11, 900)))
    write_csv(tmp_path, "b.csv", "N", "2", "3")
    folder = str(tmp_path)
    for extracts in (
        Extracts.from_folder(spark, folder),
        *read_extract_batches(spark, folder),
    ):
        records = rows(extracts.records(["N"]), "line_no", "n")
        assert records == [(n, str(n)) for n in [2, 3, *range(11, 900)]]


def test_preserves_line_numbers_after_executor_loss_between_passes(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", "0")
    write_csv(tmp_path, "a.csv", "N", *map(str, range(2, 900)))
    configure("spark.sql.leafNodeDefaultParallelism", "9")
    records_df = Extracts.from_folder(spark, str(tmp_path)).records(["N"])
    configure("spark.sql.leafNodeDefaultParallelism", "5")
    assert rows(records_df, "line_no", "n") == [(n, str(n)) for n in range(2, 900)]


def test_reads_files_with_special_characters_in_names(spark, tmp_path):
    base_names = [
        "a b+%20.csv",
        "ç[1]{2}*.csv",
        "a=1#?.csv",
        "at 10:30.csv",
        "${x}.csv",
    ]
    names = [prefix + name for name in base_names for prefix in ("", "_", ".")]
    names += [".csv", "_A.csv", "_a.csv"]
    folder = tmp_path / "odd [folder] 100%"
    for name in [*names, "notes 10:30.txt"]:
        write_csv(folder, name, "ÿ", name)
    expected = [(name, *line) for name in names for line in enumerate(["ÿ", name], 1)]
    assert rows(Extracts.from_folder(spark, str(folder)).lines) == sorted(expected)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize(("dropped", "mark"), [(False, "ï»¿"), (True, "")])
def test_strips_byte_order_mark_only_when_set_in_dialect(
    spark, tmp_path, end, dropped, mark
):
    files = {"a.csv": ["ï»¿A;B", "1;2", "3;4"], "b.csv": ["A;B", "ï»¿5;6", ""]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes(end.join(lines).encode("latin-1"))
    lines_df = make_df(
        spark,
        LINE_SCHEMA,
        [(n, *line) for n in files for line in enumerate(files[n], 1)],
    )
    dialect = Dialect(byte_order_mark=dropped)
    (file_extracts,) = read_extract_batches(spark, str(tmp_path), dialect)
    for extracts in (file_extracts, Extracts.from_lines(lines_df, dialect)):
        assert rows(extracts.headers) == [
            ("a.csv", 1, [f"{mark}A", "B"]),
            ("b.csv", 1, ["A", "B"]),
        ]
        assert rows(extracts.records(["B"]), "line_no", "b") == [
            (2, "2"),
            (2, "6"),
            (3, "4"),
        ]


def test_reads_extract_batch_without_shuffle(spark, tmp_path, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_csv(tmp_path, "a.csv", "A", "1")
    read_extract_batches(spark, str(tmp_path))[0].records(["A"]).explain()
    assert "partitioning" not in capsys.readouterr().out


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Extracts.from_folder(spark, str(tmp_path / "mistyped"))


def test_raw_table_preserves_columns_from_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("casewatch.sources.extracts.PIECE_FILES", 1)
    write_csv(tmp_path, "a.csv", "UTI;uti;SOURCE_FILE;A.B", "1;2;3;4")
    write_csv(tmp_path, "b.csv", "NEW;UTI", "5;6")
    batches = read_extract_batches(spark, str(tmp_path))
    first, second = (
        write_raw_table(batches, str(tmp_path / "raw")).sort("source_file").collect()
    )
    columns = ("uti", "uti_", "source_file_", "a.b", "new")
    assert [first[name] for name in columns] == [*"1234", None]
    assert (second.source_file, second.uti, second.new) == ("b.csv", "6", "5")


def test_published_at_uses_file_name_and_falls_back_to_modification_time(
    spark, tmp_path
):
    write_csv(
        tmp_path, "a-30-01-2025.csv", "NU_NOTIFIC;DT_NOTIFIC", "1;01/01/2025", "2"
    )
    write_csv(tmp_path, "a-01-02-2025.csv", "DT_NOTIFIC;NU_NOTIFIC", "02/01/2025;1")
    os.utime(write_csv(tmp_path, "undated.csv", "NU_NOTIFIC", "2", "3"), (0, 86_400))
    raw_df = write_notifications(
        spark, str(tmp_path), str(tmp_path / "raw"), Dialect(day_first_dates=True)
    )
    assert rows(
        get_latest_versions(raw_df), "case_id", "notified_on", "published_at"
    ) == [
        (1, date(2025, 1, 2), datetime(2025, 2, 1)),
        (2, None, datetime(2025, 1, 30)),
        (3, None, datetime(1970, 1, 2)),
    ]


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_joined_lines_match_csv_reader(spark, block_lines):
    rng = Random(block_lines)
    files = {
        name: ["".join(rng.choices('";a', k=rng.randrange(5))) for _ in range(400)]
        + ['a"']
        for name in "abc"
    }
    lines = [(name, n, text) for name in files for n, text in enumerate(files[name])]
    joined_df = join_quoted_lines(make_df(spark, LINE_SCHEMA, lines), block_lines)
    fields = transform(split_fields(col("line_text")), unquote)
    result = rows(joined_df.select("source_file", "line_no", fields))
    assert [(name, record) for name, _, record in result] == [
        (name, record or [""])
        for name in files
        for record in csv.reader(io.StringIO("\n".join(files[name])), delimiter=";")
    ]


def test_preserves_multiline_fields_across_file_splits(spark, tmp_path, configure):
    rng = Random(0)
    remarks = [
        "".join(rng.choices('\n\n";\\ é#', k=rng.randint(1, 9))) for _ in range(300)
    ]
    records = [
        (remark, str(n)) for n, remark in enumerate([*remarks, "long\n" * 900, None])
    ]
    with open(tmp_path / "a.csv", "w", encoding="latin-1", newline="") as file:
        csv.writer(file, delimiter=";").writerows([("OBSERVA", "N"), *records])

    configure("spark.sql.files.maxPartitionBytes", "1000")
    extracts = Extracts.from_folder(spark, str(tmp_path), Dialect(multiline=True))
    result = rows(extracts.records(["OBSERVA", "N"]), "n", "observa")
    assert result == sorted((n, remark) for remark, n in records)
