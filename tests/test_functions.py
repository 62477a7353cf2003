"""Tests for scalar functions, using hand-picked and random synthetic strings."""

from __future__ import annotations

import csv
import json
import re
from datetime import date
from fractions import Fraction
from random import Random

from pyspark.sql.functions import array_remove, col, expr, lit, to_date, transform

from casewatch.functions import web
from casewatch.functions.dates import week_of
from casewatch.functions.delimited import split_fields, unquote
from casewatch.functions.parsing import (
    MISSING_TOKENS,
    code_mask,
    convert_day_first_to_iso,
    digit_code,
    iso_date,
    present,
    type_name,
    type_rank,
    whole_number,
)
from casewatch.functions.rates import format_percent
from tests.builders import evaluate


def assert_evaluates_to(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, list(expected)), strict=True))
        == expected
    )


def random_texts(alphabet, max_length, count=4000):
    rng = Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def test_only_exact_missing_tokens_become_null(spark):
    unchanged = {text: text for text in (" ", "na", "NA ", "0")}
    assert_evaluates_to(
        spark, present("text"), dict.fromkeys((None, *MISSING_TOKENS)) | unchanged
    )


def test_parses_integers(spark):
    variants_of_two = [
        "2",
        "02",
        " 2\t",
        "2.0",
        "2.",
        "+2",
        "2E0",
        ".2e1",
        "200e-2",
        "2\n",
        "0" * 50 + "2",
    ]
    invalid = [
        "2d",
        "1,0",
        "inf",
        "2.5",
        ".",
        "",
        "1e",
        "٢",
        "\xa02",
        "\x012",
        "0x2",
        "1e-400",
    ]
    edge_cases = {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.000": -(2**63),
        "9223372036854775808": None,
        "9.007199254740993E15": 2**53 + 1,
        "1." + "0" * 40 + "1": None,
        "0." + "9" * 40: None,
        "1." + "0" * 60: 1,
        "-0e99999999999": 0,
        "1e99999999999": None,
        "1e999999999": None,
        "1e-999999999": None,
    }
    assert_evaluates_to(
        spark,
        whole_number("text"),
        dict.fromkeys(variants_of_two, 2) | dict.fromkeys(invalid) | edge_cases,
    )


def build_expected_integers(alphabet):
    def parse_exact_integer(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Fraction(text.strip())
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    texts = random_texts(alphabet, 7)
    return {
        text: parse_exact_integer(text)
        for text in texts
        if not re.search(r"e[+-]?\d{4}", text)
    }


def test_integer_parsing_matches_exact_fractions(spark):
    alphabet = ["0", "0", "000000", "1", "9", "123456", ".", "e", "-", "+", " "]
    assert_evaluates_to(spark, whole_number("text"), build_expected_integers(alphabet))


def test_code_parsing_matches_exact_fractions(spark):
    numbers = build_expected_integers("000129.e-+ ")
    expected = {
        text: value if value in range(1, 10) else 0 for text, value in numbers.items()
    }
    expected |= dict.fromkeys((None, *MISSING_TOKENS))
    expected |= dict.fromkeys(
        ["2d", "٢", ",", "1." + "0" * 30 + "1", "1e999", "2e-999"], 0
    )
    expected |= dict.fromkeys(["200E-2", "." + "0" * 39 + "2e40", "\t2.\n"], 2)
    assert_evaluates_to(spark, digit_code("text"), expected)
    assert_evaluates_to(
        spark,
        code_mask(["text"] * 2, 1),
        {t: 3 * (code == 1) for t, code in expected.items()},
    )


def test_parses_iso_dates(spark):
    valid = [
        "2024-02-29",
        " 2024-02-29\n",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
    ]
    invalid = [
        *("2023-02-29", "29/02/2024", "2024-2-29", "2024", "1677-12-31", "2262-01-01"),
        "0000-00-00",
        *(
            "2024-02-29 24:00:00",
            "2024-02-29 10:00",
            "2024-02-29T10:00:00Z",
            "2024-13-01",
            None,
        ),
    ]
    boundary_dates = {"1678-01-01": date(1678, 1, 1), "2261-12-31": date(2261, 12, 31)}
    expected = (
        dict.fromkeys(valid, date(2024, 2, 29))
        | dict.fromkeys(invalid)
        | boundary_dates
    )
    assert_evaluates_to(spark, iso_date("text"), expected)


def test_converts_day_first_dates_to_iso(spark):
    expected = {
        " 29/02/2024 10:00:00": "2024-02-29 10:00:00",
        "2024-01-02": "2024-01-02",
    }
    assert_evaluates_to(
        spark,
        convert_day_first_to_iso("text"),
        expected | {"1/2/2024": "1/2/2024", None: None},
    )


def test_infers_value_types(spark):
    expected = {
        **dict.fromkeys(["1", " -07 ", "9223372036854775807"], "bigint"),
        **dict.fromkeys(["1.0", "1e0", ".5", "9223372036854775808"], "double"),
        **dict.fromkeys(["2024-01-01", " ", "x", "1,0", "inf"], "string"),
        **dict.fromkeys([None, "", "NA", "-nan"], "empty"),
    }
    assert_evaluates_to(spark, type_name(type_rank("text")), expected)


def test_weeks_start_on_sunday(spark):
    expected = {"2024-01-06": date(2023, 12, 31), "2024-01-07": date(2024, 1, 7)}
    assert_evaluates_to(spark, week_of(to_date("text")), expected)


def test_format_percent_rounds_half_to_even(spark):
    expected = {
        "25": "0.12%",
        "27": "0.14%",
        "2500": "12.50%",
        "0": "0.00%",
        "20000": "100.00%",
    }
    assert_evaluates_to(
        spark, format_percent(expr("bigint(text)"), lit(20_000)), expected
    )
    assert_evaluates_to(
        spark, format_percent(lit(0), expr("bigint(text)")), {"0": None}
    )


def test_split_fields_matches_csv_reader(spark):
    text = col("text")
    lines = random_texts('"";;a \\é\x85', 9)
    expected = {line: next(csv.reader([line], delimiter=";")) for line in lines}
    assert_evaluates_to(spark, transform(split_fields(text), unquote), expected)


def test_parses_large_quoted_field_without_truncation(spark):
    remark = 'a;"' * 100_000
    line = '1;"' + remark.replace('"', '""') + '";2'
    assert evaluate(spark, unquote(split_fields(col("text"))[1]), [line]) == [remark]


def test_extracts_anchor_hrefs(spark):
    expected = {
        "<A HREF='a'><a\thref = b><a title='>' href=\"c>&amp;'\">": ["a", "b", "c>&'"],
        '<a download href=" a "><a class="x"href="b"/>': [" a ", "b"],
        '<a data-href="no" title=" href=no" hreflang=no><abbr href="no"><link href="no">': [],
        '<!-- <a href="no"> --><a href="a"><!-- <a href="no">': ["a"],
        '<script>"<!--<a href=no>"</SCRIPT><a href=a><style><a href=no></style>': ["a"],
        "<!-- <script> --><img alt='<a href=no> <!--'><a href=a>": ["a"],
        "1 < 2, it's <b>x</b> <a href=a>": ["a"],
        "<p>" + "x " * 500_000 + "<a " + "b='c' " * 50_000 + "href=a>": ["a"],
    }
    assert_evaluates_to(spark, array_remove(web.extract_hrefs("text"), ""), expected)


def test_extracts_search_sources(spark):
    results = [
        *({"url": "ü"}, {"url": "", "source": "s"}, {}, {"url": 1, "source": ["no"]}),
        *(["x", "no"], [], [1], "no", '{"url": "no"}', None, {"URL": "no"}),
    ]
    tools_json = json.dumps(
        [{"search_results": results}, {}, 3, {"search_results": [["x"]]}]
    )
    invalid = [
        None,
        "",
        tools_json[:-1],
        tools_json + "]",
        tools_json + " x",
        '{"search_results": [["no"]]}',
    ]
    expected = {tools_json: ["ü", "s", "", "", "x", "", "x"]} | dict.fromkeys(
        invalid, []
    )
    assert_evaluates_to(spark, web.extract_search_sources("text"), expected)


def test_extracts_sources_from_valid_json_regardless_of_extra_fields(spark):
    def build_tools_json(extra_fields: str) -> str:
        return f'[{{"search_results": [{{"url": "a\\"\\u00e9", {extra_fields}}}, {{"url": "b"}}]}}]'

    valid = [
        '"title": "x", "title": "y"',
        f'"page": "{"x" * 21_000_000}"',
        f'"n": {"9" * 2000}',
    ]
    invalid = ["'title': 1", '"n": NaN', '"n": 01', '"title": "\\x"']
    sources = evaluate(
        spark,
        web.extract_search_sources("text"),
        [*map(build_tools_json, valid + invalid)],
    )
    assert sources == [['a"é', "b"]] * len(valid) + [[]] * len(invalid)


def test_cited_urls_end_at_whitespace_or_brackets(spark):
    text = "(http://a/x), https://b/y?q=1.,;\u2003HTTP://no [https://c,https://d]"
    expected_urls = ["http://a/x", "https://b/y?q=1", "https://c,https://d"]
    assert_evaluates_to(spark, web.extract_cited_urls("text"), {text: expected_urls})


def test_strips_unicode_whitespace(spark):
    expected = {"\u3000\r\na \u200b\xa0": "a \u200b", "\t": "", None: None}
    assert_evaluates_to(spark, web.strip_white_space("text"), expected)
