"""Generate small test tables with a high rate of invalid values, ties and duplicates.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from casewatch.codebook import CODED_FIELDS
from casewatch.sources.datasets import SCHEMAS
from tests.builders import RAW_FIELDS, RAW_SCHEMA, table

_INVALID_VALUES = [
    None,
    None,
    "",
    "NA",
    "null",
    " ",
    "x",
    "2d",
    "1,0",
    "1.5",
    "-1",
    "9" * 25,
    "ÿé",
    "inf",
]
_BAD_DATES = [
    "2025-02-30",
    "03/01/2025",
    "1677-12-31",
    "2025-1-3",
    "2025-01-03 24:00:00",
]
_STATES = ["AA", "AA", "AA", "BB", "BB", "aa", "AA ", "ÁA", None]
_MUNICIPALITY_CODES = [11, 11, 11, 11, 12, 12, 13, 14, 15, 16, 17, 18, 99]
_REMARKS = [
    "dor",
    " DOR ",
    'a;"b"',
    "c:\\",
    "um\ndois",
    "um\r\n\r\n;dois\r",
    '"',
    "ÇÃO",
    "€😀",
]
_EXTRACT_NAMES = [
    "b.csv",
    "B 1+%20.csv",
    "c[1].csv",
    "ç.csv",
    "d.csv",
    "e.CSV",
    "old/f.csv",
]
# File names that need special handling in Hadoop or Spark, plus a file with a byte order mark.
_EDGE_CASE_FILE_NAMES = [
    "_i.csv",
    ".j.csv",
    "k 10:30.csv",
    "notes 10:30.txt",
    "marked.csv",
]
_RESIDENCE_NAMES = [
    "VILA",
    " vila",
    "SERRA",
    "SÃO JOÃO",
    "são joão ",
    "SAO JOAO",
    "PRAIA",
]
_PUBLICATION_DATES = {
    "R24-15-07.csv": datetime(2025, 7, 15),
    "R24-01-09.csv": datetime(2025, 9, 1),
    "R24-02-09.csv": datetime(2025, 9, 1),
    "R25.csv": datetime(2025, 8, 1),
}


def write_dirty_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    random = Random(seed)
    generators = {
        "notifications": _generate_notifications,
        "extract_lines": _generate_extract_lines,
        "stored_cases": _generate_stored_cases,
        "municipalities": _generate_municipalities,
        "portal_pages": _generate_portal_pages,
        "remote_files": _generate_remote_files,
        "local_files": _generate_local_files,
        "news_responses": _generate_news_responses,
    }
    for name, generate in generators.items():
        records = [] if empty else generate(random)
        pq.write_table(
            table(SCHEMAS[name] or RAW_SCHEMA, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_date(random: Random) -> date:
    offset = random.gauss(0, 9) if random.random() < 0.6 else random.uniform(-420, 120)
    return date(2025, 1, 1) + timedelta(days=int(offset))


def _format_dirty_value(random: Random, value: object) -> str | None:
    if value is None or random.random() < 0.12:
        return random.choice(_INVALID_VALUES + _BAD_DATES)
    if isinstance(value, date):
        return random.choice(
            ["{}", "{}", " {}\t", "{} 23:59:59", "{}T00:00:00"]
        ).format(value)
    if isinstance(value, int):
        return random.choice(
            ["{}", "{}", "{}", "{}.0", " 0{} ", "+{}.", "{}0E-1"]
        ).format(value)
    return value


def _generate_notification_fields(random: Random) -> dict[str, str | None]:
    notified_on = _random_date(random)
    values = {
        **{name: random.choice([1, 1, 2, 2, 2, 3, 9]) for name in RAW_FIELDS},
        **{
            name: notified_on
            + timedelta(days=random.choice([-9, -2, 0, 1, 3, 8, 20, 100]))
            for name in RAW_FIELDS
            if name.startswith("dt_")
        },
        "nu_notific": 7 if random.random() < 0.3 else random.randrange(900),
        "dt_notific": notified_on,
        "dt_nasc": date(1950, 1, random.randint(1, 25)),
        "cs_sexo": random.choice("MMFFIm"),
        "classi_fin": random.choice([1, 1, 2, 3, 4, 5, 5, 6]),
        "sg_uf": random.choice(_STATES),
        "sg_uf_not": random.choice(_STATES),
        "co_mun_res": random.choice(_MUNICIPALITY_CODES),
        "id_mn_resi": random.choice(_RESIDENCE_NAMES),
        "co_mun_not": random.choice(_MUNICIPALITY_CODES),
        "nu_idade_n": random.choice([0, 11, 12, 45, 90, 120, 121]),
        "observa": random.choice(_REMARKS),
    }
    return {name: _format_dirty_value(random, value) for name, value in values.items()}


def _generate_notifications(random: Random):
    records = [_generate_notification_fields(random) for _ in range(1100)]
    for name, published_at in _PUBLICATION_DATES.items():
        for index, record in enumerate(random.sample(records, 450)):
            corrections = (
                {"evolucao": _format_dirty_value(random, 2)}
                if random.random() < 0.2
                else {}
            )
            origin = {
                "source_file": name,
                "source_row": 3 * index,
                "published_at": published_at,
            }
            yield origin | record | corrections
    yield {
        "source_file": "R23-0.csv",
        "source_row": 1,
        "published_at": datetime(2024, 1, 1),
    }


def _generate_extract_lines(random: Random):
    def format_csv_field(text: str | None) -> str:
        text = (text or "").encode("latin-1", "replace").decode("latin-1")
        text = text.replace("\r", "").replace("\n", "")
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if random.random() < (0.9 if ";" in text else 0.1) else text

    for name in _EXTRACT_NAMES + _EDGE_CASE_FILE_NAMES:
        columns = (
            RAW_FIELDS
            if name == "marked.csv"
            else random.sample(RAW_FIELDS, len(RAW_FIELDS))
        )
        header = [column.upper() for column in columns] + ["UTI", "uti", ""]
        if name == "d.csv":
            header[columns.index("sg_uf")] = "SG_UF "
        lines = ["  ", ";".join(map(format_csv_field, header))]
        for record in (_generate_notification_fields(random) for _ in range(40)):
            line = (
                ";".join(format_csv_field(record[column]) for column in columns)
                + ";1;2;3"
            )
            lines.append(
                random.choice([line] * 12 + [line + ";", line[:99], "", " ", lines[1]])
            )
        if name == "marked.csv":
            lines[:2] = ["ï»¿" + lines[1]]
        yield from ((name, 2 * index, line) for index, line in enumerate(lines))
    yield from [("g.csv", 1, "NU_NOTIFIC"), ("h.csv", 1, " ")]


def _generate_stored_cases(random: Random):
    for case_id in random.sample(range(-5, 1500), 500):
        labels = [
            random.choice([*field.labels.values(), None])
            for field in CODED_FIELDS.values()
        ]
        notified_on = _random_date(random) if random.random() < 0.9 else None
        yield (case_id, notified_on, *labels, random.choice(_STATES))
    yield {"case_id": 2**63 - 1, "state": "only undated"}


def _generate_municipalities(random: Random):
    for code in range(10, 19):
        population = None if code > 15 else random.choice([0, 5_000, 80_000])
        state = "AA" if code < 18 else "BB"
        name = {10: "São João", 11: "PRAIA", 18: "Praia"}.get(
            code, _RESIDENCE_NAMES[code % 3]
        )
        yield code, name, code // 2, state, population


def _generate_portal_pages(random: Random):
    templates = [
        '<a href="/d/{}">x</a>',
        "<A class='a>b' HREF = 'http://m.example/p&amp;d/{}'>",
        "<a\nhref=d/{}>",
        '<a title=" href=no.csv" data-href="/{}">',
        '<a href="/d/{}?x=1"><abbr href="/no.csv">',
        '<!-- <a href="/{}"> -->',
        "<SCRIPT>'<a href=\"/{}\"> <!--'</SCRIPT>",
        "<img alt=\"<a href='/{}'>\">",
    ]
    for page_id in range(12):
        parts = (
            random.choice(templates).format(random.choice(_EXTRACT_NAMES))
            for _ in range(9)
        )
        yield page_id, "https://dados.example", datetime(2025, 1, 1), (
            "".join(parts) if page_id else None
        )
    yield 12, "https://dados.example/down", datetime(2025, 1, 1), None
    yield 13, "https://dados.example/moved", datetime(2025, 1, 1), templates[4].format(
        "b.csv"
    )


def _generate_remote_files(random: Random):
    for _ in range(200):
        name = random.choice(_EXTRACT_NAMES[:5])
        base_url = random.choice(["https://dados.example/d/", "http://m.example/p&d/"])
        checked_at = datetime(2025, 1, 1) + timedelta(hours=7 * random.randrange(15))
        yield base_url + name, name, random.choice([None, 0, 10, 10, 20]), checked_at


def _generate_local_files(random: Random):
    for name in [
        "b.csv",
        "B.csv",
        "ç.csv",
        "d.csv",
        "left over.csv",
        *_EDGE_CASE_FILE_NAMES,
    ]:
        yield name, random.choice([0, 10, 20]), datetime(2025, 1, 1)


def _generate_news_responses(random: Random):
    def generate_url() -> str:
        return random.choice(
            ["https://{}.example/a", "HTTP://{}.Example:80", "ftp://{}"]
        ).format(random.choice("abcdefghijklmn"))

    def generate_tool_output() -> object:
        results = [
            {"url": generate_url()},
            {"url": "", "source": generate_url()},
            {"url": 5, "source": None, "inner": {"url": generate_url()}},
            [generate_url(), 1],
            [7],
            [],
            generate_url(),
            json.dumps({"url": generate_url()}),
            None,
        ]
        valid_output = {"search_results": random.choices(results, k=6)}
        return random.choice(
            [valid_output] * 5
            + [{}, {"search_results": {"url": generate_url()}}, None, [valid_output]]
        )

    for response_id in range(60):
        tools_json = json.dumps([generate_tool_output() for _ in range(3)])
        invalid_payloads = [
            None,
            tools_json[:-1],
            tools_json + " x",
            json.dumps(generate_tool_output() or {}),
            "",
        ]
        content = f"\u2003\n({generate_url()}) {generate_url()}.,\xa0<{generate_url()}> https://; \x85"
        yield (
            response_id,
            datetime(2025, 1 + response_id % 2, 28),
            "gripe",
            random.choice([content, content, None, "\t"]),
            random.choice([tools_json] * 9 + invalid_payloads),
        )
