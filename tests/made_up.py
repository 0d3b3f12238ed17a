"""Synthetic input tables for tests. All patients, drugs, URLs and corrupt files are fictitious."""

import io
import random
import uuid
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casemill.schemas import ERAS, REPORT_COLUMNS, SUBJECTS, table_name

LOADED_TABLES = [
    table_name(subject, era)
    for era in ERAS
    for subject in ("demo", "drug", "reac", "outc")
]
RELEASES = ["2012Q3", "2012Q4", "2013Q1", "2013Q2", "2014Q1"]

_COLUMNS = {
    **{table: (*REPORT_COLUMNS[table], "release_qtr") for table in LOADED_TABLES},
    "country_code": ("country_name", "country_code"),
    "release_lines": ("file_name", "era", "line_no", "line"),
    "lookup_lines": ("file_name", "line_no", "line"),
    "legacy_manifest": ("entry_id", "url"),
    "downloads": (
        "download_id",
        "feed",
        "kind",
        "url",
        "file_name",
        "fetched_at",
        "html",
        "zip_bytes",
    ),
}
_TYPES = {
    "line_no": pa.int64(),
    "entry_id": pa.int64(),
    "download_id": pa.int64(),
    "fetched_at": pa.timestamp("us", "UTC"),
    "zip_bytes": pa.binary(),
}

COUNTRIES = {
    "Arvonia": "AV",
    "Côte Bleue": "CB",
    "Namora": "NA",
    "Twinland": "T1",
    "TWINLAND": "T2",
}

# Value pools per column: (common values, dirty values that are sampled occasionally).
_DATES = (
    ["20120105", "20120109", "20120113", "20130301"],
    [
        "2012",
        "201202",
        "201213",
        "20120230",
        "18991231",
        " 20120105",
        "20120105\n",
        "２０１２０１０５",
        "",
    ],
)
_SEXES = (["F", "M"], ["UNK", "f", ""])
_FOLLOW_UPS = (["I", "F"], ["FF", "", "f"])
_SEQUENCE = (["1", "2"], ["01", "3"])
_VALUES = {
    **dict.fromkeys(["event_dt", "mfr_dt", "start_dt", "end_dt"], _DATES),
    "fda_dt": (["20120110", "20120220", "20120701", "20130115", "20130401"], _DATES[1]),
    "age": (
        ["9", "65", "64"],
        ["UNK", "-4", "6.5", "065", " 65", "6500", "12345678901", "1e2", ""],
    ),
    "age_cod": (["YR"], ["MON", " yr", "DEC", "WK", "DY", "HR", "X"]),
    "wt": (["70", "3.25"], [".5", "7.", "x"]),
    "wt_cod": (["KG"], ["lbs ", "GMS", "ST"]),
    **dict.fromkeys(["sex", "gndr_cod"], _SEXES),
    **dict.fromkeys(["i_f_code", "i_f_cod"], _FOLLOW_UPS),
    "rept_cod": (["EXP", "PER"], ["exp", ""]),
    "mfr_sndr": (["ACME", "ACME A"], [" acme ", " "]),
    **dict.fromkeys(["drug_seq", "indi_drug_seq", "dsg_drug_seq"], _SEQUENCE),
    "role_cod": (["PS", "SS", "C"], ["ps", "I"]),
    "drugname": (
        ["ALVORIN", "Betrazol", "CORDEX FORTE"],
        [
            "alvorin",
            " ALVORIN ",
            "ALVORIN|Betrazol",
            "ALVORN",
            "ALVORIN 5 MG",
            "XALVORIN",
            "crème (1%) +",
            "",
            " ",
            "\tALVORIN",
            "\U0001d400LVORIN",
            "ＡLVORIN",
            "BETRAZOL " * 12,
            'A "B", C\\D$',
        ],
    ),
    "prod_ai": (["ALVORINE", "BETRAZOLE"], ["alvorine", ""]),
    "nda_num": (["004711", "815"], ["NDA 4711/2", "000", "none", "99"]),
    "lot_num": (["L1"], ["0", "L\r2"]),
    **dict.fromkeys(
        ["pt", "indi_pt"],
        (["Rash", "Fever", "Nausea"], ["rash", "RASH ", "Fever|Rash", "Œdème", ""]),
    ),
    "outc_cod": (["DE", "HO", "OT"], ["LT", " de", "DS", "CA", "RI", "XX", ""]),
    "rpsr_cod": (["HP", "CSM"], [" hp", ""]),
}


def _as_arrow(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), pa.schema({c: _TYPES.get(c, pa.string()) for c in _COLUMNS[table]})
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each input table as a single Parquet file. Missing tables are empty and missing columns are null."""
    for table in _COLUMNS:
        pq.write_table(
            _as_arrow(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def append_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Append a Parquet part file to each input table's directory."""
    for table in _COLUMNS:
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _as_arrow(table, tables.get(table, [])),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_file_lines(
    file_name: str, lines: Sequence[str], era: str = "current", first: int = 1
) -> list[dict]:
    return [
        {"file_name": file_name, "era": era, "line_no": n, "line": line}
        for n, line in enumerate(lines, first)
    ]


def make_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def make_download(number: int, feed: str, **fields) -> dict:
    """Build a ``downloads`` row: a saved page if ``html`` is given, otherwise an archive."""
    kind = "page" if "html" in fields else "archive"
    name = f"UCM{number}.zip" if kind == "archive" else None
    defaults = {
        "file_name": name,
        "url": (
            f"https://site.example/files/{name}"
            if name
            else "https://site.example/data/list.htm"
        ),
        "fetched_at": datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=number),
    }
    return {"download_id": number, "feed": feed, "kind": kind, **defaults, **fields}


def _reports(rng: random.Random, case_ids: Sequence[int]) -> dict[str, list[dict]]:
    """Generate rows for all 14 report tables. Cases share a small event pool to produce many kinds of duplicates."""

    def sample_value(column: str) -> str | None:
        common, dirty = _VALUES.get(column, ([None], ["x"]))
        return rng.choice(rng.choices([common, dirty, [None]], [16, 3, 1])[0])

    def add_noise(value, *alternatives):
        return value if rng.random() < 0.9 else rng.choice([None, *alternatives])

    def make_event() -> dict:
        fields = {column: sample_value(column) for column in ("event_dt", "age", "sex")}
        name_lists = {
            column: [sample_value(column) for _ in range(rng.randint(1, 5))]
            for column in ("drugname", "pt")
        }
        return {
            **fields,
            **name_lists,
            "country": rng.choice(["Arvonia", "Arvonia", *COUNTRIES]),
        }

    rows = {table: [] for table in REPORT_COLUMNS}

    def add_row(table: str, overrides: dict, release: str) -> None:
        row = {
            column: overrides[column] if column in overrides else sample_value(column)
            for column in REPORT_COLUMNS[table]
        }
        rows[table].append(
            {**row, "release_qtr": add_noise(release, *RELEASES) or release}
        )
        if rng.random() < 0.03:
            rows[table].append({**row, "release_qtr": rng.choice(RELEASES)})

    events = [make_event() for _ in range(len(case_ids) // 6 + 1)]
    for case_id in map(str, case_ids):
        event = rng.choice(events)
        for version in rng.sample(
            ["0", "1", "2", "9", "10"], rng.choice([1, 1, 2, 3, 4])
        ):
            event = add_noise(event, *events) or event
            era, release = rng.choices(ERAS, [3, 1])[0], rng.choice(RELEASES)
            ids = {
                "primaryid": add_noise(case_id + version, "71", f"X{case_id}"),
                "isr": add_noise(version + case_id, "71"),
            }
            ids["caseid"] = ids["case_no"] = case_id if rng.random() < 0.98 else None
            country_name = event["country"]
            country = (
                COUNTRIES[country_name]
                if era == "current"
                else rng.choice([country_name, country_name.upper()])
            )
            report = {
                **ids,
                "caseversion": add_noise(version, "01", "v"),
                "fda_dt": sample_value("fda_dt"),
            }
            report |= dict.fromkeys(["i_f_code", "i_f_cod"], sample_value("i_f_code"))
            for _ in range(rng.choice([1, 1, 1, 2])):
                fields = {
                    column: add_noise(event[column], sample_value(column))
                    for column in ("event_dt", "age", "sex")
                }
                fields |= {
                    "gndr_cod": fields["sex"],
                    "reporter_country": add_noise(country, "Arvonia ", "Arvnia", "ZZ"),
                }
                fields |= {
                    "mfr_num": add_noise(
                        f"A{case_id}", f" a{rng.choice(case_ids)}", " "
                    )
                }
                fields |= {
                    "auth_num": add_noise(None, f"A{rng.choice(case_ids[:9])}", "")
                }
                add_row(table_name("demo", era), report | fields, release)
            for subject, column in (("drug", "drugname"), ("reac", "pt")):
                for name in add_noise(event[column], [None], event[column][1:]) or []:
                    add_row(table_name(subject, era), {**ids, column: name}, release)
            for subject in ("outc", "indi", "ther", "rpsr"):
                for _ in range(rng.randint(0, 3)):
                    add_row(
                        table_name(subject, era),
                        add_noise(ids, {"primaryid": "5", "isr": "5"}) or {},
                        release,
                    )
    return rows


def _make_release_file(
    rng: random.Random, table: str, rows: Sequence[dict]
) -> list[str]:
    """Serialize rows as a release file with schema drift, redundant quoting, blank lines and wrong field counts."""
    columns = list(REPORT_COLUMNS[table])
    header = list(map(str.upper, columns))
    if not table.endswith("_legacy"):
        columns = [
            column
            for column in [*columns, "unknown"]
            if column != "prod_ai" or rng.random() < 0.5
        ]
        rng.shuffle(columns)
        column_aliases = (
            {"sex": "gndr_cod", "lot_num": "lot_nbr"} if rng.random() < 0.5 else {}
        )
        header = [column_aliases.get(column, column) for column in columns]

    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if "$" in text or rng.random() < 0.02
            else text
        )

    lines = [rng.choice(["", "\N{BOM}"]) + "$".join(header)]
    for row in rows:
        line = "$".join(format_field(row.get(column)) for column in columns)
        lines.append(
            rng.choices([line, line + "$", "7$x", "", " "], [60, 2, 1, 1, 1])[0]
        )
    line_ending = rng.choice(["", "\r"])
    return [line + line_ending for line in lines]


def _make_release_files(
    rng: random.Random, case_ids: Sequence[int]
) -> dict[tuple[str, str], list[str]]:
    rows, files = _reports(rng, case_ids), {}
    for era in ERAS:
        for subject in SUBJECTS:
            table = table_name(subject, era)
            for name in (
                f"{subject.upper()}14Q1.TXT",
                f"{subject}14q1.txt",
                f"{subject}14Q2.txt",
            ):
                files[era, name] = _make_release_file(
                    rng, table, [r for r in rows[table] if rng.random() < 0.45]
                )
    return files


def _make_lookup_lines() -> list[dict]:
    def format_product(
        ingredient: str,
        form: str,
        brand: str,
        application_no: str,
        product_no: str,
        product_type: str = "RX",
    ) -> str:
        return f"{ingredient}~{form}~{brand}~ACME~5MG~N~{application_no}~{product_no}~~Jan 1, 1999~No~No~{product_type}~ACME INC"

    shared_lines = [
        "Ingredient~DF;Route",
        format_product("ALVORINE", "TABLET;ORAL", "Alvorin", "004711", "002"),
        format_product("CORDEXATE", "A;B;C", "CORDEX", "4711", "001") + "\r",
        format_product("", "A;", "CORDEX FORTE", "000815", ""),
        format_product("ZINC", "CREAM", " crème (1%)", "000", "001"),
        format_product('"PLUS', "", "+", "", "001"),
        "",
        "too~short",
    ]
    current_lines = [
        format_product("BETRAZOLE", ";", "BETRAZOL", "815", "003", product_type)
        for product_type in ("RX", "OTC", "OTC")
    ]
    previous_lines = [
        format_product("BETRAZOLE", "", "BETRAZOL", "815", "003"),
        format_product("GONE", "", "GONE", "1", "001"),
    ]
    country_lines = [
        "\N{BOM}name,code",
        '"Namora","NA"\r',
        '"Isles, ""The""",IT',
        "a,b,c",
        ',""',
        ",",
    ]
    return [
        *make_file_lines(
            "products.txt",
            [
                *shared_lines,
                *current_lines,
                format_product("ALVORINE", "", "ALVORAN", "2", "001"),
            ],
        ),
        *make_file_lines("products_previous.txt", [*shared_lines, *previous_lines]),
        *make_file_lines("countries.csv", country_lines),
        *make_file_lines(
            "country_aliases.csv", ["name,code", "NAMORA,??", "", 'Côte d"Or ,CO']
        ),
    ]


def _make_downloads(rng: random.Random, case_ids: Sequence[int]) -> list[dict]:
    def make_archive(era: str, directory: str) -> bytes:
        files = _make_release_files(rng, case_ids).items()
        return make_zip(
            *(
                (f"{directory}/{name}", "\n".join(lines))
                for (file_era, name), lines in files
                if file_era == era
            )
        )

    edge_case_zip = make_zip(
        ("ASII/REAC14Q1.TXT", "replaced by the next member"),
        ("ASII/REAC14Q1.TXT", b"\xef\xbb\xbfprimaryid$pt\r\n71$Ra\xffsh\r\n\r\n\n"),
        ("ascii/deep/drug14Q2.txt", ""),
        ("ascii/notes.doc", "no"),
        ("about.txt", "no"),
        ("doc/demo.txt", "no"),
    )
    zip_to_corrupt = make_zip(
        ("ascii/demo.txt", "good"), ("doc/x", "intact"), compression=zipfile.ZIP_STORED
    )
    return [
        make_download(1, "current", zip_bytes=make_archive("current", "ascii")),
        make_download(2, "current", zip_bytes=edge_case_zip),
        make_download(3, "current", zip_bytes=edge_case_zip, file_name="UCM3.ZIP"),
        make_download(4, "current", zip_bytes=edge_case_zip, file_name=None),
        make_download(5, "current", zip_bytes=edge_case_zip[:-30]),
        make_download(6, "current", zip_bytes=edge_case_zip, file_name="UCM5.zip"),
        make_download(
            7, "current", zip_bytes=zip_to_corrupt.replace(b"intact", b"broken")
        ),
        make_download(8, "current", zip_bytes=None),
        make_download(9, "current", zip_bytes=make_zip()),
        make_download(
            10, "legacy", zip_bytes=make_archive("legacy", "asci"), file_name="old.tmp"
        ),
        make_download(
            11, "legacy", zip_bytes=make_archive("legacy", "ascii"), file_name=None
        ),
        make_download(
            12,
            "legacy",
            zip_bytes=edge_case_zip,
            file_name="old.tmp",
            fetched_at=datetime(2019, 1, 1, tzinfo=UTC),
        ),
        make_download(
            13,
            "current",
            html='<a href="../UCM1.zip">ASCII</a><a href="UCM99.zip">ASCII</a>',
        ),
        make_download(14, "current", html=None),
    ]


def make_edge_case_tables(seed: int, num_cases: int = 240) -> dict[str, list[dict]]:
    """Generate all input tables. Release files contain new cases and follow-ups for a third of the loaded cases."""
    rng = random.Random(seed)
    loaded_rows = _reports(rng, range(1, num_cases))
    files = _make_release_files(rng, range(num_cases * 2 // 3, num_cases * 4 // 3))
    release_lines = [
        row
        for (era, name), lines in files.items()
        for row in make_file_lines(name, lines, era)
    ]
    release_lines += [
        *make_file_lines("STAT12Q1.TXT", ["prose", "more prose"], "legacy"),
        *make_file_lines("stat.txt", ["prose"]),
        *make_file_lines("demo", ["primaryid"], "future"),
        *make_file_lines("DEMO_headless.txt", ["1$2", "3", ""], first=2),
        *make_file_lines("outc only: a header%.v2.txt", ["primaryid$$outc_code"]),
        *make_file_lines(
            "reac_twice.txt", ["pt$primaryid$pt", "lost$71$Rash", "lost$71$"]
        ),
        *make_file_lines(
            "demo_both.txt", ["primaryid$sex$gndr_cod", "8001$F$M", '8002$""$M']
        ),
    ]
    return {
        **{table: loaded_rows[table] for table in LOADED_TABLES},
        "country_code": [
            {"country_name": name, "country_code": code}
            for name, code in COUNTRIES.items()
        ],
        "release_lines": release_lines,
        "lookup_lines": _make_lookup_lines(),
        "downloads": _make_downloads(rng, range(1, num_cases // 3)),
    }
