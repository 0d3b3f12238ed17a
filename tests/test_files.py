"""Tests for file I/O: normalized CSV, raw release files and the CLI."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit, substring_index, upper
from casemill.operators.cleaners import Record
from casemill.plans.ingestion import files
from casemill.plans.ingestion.end_to_end import rebuild_from_archives
from casemill.plans.lookups.loading import suggest_country_aliases
from casemill.session import session_settings
from casemill.sources.raw_files import read_lines
from tests.compare import assert_rows
from tests.made_up import make_download, make_file_lines


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def test_line_numbers_are_sequential_across_partitions(spark, tmp_path):
    lines = [f"line {n}\r" if n % 5 else "" for n in range(1, 3000)]
    input_dir = write_files(
        tmp_path, {"a b+%.txt": "\n".join(lines), "c.txt": b"bad \xff byte\n"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = read_lines(spark, input_dir).collect()
    numbered_lines = [
        ("a b+%.txt", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(
        actual, [*numbered_lines, ("c.txt", 1, "bad \N{REPLACEMENT CHARACTER} byte")]
    )


def test_each_current_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "DRUG13Q1.txt": '\N{BOM}primaryid$lot_nbr$drugname\r\n1$L1$5" strip\r\n2$short\r\n',
            "drug15q1.TXT": 'drugname$new$lot_num$primaryid\n"p$q"$x$0$3\n',
        },
    )
    drugs_df = files.read_by_header(spark, input_dir, "drug").select(
        "primaryid", "lot_num", "drugname", "route"
    )
    assert_rows(drugs_df, [("1", "L1", '5" strip', None), ("3", "0", "p$q", None)])


def test_legacy_rows_are_padded_or_truncated_to_schema(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"INDI12Q1.TXT": "ANY HEADER\n7$x\n8$x$y$\n", "STAT12Q1.TXT": "prose\nprose\n"},
    )
    assert_rows(
        files.read_by_position(spark, input_dir, "indi"),
        [("7", "x", None), ("8", "x", "y")],
    )


def test_reads_headerless_latin_1_legacy_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"REAC12Q1.TXT": "7$Érythème\n8$Rash\n".encode("latin-1")}
    )
    reactions_df = files.read_by_position(
        spark, input_dir, "reac", header=False, encoding="ISO-8859-1"
    )
    assert_rows(reactions_df, [("7", "Érythème"), ("8", "Rash")])


def test_ingest_resolves_headers_per_path_and_quarantines_malformed_lines(
    spark, tmp_path, caplog
):
    contents = {
        "q1/OUTC.txt": "primaryid$caseid$outc_cod\n11$1$DE\n",
        "q2/OUTC.txt": "outc_cod$caseid$primaryid\nHO$2$21\ncut$short\n",
        "q2/SIZE.txt": "prose\n",
    }
    tables = files.ingest(spark, write_files(tmp_path, contents), "current")
    relative_path = substring_index("path", "/", -2)
    assert_rows(tables["outc"], [("11", "1", "DE"), ("21", "2", "HO")])
    assert_rows(
        tables["quarantine"].select(relative_path, "line_no", "line"),
        [("q2/OUTC.txt", 3, "cut$short")],
    )
    assert_rows(
        tables["files"].select(relative_path, "status", "data_lines", "rows_written"),
        [
            ("q1/OUTC.txt", "routed", 1, 1),
            ("q2/OUTC.txt", "routed", 2, 1),
            ("q2/SIZE.txt", "unrouted", 0, 0),
        ],
    )
    assert (
        "1 malformed lines were quarantined, and 1 files have no table" in caplog.text
    )


def clean_outcome(record: Record) -> dict:
    return {
        **record,
        "outc_cod": upper(record["outc_code"]),
        "note": concat(record["caseid"], lit(",\n")),
    }


def test_import_fails_fast_without_report_directories(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError, match="no folder current or legacy"):
        files.import_files(
            spark, write_files(tmp_path, {"DEMO12Q1.TXT": "ISR"}), out_dir
        )


def test_aliases_are_suggested_only_for_fuzzy_matches(spark, odd_tables, data_with):
    spellings = [
        "Arvonia ",
        "Arvnia",
        "Arvnia",
        "Cote Bleue",
        "ARVONIA",
        "Elsewhere",
        "",
        None,
    ]
    reports = [{"reporter_country": spelling} for spelling in spellings]
    assert_rows(
        suggest_country_aliases(
            spark,
            data_with(demo_legacy=reports, country_code=odd_tables["country_code"]),
        ),
        [
            ("Arvonia ", 1, "Arvonia", "AV", 0),
            ("Arvnia", 2, "Arvonia", "AV", 1),
            ("Cote Bleue", 1, "Côte Bleue", "CB", 1),
        ],
    )
