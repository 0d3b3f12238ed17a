"""Compare column functions with Python's standard library and published examples."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemill.functions import paths
from casemill.functions.delimited import to_csv_record, clean_line, split_fields
from casemill.functions.text import descending_sort_key, row_digest
from casemill.sources.tables import create_small_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
edge_case_text = st.text(alphabet='ab$",\r\\ é😀', max_size=6)
records = st.lists(
    st.lists(edge_case_text, min_size=2, max_size=5), min_size=40, max_size=80
)

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
URL_RESOLUTION_CASES = """
g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g
?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g?y#s http://a/b/c/g?y#s
;x http://a/b/c/;x | . http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/ | ../ http://a/b/ | ../g http://a/b/g
../.. http://a/ | ../../g http://a/g | ../../../g http://a/g | /./g http://a/g | /../g http://a/g
g. http://a/b/c/g. | .g http://a/b/c/.g | g.. http://a/b/c/g.. | ..g http://a/b/c/..g | ./../g http://a/b/g
./g/. http://a/b/c/g/ | g/./h http://a/b/c/g/h | g/../h http://a/b/c/h | g;x=1/../y http://a/b/c/y
g?y/../x http://a/b/c/g?y/../x | g#s/../x http://a/b/c/g#s/../x | http:g http:g
"""


def evaluate(spark, schema: str, rows, column) -> list:
    return [
        row[0] for row in create_small_df(spark, rows, schema).select(column).collect()
    ]


def to_csv_line(values: list[str], delimiter: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


@few_examples
@given(records)
def test_split_fields_parses_standard_csv_quoting(spark, rows):
    lines = [(to_csv_line(values, "$"),) for values in rows]
    assert evaluate(spark, "line string", lines, split_fields("line", "$")) == rows


@few_examples
@given(records)
def test_to_csv_record_matches_csv_writer(spark, rows):
    lines = evaluate(
        spark, "v array<string>", [(values,) for values in rows], to_csv_record("v")
    )
    assert lines == [to_csv_line(values, ",") for values in rows]


def test_split_fields_preserves_stray_quotes_and_handles_long_fields(spark):
    long_field = 'x"$' * 50_000
    expected = {
        '1$5" x$z"': ["1", '5" x', 'z"'],
        '6$""$': ["6", "", ""],
        '"a" b$"c': ['"a" b', '"c'],
        to_csv_line([long_field, "z"], "$"): [long_field, "z"],
    }
    lines = [(line,) for line in expected]
    assert evaluate(spark, "line string", lines, split_fields("line", "$")) == list(
        expected.values()
    )


def test_clean_line_strips_only_one_trailing_cr_and_first_line_bom(spark):
    lines = [
        (1, "\N{BOM}a\r"),
        (2, "\N{BOM}a"),
        (2, "a\r\r"),
        (2, "\r"),
        (1, "\N{BOM}"),
    ]
    assert evaluate(spark, "line_no int, line string", lines, clean_line()) == [
        "a",
        "\N{BOM}a",
        "a\r",
        "",
        "",
    ]


def test_resolve_url_follows_rfc_3986(spark):
    examples = [
        example.split()
        for line in URL_RESOLUTION_CASES.strip().splitlines()
        for example in line.split("|")
    ]
    cases = [("http://a/b/c/d;p?q", href, url) for href, url in examples] + [
        ("http://a/b/c/d;p?q", "", "http://a/b/c/d;p?q"),
        ("http://a", "g", "http://a/g"),
        ("https://a/b//c?x/y#f", "g//h?", "https://a/b//g//h?"),
    ]
    resolved = evaluate(
        spark, "base string, href string", cases, paths.resolve_url("base", "href")
    )
    assert resolved == [url for *_, url in cases]


def test_extracts_file_name_base_name_and_release(spark):
    def apply(function, *names: str) -> list[str]:
        return evaluate(
            spark, "name string", [(name,) for name in names], function("name")
        )

    assert apply(
        paths.url_file_name, "http://a/b/U%201.zip?x=a/b#c/d", "http://a.zip"
    ) == ["U%201.zip", ""]
    assert apply(paths.base_name, "demo.v2.txt", "demo", ".txt") == [
        "DEMO.V2",
        "DEMO",
        "",
    ]
    assert apply(paths.release_of, "demo14q3_00.txt", "DRUG12Q1.TXT", "demo.txt") == [
        "2014Q3",
        "2012Q1",
        "unknown",
    ]


@few_examples
@given(st.lists(edge_case_text, min_size=30, unique=True))
def test_descending_sort_key_reverses_code_point_order(spark, texts):
    sorted_df = create_small_df(
        spark, [(text,) for text in texts], "text string"
    ).orderBy(descending_sort_key("text"))
    assert [row.text for row in sorted_df.collect()] == sorted(texts, reverse=True)


def test_row_digest_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "-"),
        ("1:a", None),
        (None, None),
        ("", ""),
    ]
    assert len(
        set(evaluate(spark, "a string, b string", rows, F.hex(row_digest("a", "b"))))
    ) == len(rows)
