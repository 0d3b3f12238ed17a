"""Tests for line chunk extraction and deduplication."""

import random
from collections import defaultdict
from contextlib import nullcontext
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from casemill.llm import line_chunks as module
from casemill.llm import queries
from casemill.llm.frames import to_keyed_documents
from casemill.llm.line_chunks import extract_line_chunks, remove_repeated_chunks
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, prose, without_broadcasts


def lines(seed: object, count: int) -> list[str]:
    return [prose((seed, i), 6) for i in range(count)]


def cleaned_texts(docs_df, **options) -> dict[int, str]:
    return dict(
        remove_repeated_chunks(docs_df, **options)
        .select("row.doc_id", "row.text")
        .collect()
    )


def test_chunks_cover_text_and_are_shift_invariant(spark):
    passage = lines("passage", 300)
    docs = [(shift, "\n".join(lines(shift, shift) + passage)) for shift in range(6)]
    chunks_by_doc = defaultdict(list)
    for row in (
        extract_line_chunks(make_docs_df(spark, docs)).sort("first_line").collect()
    ):
        assert row.n_lines == row.chunk.count("\n") + 1 >= 2
        chunks_by_doc[row.doc_id].append(row.chunk)
    assert chunks_by_doc == {
        doc_id: list(map("\n".join, pairwise(text.split("\n"))))
        for doc_id, text in docs
    }
    assert len(chunks_by_doc[0]) == 299
    assert all(
        set(chunks_by_doc[0]) <= set(chunks) for chunks in chunks_by_doc.values()
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_entire_duplicate_passages_across_documents(spark, min_lines):
    docs, expected = [], []
    for i, (length, n_before, n_after) in enumerate(
        product(range(1, 9), range(4), range(4))
    ):
        passage = lines((i, "passage"), length)
        original_text = "\n".join(lines((i, "a"), 4) + passage + lines((i, "b"), 4))
        head = lines((i, "head"), n_before)
        tail = lines((i, "tail"), n_after)
        later_text = "\n".join(head + passage + tail)
        docs += [(2 * i, original_text), (2 * i + 1, later_text)]
        expected_later = (
            ("\n".join(head + tail), length - min_lines + 1, length)
            if length >= min_lines
            else (later_text, 0, 0)
        )
        expected += [(2 * i, original_text, 0, 0), (2 * i + 1, *expected_later)]
    cleaned_df = remove_repeated_chunks(make_docs_df(spark, docs), min_lines=min_lines)
    assert_rows(
        cleaned_df.select(
            "row.doc_id", "row.text", "n_chunks_removed", "n_lines_removed"
        ).collect(),
        expected,
    )


def test_removes_entire_duplicate_passages_within_document(spark):
    docs_df = make_docs_df(
        spark,
        [
            (1, "a\nb\nc\nd\nb\nc\ne\nb"),
            (2, "f\ng\nf\ng\nf\ng\nh"),
            (3, "i\ni\ni\ni"),
            (4, "j\nj"),
        ],
    )
    assert cleaned_texts(docs_df) == {
        1: "a\nb\nc\nd\ne\nb",
        2: "f\ng\nh",
        3: "i",
        4: "j\nj",
    }


@pytest.mark.parametrize("settings", [nullcontext, without_broadcasts])
def test_deduplication_matches_sequential_reference(spark, settings):
    rng = random.Random(1)
    blocks = [lines(i, rng.randint(1, 12)) for i in range(25)]
    blocks += [["", " ", ""], ["again"] * 9, ["a\r", "b\r"]]
    docs = [
        (100 + i, "\n".join(sum(rng.choices(blocks, k=rng.randint(1, 5)), [])))
        for i in range(120)
    ]
    docs_df = make_docs_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            *docs,
            docs[0],
            docs[50],
            (None, docs[3][1]),
            (9, "\n".join(blocks[0] * 3000)),
        ],
    )

    seen, removed_by_doc = set(), defaultdict(set)
    for row in (
        extract_line_chunks(docs_df)
        .distinct()
        .sort(asc_nulls_last("doc_id"), "text_hash", "first_line")
        .collect()
    ):
        assert sum(bool(line.strip()) for line in row.chunk.split("\n")) >= 2
        if row.chunk in seen:
            removed_by_doc[row.doc_id, row.text_hash].update(
                range(row.first_line, row.first_line + row.n_lines)
            )
        seen.add(row.chunk)

    def build_expected_row(row) -> tuple:
        removed_lines = removed_by_doc[row.doc_id, row.text_hash]
        text = row.text and "\n".join(
            line
            for i, line in enumerate(row.text.split("\n"))
            if i not in removed_lines
        )
        return row.doc_id, text, *row.row[2:], len(removed_lines)

    with settings(spark):
        cleaned_rows = (
            remove_repeated_chunks(docs_df).select("row.*", "n_lines_removed").collect()
        )
    assert len(removed_by_doc) > 50
    assert_rows(
        cleaned_rows, map(build_expected_row, to_keyed_documents(docs_df).collect())
    )


def test_empties_duplicate_documents_unless_single_line(spark):
    text = "\n".join(lines("copied", 11))
    docs_df = make_docs_df(
        spark,
        [(1, text), (2, text), (3, "one line"), (4, "one line"), (5, ""), (6, None)],
    )
    unchanged = {1: text, 3: "one line", 4: "one line", 5: "", 6: None}
    assert cleaned_texts(docs_df) == {**unchanged, 2: ""}
    assert cleaned_texts(docs_df, drop_emptied=True) == unchanged


def test_empties_duplicates_with_blank_lines_between_paragraphs(spark):
    layouts = product(
        (2, 3, 20), ("\n\n", "\n\n\n", "\n \t\n", "\r\n\r\n"), ("", "\n \n")
    )
    originals = {
        n: padding + separator.join(lines(n, count)) + padding
        for n, (count, separator, padding) in enumerate(layouts)
    }
    duplicates = {100 + doc_id: text for doc_id, text in originals.items()}
    docs_df = make_docs_df(spark, [*originals.items(), *duplicates.items()])
    assert cleaned_texts(docs_df) == originals | dict.fromkeys(duplicates, "")
    assert cleaned_texts(docs_df, drop_emptied=True) == originals


def test_duplicate_detection_ignores_blank_lines(spark):
    unchanged = {
        1: "a\n\nb\n\nc\n\nd",
        2: "\nb\n\n",
        3: "\nb\n\n",
        4: "\n \n\n",
        5: "\n \n\n",
        6: "e\n\nb\n\nf",
    }
    docs_df = make_docs_df(
        spark,
        [
            *unchanged.items(),
            (7, "g\n\nb\n\nc\n\nh"),
            (8, "i\nb\nc\nj"),
            (9, "\nb\n \n\nc\n\nk"),
        ],
    )
    assert cleaned_texts(docs_df, drop_emptied=True) == {
        **unchanged,
        7: "g\n\nh",
        8: "i\nj",
        9: "k",
    }


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(module.F, "xxhash64", lambda column: lit(0).cast("bigint"))
    docs = [(i, "\n".join(lines(i, 9))) for i in range(5)]
    assert {
        row.chunk_hash
        for row in extract_line_chunks(make_docs_df(spark, docs)).collect()
    } == {0}
    assert cleaned_texts(make_docs_df(spark, docs)) == dict(docs)


def test_empty_input(spark):
    assert cleaned_texts(make_docs_df(spark, [])) == {}


def test_preserves_every_distinct_line_in_sample_corpus(spark, sample_dir, sample_docs):
    rows = queries.texts_without_repeated_chunks(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_docs)
    assert 30 < sum(row.n_chunks_removed > 0 for row in rows) < 300
    assert all(
        (row.text == sample_docs[row.doc_id]["text"]) == (row.n_lines_removed == 0)
        for row in rows
    )
    remaining_lines = {line for row in rows for line in row.text.split("\n")}
    assert all(
        line in remaining_lines
        for row in sample_docs.values()
        for line in row["text"].split("\n")
    )
