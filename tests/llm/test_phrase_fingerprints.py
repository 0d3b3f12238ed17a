"""Tests for phrase fingerprints, using the exact Jaccard similarity of phrase dictionaries as the reference."""

from itertools import combinations_with_replacement

import pytest

from casemill.llm.phrase_fingerprints import (
    fingerprint_documents,
    compute_fingerprints,
    fingerprint_similarity,
    extract_phrases,
)
from casemill.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_DOCS, mutate_text, make_docs_df, prose


def test_phrases_are_shortest_unseen_substrings():
    assert extract_phrases("aababcab😀ab") == {"a", "ab", "abc", "ab😀"}
    assert extract_phrases("") == set()


@pytest.mark.parametrize(("size", "tolerance"), [(10_000, 1e-9), (128, 0.13)])
def test_fingerprint_similarity_approximates_exact_jaccard(spark, size, tolerance):
    base = prose(1, 600)
    texts = [
        base,
        mutate_text(base, 1, 3),
        base[:2000] + prose(2, 300),
        prose(3, 600),
        prose(4, 600, "cc"),
        "ab",
        "",
        None,
    ]
    pairs_df = create_small_df(
        spark, combinations_with_replacement(texts, 2), "a string, b string"
    )
    fingerprints = compute_fingerprints("a", "b", size=size)
    for a, b, estimate in pairs_df.select(
        "a", "b", fingerprint_similarity(fingerprints[0], fingerprints[1], size)
    ).collect():
        left = extract_phrases(a or "")
        right = extract_phrases(b or "")
        assert estimate == (
            1
            if left == right
            else pytest.approx(len(left & right) / len(left | right), abs=tolerance)
        )


def test_fingerprints_full_text_of_every_row(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (8, prose("repeated", 40)),
        (9, f"{prose('long', 30_000)} {prose(1, 5000, 'cc')}"),
    ]
    rows = fingerprint_documents(make_docs_df(spark, docs)).collect()
    fingerprints_by_id = dict(rows)
    assert (
        len(rows) == len(docs) and fingerprints_by_id[1] == fingerprints_by_id[2] == ""
    )
    assert rows.count((7, fingerprints_by_id[8])) == 2
    assert (
        fingerprints_by_id[9] != fingerprints_by_id[2**62 + 1]
        and len(fingerprints_by_id[9]) == 684
    )
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []
