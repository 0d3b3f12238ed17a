"""Test winnowing-based decontamination against a brute-force lookup at every position of every document."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext

import pytest

from casemill.llm import decontamination
from casemill.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    find_window_occurrences,
)
from casemill.sources.tables import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, prose, without_broadcasts


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs: list, items: list) -> list[tuple]:
    item_ids_by_window = defaultdict(set)
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            item_ids_by_window[words[start : start + 10]].add(item_id)

    def build_expected_row(doc_id: int | None, words: tuple) -> tuple:
        hit_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        spans = zip(
            sorted(n for n in hit_positions if n - 1 not in hit_positions),
            sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions),
        )
        return (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(map(str, matched_item_ids - {None})),
            list(spans),
        )

    return [build_expected_row(doc_id, split_words(text)) for doc_id, text in docs]


def benchmark(spark, items: list):
    return create_small_df(spark, items, "item_id bigint, text string")


def assert_equals_brute_force(spark, docs: list, items: list) -> None:
    rows = compute_contamination(
        make_docs_df(spark, docs), benchmark(spark, items)
    ).collect()
    assert_rows(
        [(*row[:-1], list(map(tuple, row.spans))) for row in rows],
        brute_force(docs, items),
    )


@pytest.mark.parametrize("settings", [nullcontext, without_broadcasts])
def test_matches_items_of_varying_length_in_repetitive_text(spark, settings):
    rng = random.Random(2)

    def make_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é", "a"], k=num_words))

    items = [
        *((n, make_repetitive_text(n % 12 + 4)) for n in range(40)),
        (50, "one"),
        (51, "Two, three!"),
        (52, "a " * 12),
    ]
    items += [
        (None, "é é é é"),
        (3, "b b b b b b"),
        (60, None),
        (61, " - "),
        (62, make_repetitive_text(530)),
    ]
    with settings(spark):
        assert_equals_brute_force(
            spark,
            [
                *EDGE_CASE_DOCS,
                *((100 + n, make_repetitive_text(n * 23)) for n in range(50)),
            ],
            items,
        )


def test_matches_ten_word_windows_at_any_offset_but_not_nine_words(spark):
    item = prose("item", 540).split()
    docs = [
        (n, f"{prose(n, n, 'bb')} {', '.join(item[n : n + 10]).upper()}")
        for n in (*range(12), *range(498, 520))
    ]
    docs += [
        (
            1000 + n,
            f"{prose(n, 30, 'bb')} {' '.join(item[n : n + 9])} {prose(n, 5, 'bb')}",
        )
        for n in range(20)
    ]
    items = [(9, " ".join(item)), (10, " ".join(item[:15]))]
    assert_equals_brute_force(spark, docs, items)

    docs_df = make_docs_df(spark, [*docs, *EDGE_CASE_DOCS])
    clean_docs = [doc for doc in docs if doc[0] >= 1000]
    assert_rows(
        drop_contaminated(docs_df, benchmark(spark, items)),
        make_docs_df(spark, [*clean_docs, *EDGE_CASE_DOCS]),
    )
    plan = (
        find_window_occurrences(docs_df, benchmark(spark, items))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_matching_is_case_insensitive_for_ascii_only(spark):
    items = [(1, "Straße ΟΔΟΣ.ένα"), (2, "école")]
    texts = [
        "STRAßE ΟΔΟΣ ένα",
        "STRASSE ΟΔΟΣ ένα",
        "straße οδος ένα",
        "éCOLE",
        "École",
        " " * 100_000,
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), items)


def test_saturated_prefilter_and_chunk_boundaries_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SIEVE_ROWS", 1)
    monkeypatch.setattr(decontamination, "_STRETCH_WORDS", 16)
    docs = [(num_words, prose(num_words % 2, num_words)) for num_words in range(60)]
    assert_equals_brute_force(spark, docs, [(1, prose(1, 900))])


def test_empty_tables(spark):
    assert_equals_brute_force(spark, EDGE_CASE_DOCS, [])
    assert_equals_brute_force(spark, [], [(1, "one")])
