"""Tests for language identification, including accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from casemill.llm import language_id, queries
from casemill.llm.language_id import drop_rejected, fit_centroids, predict_language
from casemill.sources.tables import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, prose

# The label "two" covers two scripts.
LABELS = {"aa": "one", "bb": "two", "cc": "two"}
LABELLED_DOCS = [
    (label, prose((style, n), 20 + n, style))
    for style, label in LABELS.items()
    for n in range(120)
]
LABELLED_DOCS += [
    (None, prose(1, 50, "unseen")),
    ("one", None),
    ("digits", "12 34"),
    ("one", prose(2, 50, "cc")),
]


def fit_model(spark, rows: list, partitions: int = 3):
    return fit_centroids(
        create_small_df(spark, rows, "lang string, text string").repartition(
            partitions
        ),
        100,
    )


def collect_predictions(spark, model, texts: list) -> list:
    predictions_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", predict_language(spark, col("text"), model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, LABELLED_DOCS)


def test_predicts_language_for_each_script(spark, model):
    cases = [(style, n_words) for style in LABELS for n_words in (3, 10, 100, 20_000)]
    predictions = collect_predictions(
        spark,
        model,
        [prose(("new", n_words), n_words, style).upper() for style, n_words in cases],
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (LABELS[style], False) for style, _ in cases
    ]
    assert all(
        0.85 < row.score <= 1
        for row, (_, n_words) in zip(predictions, cases)
        if n_words >= 100
    )
    assert set(model.languages) == {"one", "two"}


def test_rejects_outliers_and_texts_without_letters(spark, model):
    outlier, *non_alphabetic = collect_predictions(
        spark, model, [prose(5, 80, "unseen"), None, "", " 12 😀 \u0301 ²Ⅳ"]
    )
    assert outlier.rejected and outlier.lang_pred in model.languages
    assert set(non_alphabetic) == {("und", 0.0, True)}
    accepted_docs = [doc for doc in EDGE_CASE_DOCS if doc[0] in (7, -3)]
    assert_rows(
        drop_rejected(
            make_docs_df(
                spark, [*accepted_docs, *EDGE_CASE_DOCS[:3], EDGE_CASE_DOCS[-1]]
            ),
            model,
        ),
        make_docs_df(spark, accepted_docs),
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert np.array_equal(
        fit_model(spark, LABELLED_DOCS[::-1], partitions=1).vectors, model.vectors
    )


def test_learns_language_with_mostly_duplicate_documents(spark):
    duplicates = [("copied", prose(i, 30, "unseen")) for i in range(3)] * 20_000
    assert set(fit_model(spark, [*LABELLED_DOCS, *duplicates]).languages) == {
        "one",
        "two",
        "copied",
    }


def test_chunked_ngram_counts_match_single_pass(monkeypatch):
    count_ngrams = language_id._NgramCounter()
    text = f"  {prose(1, 60)} ... 12 {prose(2, 60, 'cc')}"
    single_pass_counts = count_ngrams(text)
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", 3)
    assert np.array_equal(count_ngrams(text), single_pass_counts)


def test_single_document_and_empty_training_sets(spark):
    (prediction,) = collect_predictions(
        spark, fit_model(spark, [("one", prose(1, 30))]), [prose(2, 30)]
    )
    assert (prediction.lang_pred, prediction.rejected) == ("one", False)
    empty_model = fit_model(spark, [])
    assert collect_predictions(spark, empty_model, ["a text", None]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert collect_predictions(spark, empty_model, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_docs):
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert 280 < len(rows) < 390
    assert (
        np.mean([row.lang_pred == sample_docs[row.doc_id]["lang"] for row in rows])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.05
