"""Test word clustering and the class-based language model against textbook formulas on full counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from casemill.llm import queries
from casemill.llm.class_model import score_documents
from casemill.llm.word_classes import (
    END_TOKEN,
    END_CLASS,
    NUM_FIXED_CLASSES,
    NO_CLASS,
    run_exchange_clustering,
    learn_vocabulary,
)
from casemill.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df


def tokenize(text: str | None) -> list[str]:
    return [*map(bytes.decode, (text or "").encode().lower().split()), END_TOKEN]


def make_sentences(seed: int) -> str:
    """Generate text that cycles through three word categories, identified by first letter. Most words are rare."""
    rng = random.Random(seed)
    return " ".join(
        f"{category}{int(rng.paretovariate(0.6))}"
        for _ in range(20)
        for category in "dnv"
    )


def brute_force(
    docs: list, train_docs: list, word_to_class: dict[str, int]
) -> list[tuple]:
    def to_classes(tokens: list[str]) -> list[int]:
        return [
            END_CLASS,
            END_CLASS,
            *(word_to_class.get(token, NO_CLASS) for token in tokens),
        ]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    class_weights = Counter()
    transition_counts = defaultdict(Counter)
    for word, count in counts.items():
        class_weights[word_to_class[word]] += count + 0.1
    for sequence in (to_classes(tokenize(text)) for _, text in train_docs):
        for prev2_class, prev_class, next_class in zip(
            sequence, sequence[1:], sequence[2:]
        ):
            transition_counts[prev2_class, prev_class][next_class] += 1
            transition_counts[prev_class,][next_class] += 1

    def transition_prob(history: tuple, next_class: int) -> float:
        if not history:
            return class_weights[next_class] / class_weights.total()
        next_counts = transition_counts[history]
        num_types = max(len(transition_counts[history]), 1)
        return (
            next_counts[next_class]
            + num_types * transition_prob(history[1:], next_class)
        ) / (next_counts.total() + num_types)

    def token_prob(token: str, *history: int) -> float:
        if token not in counts:
            return 0.1 / smoothed_total
        emission_prob = (counts[token] + 0.1) / class_weights[word_to_class[token]]
        return (
            (1 - 0.1 / smoothed_total)
            * transition_prob(history, word_to_class[token])
            * emission_prob
        )

    def build_expected_row(doc_id: int | None, tokens: list[str]) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        score = sum(
            map(
                math.log10,
                map(token_prob, tokens, to_classes(tokens), to_classes(tokens)[1:]),
            )
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
            score,
        )

    return [build_expected_row(doc_id, tokenize(text)) for doc_id, text in docs]


@pytest.mark.parametrize("seed", range(3))
def test_exchange_clustering_reaches_local_optimum(seed):
    sequence = np.random.default_rng(seed).zipf(1.3, 600) % 16
    bigrams = np.zeros((16, 16))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(assignment: np.ndarray) -> float:
        classes = assignment[sequence].tolist()
        class_bigrams = Counter(zip(classes, classes[1:] + classes[:1]))
        class_counts = Counter(classes)
        return sum(
            count * math.log(count / class_counts[a] / class_counts[b])
            for (a, b), count in class_bigrams.items()
        )

    clustering = run_exchange_clustering(bigrams, 3)
    words = np.arange(16)
    neighbors = [
        np.where(words == word, NUM_FIXED_CLASSES + target, clustering)
        for word in words[NUM_FIXED_CLASSES:]
        for target in range(3)
    ]
    assert max(map(log_likelihood, neighbors)) == pytest.approx(
        log_likelihood(clustering)
    )


def test_clusters_frequent_and_rare_words_by_category(spark):
    docs = [(doc_id, make_sentences(doc_id)) for doc_id in range(200)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        vocabulary = learn_vocabulary(
            make_docs_df(spark, docs), classes=3, frequent_words=150
        ).collect()
    assert_rows(
        [row[:2] for row in vocabulary],
        Counter(t for _, text in docs for t in tokenize(text)).items(),
    )
    category_class_counts = Counter(
        (row.word[0], row.word_class) for row in vocabulary if row.word != END_TOKEN
    )
    top_pairs = dict(category_class_counts.most_common(3))
    assert len(vocabulary) > 500 and all(
        len(set(labels)) == 3 for labels in zip(*top_pairs)
    )
    assert sum(top_pairs.values()) > 0.97 * category_class_counts.total()


@pytest.mark.parametrize("broadcast_words", [0, 40, 10**6])
def test_scores_are_transition_times_emission(spark, broadcast_words):
    docs = [*EDGE_CASE_DOCS, *((100 + i, make_sentences(i)) for i in range(60))]
    is_held_out = col("doc_id") % 4 == 0
    train_docs = [doc for doc in docs if doc[0] is not None and doc[0] % 4]
    word_to_class = dict(
        learn_vocabulary(make_docs_df(spark, train_docs), 5, 50)
        .select("word", "word_class")
        .collect()
    )
    scored = score_documents(
        make_docs_df(spark, docs),
        is_held_out,
        5,
        frequent_words=50,
        broadcast_words=broadcast_words,
    )
    assert_rows(
        scored.drop("held_out", "perplexity"),
        brute_force(docs, train_docs, word_to_class),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    assert_rows(
        score_documents(make_docs_df(spark, [(1, "a b")]), lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(make_docs_df(spark, []), lit(False)).collect() == []


def test_class_model_outperforms_unigrams_on_held_out_documents(spark, sample_dir):
    rows = queries.class_model_scores(spark, sample_dir).filter("held_out").collect()
    assert 70 < len(rows) < 130 and all(row.score < 0 for row in rows)
    assert sum(row.score - row.base_score for row in rows) > 0.1 * sum(
        row.n_tokens for row in rows
    )
