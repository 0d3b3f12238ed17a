"""Assign every word in a corpus to a class using exchange clustering.

The exchange algorithm (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998) moves one word at a time to the class
that maximizes the corpus likelihood under a class bigram model. Frequent words define the classes and are reassigned
until convergence, while all rare words share a placeholder class. Each rare word is then assigned to its best class
in a distributed pass. All counts cover the whole corpus, and the full vocabulary is never collected to the driver.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from casemill.llm.arrays import (
    Batches,
    to_binary_array,
    from_binary_array,
    slice_batches,
    offsets,
    run_lengths,
    split_words,
)
from casemill.llm.frames import stored
from casemill.sources.tables import create_small_df

NUM_CLASSES = 64
NUM_FREQUENT_WORDS = 1024

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# The first two class ids are reserved for the end token and for unassigned words.
END_CLASS, NO_CLASS = 0, 1
NUM_FIXED_CLASSES = 2

# A word's neighbour count for one class. Right-neighbour classes are indexed after left-neighbour classes.
_NEIGHBOUR_COUNT_DTYPE = np.dtype([("neighbour", "<u2"), ("count", "<u4")])
_ROWS_PER_SLICE = 8192


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the token id sequence and each text's length, ending each with ``END_TOKEN``."""
    words, token_ids, lengths = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return tokens, np.insert(token_ids, offsets(lengths)[1:], len(words)), lengths + 1


def count_flat_indices(
    df: DataFrame, index_fn: Callable[[Batches], Iterable[np.ndarray]], shape: tuple
) -> np.ndarray:
    """Count the flat indices that ``index_fn`` yields over ``df`` and return the counts as an array of ``shape``."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(np.prod(shape), np.int64)
        for flat_indices in index_fn(batches):
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    index_counts = (
        df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[index_counts[0].to_numpy()] = index_counts[1].to_numpy()
    return totals


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _class_bigram_counts(
    bigrams: np.ndarray, assignment: np.ndarray, width: int
) -> np.ndarray:
    one_hot = np.eye(width)[assignment]
    return one_hot.T @ bigrams @ one_hot


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    totals: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class, given its neighbour and self-bigram counts."""
    base = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    gains = (_x_log_x(class_bigrams + right) - base).sum(axis=1) + (
        _x_log_x(class_bigrams + left[:, None]) - base
    ).sum(axis=0)
    gains += (
        _x_log_x(diagonal + left + right + self_count)
        - _x_log_x(diagonal + left)
        - _x_log_x(diagonal + right)
    )
    return (
        gains
        + _x_log_x(diagonal)
        - 2 * (_x_log_x(totals + right.sum() + self_count) - _x_log_x(totals))
    )


def run_exchange_clustering(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix so that no single move improves the likelihood.

    The first ``NUM_FIXED_CLASSES`` rows stay in their reserved classes.
    """
    width = NUM_FIXED_CLASSES + classes
    word_ids = np.arange(NUM_FIXED_CLASSES, len(bigrams))
    assignment = np.concatenate(
        (np.arange(NUM_FIXED_CLASSES), NUM_FIXED_CLASSES + word_ids % classes)
    )
    class_bigrams = _class_bigram_counts(bigrams, assignment, width)
    totals = class_bigrams.sum(axis=1)
    min_gain = 1e-9 * class_bigrams.sum()
    moved = True

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * right
        class_bigrams[:, class_id] += sign * left
        class_bigrams[class_id, class_id] += sign * self_count
        totals[class_id] += sign * (right.sum() + self_count)

    while moved:
        moved = False
        for word_id in word_ids:
            current_class, self_count = assignment[word_id], bigrams[word_id, word_id]
            left, right = (
                np.bincount(assignment, counts, width)
                for counts in (bigrams[:, word_id], bigrams[word_id])
            )
            left[current_class] -= self_count
            right[current_class] -= self_count
            update_counts(current_class, -1)
            gains = _log_likelihood_gains(
                class_bigrams, totals, left, right, self_count
            )
            best_class = NUM_FIXED_CLASSES + gains[NUM_FIXED_CLASSES:].argmax()
            if gains[best_class] > gains[current_class] + min_gain:
                assignment[word_id], moved = best_class, True
            update_counts(assignment[word_id], 1)
    return assignment


def _marginal_gains(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the gain per neighbour (rows) and word class (columns) for a word too rare to affect the class counts."""
    totals = class_bigrams.sum(axis=1)
    smoothing = len(class_bigrams) * (totals + 1) / (totals + 1).sum()
    neighbour_probs = [
        (counts + smoothing[:, None]) / (totals + len(class_bigrams))
        for counts in (class_bigrams, class_bigrams.T)
    ]
    return np.log(np.concatenate(neighbour_probs))[:, NUM_FIXED_CLASSES:]


def _count_tokens(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        tokens, token_ids, _ = tokenize(batch["text"])
        yield pa.record_batch({"word": tokens, "count": np.bincount(token_ids)})


def _token_row_indices(tokens: pa.Array, frequent: pa.Array) -> np.ndarray:
    """Return each token's row index in the bigram matrix. ``frequent`` is null at the row shared by rare words."""
    return pc.index_in(tokens, frequent).fill_null(NO_CLASS).to_numpy().astype(np.int64)


def _iter_bigram_indices(frequent: pa.Array, batches: Batches) -> Iterable[np.ndarray]:
    for batch in slice_batches(batches):
        tokens, token_ids, _ = tokenize(batch["text"])
        sequence = _token_row_indices(tokens, frequent)[token_ids]
        yield np.roll(sequence, 1) * len(frequent) + sequence


def _count_rare_word_neighbours(
    frequent: pa.Array, assignment: np.ndarray, width: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        tokens, token_ids, _ = tokenize(batch["text"])
        classes = assignment[_token_row_indices(tokens, frequent)][token_ids]
        rare_positions = np.flatnonzero(classes == NO_CLASS)
        row_offsets = token_ids[rare_positions].astype(np.int64) * 2 * width
        flat_indices = np.concatenate(
            (
                row_offsets + classes[rare_positions - 1],
                row_offsets + width + classes[rare_positions + 1],
            )
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        word_ids, neighbours = np.divmod(flat_indices, 2 * width)
        lengths = run_lengths(word_ids)
        packed = to_binary_array(
            np.rec.fromarrays((neighbours, counts), _NEIGHBOUR_COUNT_DTYPE), lengths
        )
        yield pa.record_batch(
            {"word": tokens.take(word_ids[offsets(lengths)[:-1]]), "neighbours": packed}
        )


def _assign_rare_word_classes(gains: np.ndarray, batches: Batches) -> Batches:
    """Sum each word's neighbour counts across its rows and pick its best class. Input must be sorted by word."""

    def classify_words(words: pa.Array, neighbour_counts: np.ndarray) -> pa.RecordBatch:
        count = neighbour_counts.sum(axis=1).astype(np.int64) // 2
        best_class = (neighbour_counts @ gains).argmax(axis=1)
        return pa.record_batch(
            {
                "word": words,
                "count": count,
                "word_class": NUM_FIXED_CLASSES + best_class,
            }
        )

    pending_word = pa.array([], pa.string())
    pending_sums = np.zeros((0, len(gains)))
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            chunk = batch.slice(start, _ROWS_PER_SLICE)
            words = pa.concat_arrays([pending_word, chunk["word"]]).dictionary_encode()
            entries, lengths = from_binary_array(
                chunk["neighbours"], _NEIGHBOUR_COUNT_DTYPE
            )
            flat_indices = (
                np.repeat(words.indices.to_numpy()[len(pending_word) :], lengths)
                * len(gains)
                + entries["neighbour"]
            )
            sums = np.bincount(
                flat_indices, entries["count"], len(words.dictionary) * len(gains)
            ).reshape(-1, len(gains))
            sums[: len(pending_sums)] += pending_sums
            yield classify_words(words.dictionary[:-1], sums[:-1])
            pending_word = words.dictionary[-1:]
            pending_sums = sums[-1:]
    yield classify_words(pending_word, pending_sums)


def learn_vocabulary(
    texts: DataFrame,
    classes: int = NUM_CLASSES,
    frequent_words: int = NUM_FREQUENT_WORDS,
) -> DataFrame:
    """Return each distinct token in the ``text`` column as ``word``, with its ``count`` and ``word_class``.

    Text is split on ASCII whitespace and A-Z are lowercased. Only the top ``frequent_words`` words and their bigram
    counts are collected to the driver. Frequency ties are broken lexicographically.
    """
    if not 1 <= classes <= 256 - NUM_FIXED_CLASSES:
        raise ValueError(f"there can be from 1 to {256 - NUM_FIXED_CLASSES} classes")
    texts = texts.select("text")
    width = NUM_FIXED_CLASSES + classes
    counts = texts.mapInArrow(_count_tokens, "word string, count bigint").filter(
        col("word") != END_TOKEN
    )
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("sum"))
        .orderBy(desc("sum"), "word")
        .take(frequent_words)
    )
    frequent = pa.array(
        [END_TOKEN, None, *(word for word, _ in top_words)], pa.string()
    )

    bigrams = count_flat_indices(
        texts, partial(_iter_bigram_indices, frequent), (len(frequent), len(frequent))
    )
    assignment = run_exchange_clustering(bigrams, classes)
    gains = _marginal_gains(_class_bigram_counts(bigrams, assignment, width))

    schema = "word string, count bigint, word_class bigint"
    frequent_rows = zip(
        frequent.to_pylist(),
        bigrams.sum(axis=1).astype(np.int64).tolist(),
        assignment.tolist(),
    )
    rare_vocab = (
        texts.mapInArrow(
            partial(_count_rare_word_neighbours, frequent, assignment, width),
            "word string, neighbours binary",
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(partial(_assign_rare_word_classes, gains), schema)
    )
    frequent_vocab = create_small_df(texts.sparkSession, frequent_rows, schema).filter(
        "word IS NOT NULL AND count > 0"
    )
    return stored(rare_vocab.union(frequent_vocab))
