"""Document scoring with a class-based n-gram model (Brown et al., 1992).

A token's probability is the transition probability of its class given the preceding classes, times its emission
probability within that class. Emissions use additive smoothing. Transitions use Witten-Bell interpolation with
lower-order models, down to the class priors. All out-of-vocabulary (OOV) words map to one extra word whose
probability is independent of the history, so the probabilities given any history sum to 1.

Scores are computed in an equivalent form: the token's smoothed unigram probability times the *lift* of its class,
which is the ratio of the class's probability given the history to its prior.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
)

from casemill.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    from_binary_array,
    slice_batches,
    offsets,
    concat_ranges,
    run_sums,
)
from casemill.llm.frames import select_id_and_text, stored
from casemill.llm.word_classes import (
    NUM_CLASSES,
    END_CLASS,
    NUM_FIXED_CLASSES,
    NUM_FREQUENT_WORDS,
    NO_CLASS,
    count_flat_indices,
    learn_vocabulary,
    tokenize,
)
from casemill.operators.joins import null_safe_join, join_one_to_one

NGRAM_ORDER = 3
SMOOTHING_PSEUDOCOUNT = 0.1
MAX_BROADCAST_WORDS = 1 << 18

_MAX_BROADCAST_WORD_BYTES = 64
_TOKENS_PER_SLICE = 1 << 20
_LOOKUP_RESULT_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, classes binary,"
    " missing array<struct<position: bigint, word: string>>"
)


def _get_frequent_words(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, including only whole frequency buckets."""
    short_words_df = vocabulary_df.filter(
        octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    frequency_bucket = floor(log2("count") * 4)
    histogram = sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    num_buckets = np.searchsorted(
        np.cumsum([num_words for _, num_words in histogram]), limit, side="right"
    )
    return short_words_df.filter(
        frequency_bucket.isin([bucket for bucket, _ in histogram[:num_buckets]])
    ).toArrow()


def _lookup_word_classes(
    docs_df: DataFrame, vocabulary_df: DataFrame, broadcast_words: int
) -> DataFrame:
    """Encode each text as ``classes`` (one byte per token), ``patches`` to those bytes, and per-document totals.

    ``log_counts`` sums the log10 ratio of each token's probability to the OOV probability. Frequent words use a
    broadcast lookup to avoid join skew. Other words are resolved by a join and returned as patches.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        _get_frequent_words(vocabulary_df, broadcast_words)
    )

    def lookup_frequent_words(batches: Batches) -> Batches:
        words = broadcast_vocab.value["word"].combine_chunks()
        word_classes = np.append(
            broadcast_vocab.value["word_class"].to_numpy(), NO_CLASS
        ).astype(np.uint8)
        log_counts = np.log10(
            np.append(broadcast_vocab.value["count"].to_numpy(), 0)
            / SMOOTHING_PSEUDOCOUNT
            + 1
        )
        for batch in slice_batches(batches):
            tokens, token_ids, lengths = tokenize(batch["text"])
            vocab_indices = (
                pc.index_in(tokens, words).fill_null(len(words)).to_numpy()[token_ids]
            )
            is_missing = vocab_indices == len(words)
            missing = {
                "position": concat_ranges(0, lengths)[is_missing],
                "word": tokens.take(token_ids[is_missing]),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": lengths,
                    "n_known": run_sums(~is_missing, lengths),
                    "log_counts": run_sums(log_counts[vocab_indices], lengths),
                    "classes": to_binary_array(word_classes[vocab_indices], lengths),
                    "missing": to_list_array(
                        pa.record_batch(missing).to_struct_array(),
                        run_sums(is_missing, lengths),
                    ),
                }
            )

    encoded_df = stored(
        docs_df.mapInArrow(lookup_frequent_words, _LOOKUP_RESULT_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_words_df = null_safe_join(
        encoded_df.select("row", inline("missing")), vocabulary_df, ["word"]
    )
    patches_df = rare_words_df.groupBy("row").agg(
        collect_list(col("position") * 256 + col("word_class")).alias("patches"),
        F.sum(log10(col("count") / SMOOTHING_PSEUDOCOUNT + 1)).alias("rare_log_counts"),
    )
    joined_df = join_one_to_one(encoded_df.drop("missing"), patches_df, ["row"], "left")
    return joined_df.withColumn("patches", coalesce("patches", array())).withColumns(
        {
            "n_known": col("n_known") + size("patches"),
            "log_counts": col("log_counts") + coalesce("rare_log_counts", lit(0.0)),
        }
    )


def _compute_class_ngrams(
    batch: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of the class n-gram ending at each token, and the token count per text.

    Each text is left-padded with ``END_CLASS``.
    """
    classes, lengths = from_binary_array(batch["classes"], np.uint8)
    classes, positions = classes.copy(), concat_ranges(0, lengths)
    patch_positions, patch_classes = np.divmod(
        batch["patches"].flatten().to_numpy(), 256
    )
    classes[
        np.repeat(offsets(lengths)[:-1], pc.list_value_length(batch["patches"]))
        + patch_positions
    ] = patch_classes
    history = [
        np.where(positions >= lag, np.roll(classes, lag), END_CLASS)
        for lag in reversed(range(len(shape)))
    ]
    return np.ravel_multi_index(history, shape), lengths


def _iter_ngram_indices(shape: tuple[int, ...], batches: Batches):
    return (
        _compute_class_ngrams(batch, shape)[0]
        for batch in slice_batches(batches, "classes", _TOKENS_PER_SLICE)
    )


def compute_log_lifts(
    ngram_counts: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Compute the log10 lift of each class n-gram from the n-gram counts and smoothed class counts."""
    priors = class_weights / (class_weights.sum() or 1)
    probabilities = priors
    for num_marginalized_axes in reversed(range(ngram_counts.ndim - 1)):
        counts = ngram_counts.sum(axis=tuple(range(num_marginalized_axes)))
        num_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
        probabilities = (counts + num_successors * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + num_successors
        )
    return np.log10(
        np.divide(
            probabilities, priors, out=np.ones(ngram_counts.shape), where=priors > 0
        )
    )


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    num_classes: int = NUM_CLASSES,
    order: int = NGRAM_ORDER,
    frequent_words: int = NUM_FREQUENT_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train a model on the rows where ``held_out`` is false, and use it to score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities of the
    text under the unigram model (``base_score``) and the class model (``score``), and the class model's ``perplexity``.

    Rows are not deduplicated. Rows with a null ``held_out`` are scored but excluded from training. A null or empty
    text has only the end token. With no training data, all tokens are OOV and all scores are 0. ``broadcast_words``
    limits how many words are looked up without a shuffle and does not affect the results.
    """
    shape = (NUM_FIXED_CLASSES + num_classes,) * order
    if order < 2 or np.prod(shape, dtype=float) > 1 << 24:
        raise ValueError(
            "the order must be 2 or more, and give at most 2^24 class n-grams"
        )
    docs_df = select_id_and_text(docs_df, held_out.alias("held_out"))
    vocabulary_df = learn_vocabulary(
        docs_df.filter("NOT held_out"), num_classes, frequent_words
    )
    encoded_df = stored(_lookup_word_classes(docs_df, vocabulary_df, broadcast_words))

    class_weights = np.zeros(shape[0])
    train_tokens = 0
    for word_class, num_tokens, num_words in (
        vocabulary_df.groupBy("word_class").agg(F.sum("count"), count("*")).collect()
    ):
        class_weights[word_class] = num_tokens + SMOOTHING_PSEUDOCOUNT * num_words
        train_tokens += num_tokens
    ngram_counts = count_flat_indices(
        encoded_df.filter("NOT held_out").select("classes", "patches"),
        partial(_iter_ngram_indices, shape),
        shape,
    )
    broadcast_lifts = docs_df.sparkSession.sparkContext.broadcast(
        compute_log_lifts(ngram_counts, class_weights).ravel()
    )

    def add_lift(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "classes", _TOKENS_PER_SLICE):
            ngram_indices, lengths = _compute_class_ngrams(batch, shape)
            lift = pa.array(run_sums(broadcast_lifts.value[ngram_indices], lengths))
            yield batch.drop_columns(["classes", "patches"]).append_column("lift", lift)

    oov_log_prob = float(
        np.log10(SMOOTHING_PSEUDOCOUNT / (class_weights.sum() + SMOOTHING_PSEUDOCOUNT))
    )
    base_score = col("log_counts") + col("n_tokens") * oov_log_prob
    score = base_score + col("lift")
    return encoded_df.mapInArrow(
        add_lift, encoded_df.drop("classes", "patches").schema.add("lift", "double")
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
