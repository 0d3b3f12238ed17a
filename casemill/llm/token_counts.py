"""Exact corpus token statistics, computed from a histogram of encoded document lengths."""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from casemill.llm.arrays import Batches
from casemill.llm.frames import select_id_and_text, with_running_totals, stored
from casemill.llm.tokens import Encoder

_LENGTHS_PER_BLOCK = 256


def compute_length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct encoded ``length``, with the suffix sums needed to evaluate any context limit.

    - ``n_docs``, ``n_tokens``: document and token counts for exactly this length.
    - ``docs_at_least``, ``tokens_at_least``: the same counts for this length or longer.
    - ``truncated_tokens``: tokens remaining if every document is truncated to this length. Lowering the limit by
      ``d``, down to the next shorter length, reduces this by ``d * docs_at_least``.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``total_docs``, ``total_tokens``: corpus-wide totals.

    Duplicate rows are counted. A null or empty text has length 1 (the end token). Empty input returns no rows.
    Only per-length counts are shuffled, and a corpus of ``n`` tokens has at most ``sqrt(2 n)`` distinct lengths.
    """

    def count_tokens(batches: Batches) -> Batches:
        for _, _, doc_lengths in encoder.encode(batches):
            yield pa.record_batch({"length": doc_lengths})

    length = col("length")
    lengths_df = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_tokens, "length bigint")
    )
    counts = stored(
        lengths_df.groupBy(length).agg(
            count("*").alias("n_docs"), F.sum(length).alias("n_tokens")
        )
    )
    totals = counts.agg(F.sum("n_docs"), F.sum("n_tokens")).first()
    total_docs, total_tokens = (lit(total).cast("bigint") for total in totals)
    bucket_desc = -floor(length / _LENGTHS_PER_BLOCK)
    cumulative = with_running_totals(
        counts,
        bucket_desc,
        [length.desc()],
        docs_at_least="n_docs",
        tokens_at_least="n_tokens",
    )
    return cumulative.withColumns(
        {
            "truncated_tokens": total_tokens
            - col("tokens_at_least")
            + length * col("docs_at_least"),
            "quantile": (total_docs - col("docs_at_least") + col("n_docs"))
            / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` (documents truncated), ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""

    def compute_totals(limit: int) -> Column:
        n_long_docs, long_doc_tokens = (
            coalesce(F.max(when(col("length") > limit, col(suffix_sum))), lit(0))
            for suffix_sum in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = long_doc_tokens - n_long_docs * limit
        return struct(
            lit(limit).cast("bigint").alias("context_limit"),
            n_long_docs.alias("docs_cut"),
            (coalesce(F.max("total_tokens"), lit(0)) - tokens_lost).alias(
                "tokens_kept"
            ),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(array(*map(compute_totals, limits)).alias("answers")).select(
        inline("answers")
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` that covers each ``share`` of the documents, or null for an empty corpus."""

    def compute_quantile(probability: float) -> Column:
        numerator, denominator = (
            Fraction(probability).limit_denominator().as_integer_ratio()
        )
        docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
        meets_target = docs_at_most * denominator >= col("total_docs") * numerator
        return struct(
            lit(float(probability)).alias("share"),
            F.min(when(meets_target, col("length"))).alias("length"),
        )

    return histogram.agg(
        array(*map(compute_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))
