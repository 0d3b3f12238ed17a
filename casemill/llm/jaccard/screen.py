"""Prefilter that discards texts that cannot be similar to any other, before one-deletion neighbours are indexed.

Similar sets must match exactly in a known number of segments. A text that shares fewer segments with *all* other texts
combined can be discarded. Every approximation here only overcounts shared segments, so there are no false negatives.

This step processes every segment in the corpus, so segments are shuffled as 32-bit fingerprints (``marks``) in packed
arrays, one row per bucket and batch. A fingerprint's owner is the hash of its text, with the lowest bit indicating
whether the set was segmented for the band below.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    shiftright,
    substring,
    unhex,
)

from casemill.llm.arrays import (
    Batches,
    to_binary_array,
    from_binary_array,
    slice_batches,
    offsets,
    run_lengths,
    run_sums,
    mix64,
)
from casemill.llm.frames import DOC_KEY, materialize_lookup, stored
from casemill.llm.jaccard.segments import SLICE_BYTES, JaccardSimilarity
from casemill.operators.joins import null_safe_join

# Boolean columns indicating whether a set is a candidate in its own size band and in the one below.
BANDS = ("in_own_band", "in_lower_band")

_FINGERPRINTS_PER_BUCKET = 1 << 21

# Sentinel fingerprint that always counts as shared, so it can be assigned to any bucket.
_ASSUMED_SHARED = 0


def text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")


def compute_shingle_set_stats(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each row's key, text ``digest``, ``n_shingles``, and the number of segment matches required per band."""

    def compute_stats(batches: Batches) -> Batches:
        for batch in slice_batches(batches, step_bytes=SLICE_BYTES):
            sizes = similarity.hashed_shingles(batch["text"])[1]
            stats = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            for band_offset in range(len(BANDS)):
                min_matches = pa.array(
                    similarity.equal_segments(sizes, band_offset),
                    mask=~similarity.reaches(sizes, band_offset),
                )
                stats = stats.append_column(f"needed_{band_offset}", min_matches)
            yield stats

    schema = "doc_id bigint, text_hash bigint, digest binary, n_shingles bigint, needed_0 bigint, needed_1 bigint"
    return stored(
        texts.select(*DOC_KEY, text_digest(), "text").mapInArrow(compute_stats, schema)
    )


def _partition_fingerprints(
    similarity: JaccardSimilarity, buckets: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, step_bytes=SLICE_BYTES):
        text_hashes, unique_indices = np.unique(batch["text_hash"], return_index=True)
        hashes, sizes = similarity.hashed_shingles(batch["text"].take(unique_indices))
        for band_offset in range(len(BANDS)):
            is_eligible = similarity.reaches(sizes, band_offset)
            segments = similarity.segments(hashes, sizes, is_eligible, band_offset)
            owners = np.repeat(
                text_hashes[is_eligible] & ~1 | band_offset, segments.per_set
            )

            # To avoid skew, bucket by owner for empty segments and all but two copies of a signature in this batch.
            is_common = segments.sizes == 0
            order = np.argsort(segments.subsets)
            sorted_signatures = segments.subsets[order]
            is_common[order[2:][sorted_signatures[2:] == sorted_signatures[:-2]]] = True
            partition_keys = segments.subsets.copy()
            partition_keys[is_common] = mix64(owners[is_common])
            fingerprints = np.where(
                is_common, _ASSUMED_SHARED, segments.subsets
            ).astype(np.uint32)

            bucket = ((partition_keys >> 32) * buckets >> 32).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket, kind="stable")
            lengths = run_lengths(bucket[order])
            yield pa.record_batch(
                {
                    "bucket": bucket[order[offsets(lengths)[:-1]]].astype(np.int64),
                    "marks": to_binary_array(fingerprints[order], lengths),
                    "owners": to_binary_array(owners[order], lengths),
                }
            )


def _count_shared_fingerprints(bucket: pa.Table) -> pa.Table:
    """Count each owner's shared fingerprints: those found in multiple texts, at least one of them in its own band."""
    fingerprints = from_binary_array(bucket["marks"].combine_chunks(), np.uint32)[0]
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    owners = from_binary_array(bucket["owners"].combine_chunks(), np.int64)[0][order]
    lengths = run_lengths(fingerprints)
    has_multiple_owners = (
        run_sums(owners != np.repeat(owners[offsets(lengths)[:-1]], lengths), lengths)
        > 0
    )
    is_shared = np.repeat(
        has_multiple_owners & (run_sums(owners & 1, lengths) < lengths), lengths
    ) | (fingerprints == _ASSUMED_SHARED)
    return pa.table(
        np.unique(owners[is_shared], return_counts=True), ["owner", "shared"]
    )


def find_candidate_texts(
    texts: DataFrame, set_stats: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return distinct texts that may have a match, with a ``node`` id, ``text``, ``digest``, ``size`` and ``BANDS``."""
    total_shingles, row_count = set_stats.agg(F.sum("n_shingles"), count("*")).first()
    estimated_fingerprints = (
        3 * (total_shingles or 0) * (100 - similarity.percent) // similarity.percent
        + 4 * row_count
    )
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        estimated_fingerprints // _FINGERPRINTS_PER_BUCKET + 1,
    )
    shared_counts = (
        texts.select("text_hash", "text")
        .mapInArrow(
            partial(_partition_fingerprints, similarity, buckets),
            "bucket bigint, marks binary, owners binary",
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared_fingerprints, "owner bigint, shared bigint")
        .select(
            shiftright("owner", 1).alias("key"),
            col("owner").bitwiseAND(1).alias("down"),
            "shared",
        )
    )
    join_key = shiftright("text_hash", 1).alias("key")
    required_counts = set_stats.select(join_key, "n_shingles", "needed_0", "needed_1")
    band_flags = (
        expr(
            f"coalesce(sum(shared) FILTER (WHERE down = {band_offset}) >= min(needed_{band_offset}), false)"
        ).alias(band)
        for band_offset, band in enumerate(BANDS)
    )
    grouped = shared_counts.unionByName(
        required_counts, allowMissingColumns=True
    ).groupBy("key")
    candidate_keys = grouped.agg(F.max("n_shingles").alias("size"), *band_flags).filter(
        " OR ".join(BANDS)
    )
    candidates = (
        null_safe_join(
            texts.select(join_key, "text"), materialize_lookup(candidate_keys), ["key"]
        )
        .drop("key")
        .distinct()
    )
    return stored(
        candidates.select(
            monotonically_increasing_id().alias("node"), text_digest(), "*"
        )
    )
