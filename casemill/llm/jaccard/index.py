"""Inverted index of segment signatures and their one-deletion neighbours, with probe selection for each set."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    shiftleft,
    struct,
    when,
)

from casemill.llm.arrays import Batches, slice_batches, concat_ranges, run_ids
from casemill.llm.frames import stored
from casemill.llm.jaccard.screen import BANDS
from casemill.llm.jaccard.segments import JaccardSimilarity
from casemill.operators.joins import null_safe_join

_SLICE_BYTES = 1 << 20
_ENTRY_SCHEMA = "signature bigint, is_deletion boolean, is_indexed boolean, segment bigint, node bigint, size bigint, spare bigint"


class InvertedIndex(NamedTuple):
    """Postings and probes such that, for every similar pair, one set probes a posting list containing the other.

    ``postings`` has the columns ``list`` (the posting list key) and ``node``. ``probes`` also has the node's set
    ``size``, the posting list's ``length``, and ``hub``, the smallest node id indexed under the list's signature.
    """

    postings: DataFrame
    probes: DataFrame


def _generate_index_entries(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Yield each set's signatures. Those for its own band are indexed; those for the band below are probe-only."""
    for batch in slice_batches(batches, step_bytes=_SLICE_BYTES):
        hashes, sizes = similarity.hashed_shingles(batch["text"])
        for band_offset, band in enumerate(BANDS):
            is_selected = batch[band].to_numpy(
                zero_copy_only=False
            ) & similarity.reaches(sizes, band_offset)
            segments = similarity.segments(hashes, sizes, is_selected, band_offset)
            set_columns = {
                "node": batch["node"].to_numpy()[is_selected],
                "size": sizes[is_selected],
                "spare": similarity.spare_allowance(sizes[is_selected], band_offset),
            }
            segment_indices = np.concatenate(
                (np.arange(len(segments.sizes)), run_ids(segments.sizes))
            )
            set_indices = run_ids(segments.per_set)[segment_indices]
            yield pa.record_batch(
                {
                    "signature": np.concatenate(
                        (segments.subsets, segments.deletions())
                    ).view(np.int64),
                    "is_deletion": np.arange(len(segment_indices))
                    >= len(segments.sizes),
                    "is_indexed": np.full(len(segment_indices), band_offset == 0),
                    "segment": concat_ranges(0, segments.per_set)[segment_indices],
                    **{
                        name: values[set_indices]
                        for name, values in set_columns.items()
                    },
                }
            )


def _posting_list_key(is_deletion: Column) -> Column:
    return shiftleft("signature", 1).bitwiseOR(is_deletion.cast("bigint")).alias("list")


def _lookups(entries: DataFrame) -> DataFrame:
    """Return the posting lists to probe at each ``step`` (1 or 2) of a segment's budget, if they contain other sets."""

    def build_lookup(step: Column, is_deletion: bool, length: Column) -> Column:
        return struct(
            step.alias("step"),
            _posting_list_key(lit(is_deletion)),
            length.alias("length"),
        )

    is_subset = ~col("is_deletion")
    other_subset_count = col("subsets") - (is_subset & col("is_indexed")).cast("bigint")
    subset_lookup = build_lookup(
        when(is_subset, 1).otherwise(2), False, other_subset_count
    )
    deletion_lookup = build_lookup(lit(2), True, when(is_subset, col("deletions")))
    return entries.select("*", inline(array(subset_lookup, deletion_lookup))).filter(
        col("length") > 0
    )


def _allocate_probe_budget(lookups: DataFrame) -> DataFrame:
    """Start with a probe budget of 2 per segment, then drop the ``spare`` steps with the longest posting lists.

    A segment's second step must be dropped before its first. If the first costs more, both get their mean cost.
    """
    probe_keys = ["node", "is_indexed", "size", "spare"]
    first_cost, second_cost = (
        F.sum(when(col("step") == step, col("length")).otherwise(0)) for step in (1, 2)
    )
    mean_cost = (first_cost + second_cost) / 2
    segments = (
        lookups.repartition("node")
        .groupBy(*probe_keys, "segment")
        .agg(
            array(least(first_cost, mean_cost), greatest(second_cost, mean_cost)).alias(
                "prices"
            ),
            collect_list(struct("step", "list", "length", "hub")).alias("lookups"),
        )
    )
    cost_window = Window.partitionBy(*probe_keys).orderBy(
        desc("price"), "segment", desc("steps_before")
    )
    return (
        segments.select("*", posexplode("prices").alias("steps_before", "price"))
        .withColumn("place", row_number().over(cost_window))
        .filter("place > spare")
        .select("node", "size", "steps_before", inline("lookups"))
        .filter("step = steps_before + 1")
        .drop("step", "steps_before")
    )


def build_index(nodes: DataFrame, similarity: JaccardSimilarity) -> InvertedIndex:
    """Build the inverted index for the sets that passed the prefilter.

    Posting list lengths are partially aggregated before the shuffle, and the lists themselves are never collected.
    """
    entries = nodes.select("node", "text", *BANDS).mapInArrow(
        partial(_generate_index_entries, similarity), _ENTRY_SCHEMA
    )
    is_indexed = col("is_indexed")
    is_deletion = col("is_deletion")
    signature_stats = entries.groupBy("signature").agg(
        count_if(is_indexed & ~is_deletion).alias("subsets"),
        count_if(is_indexed & is_deletion).alias("deletions"),
        F.min(when(is_indexed, col("node"))).alias("hub"),
        ((count("*") > 1) & bool_or(is_indexed) & bool_or(~is_deletion)).alias(
            "can_match"
        ),
    )
    matched = stored(
        null_safe_join(
            entries,
            signature_stats.filter("can_match").drop("can_match"),
            ["signature"],
        )
    )
    postings = matched.filter(is_indexed).select(_posting_list_key(is_deletion), "node")
    return InvertedIndex(postings, stored(_allocate_probe_budget(_lookups(matched))))
