"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient sequence packing without cross-contamination", 2021. The packing plan depends only on
the length histogram, so it is as small for a billion documents as for a million.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from casemill.llm.arrays import Batches, to_binary_array, concat_ranges, run_ids
from casemill.llm.frames import select_id_and_text, stored
from casemill.llm.tokens import TOKEN_ID_DTYPE, Encoder
from casemill.operators.joins import join_one_to_one
from casemill.operators.keyed import number_presorted_rows
from casemill.sources.tables import create_small_df

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, first_offset bigint, times bigint"


class Pattern(NamedTuple):
    """A layout shared by ``packs`` sequences: ``runs`` of (length, repeats), longest first, totaling ``filled`` tokens."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, repeats: int, n_packs: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.filled + length * repeats, tuple(runs.items()), n_packs)


def plan_packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs if they fit, and return the patterns fullest first.

    A new pack starts with as many chunks of the current length as fit, which avoids one pack per chunk for a very
    frequent length. Each length adds at most three patterns.
    """
    pattern_heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if pattern_heap and pattern_heap[0].filled + length <= capacity:
                pattern, repeats = heapq.heappop(pattern_heap), 1
            else:
                repeats = min(capacity // length, remaining)
                pattern = Pattern(0, (), remaining // repeats)
            n_packs = min(pattern.packs, remaining)
            if n_packs < pattern.packs:
                heapq.heappush(
                    pattern_heap, pattern._replace(packs=pattern.packs - n_packs)
                )
            heapq.heappush(pattern_heap, pattern.extended(length, repeats, n_packs))
            remaining -= n_packs * repeats
    return sorted(pattern_heap, reverse=True)


def _iter_slots(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern run: its chunk length, rank range, first sequence and offset, and repeat count."""
    assigned, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            yield length, assigned[length] + 1, assigned[
                length
            ] + pattern.packs * repeats, sequence_id, offset, repeats
            assigned[length] += pattern.packs * repeats
            offset += length * repeats
        sequence_id += pattern.packs


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens. The last chunk may be shorter.

    Each chunk has a ``doc_id``, a ``start`` offset into the document's ``doc_tokens`` tokens, a ``length``, and ``ids``
    as little-endian 32-bit integers. Each row is a separate document, even if ids repeat. A null or empty text
    produces one chunk containing only the end token.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch, token_ids, doc_tokens in encoder.encode(batches):
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = run_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(token_ids, lengths),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and ``offset``, both zero-based and contiguous, to each chunk from :func:`chunk_documents`.

    Chunks of each length are ranked by document and assigned to that length's slots in rank order. Range partitioning
    spreads a frequent length across many tasks. At most ``capacity`` counts are collected, and at most ``3 * capacity``
    patterns of ``sqrt(2 * capacity)`` runs are broadcast. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    identity_cols = {
        "_piece": monotonically_increasing_id(),
        "_content": xxhash64(struct("*")),
    }
    chunks = stored(chunks.withColumns(identity_cols))
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have from 1 to {capacity} ids")
    slots = create_small_df(
        chunks.sparkSession,
        _iter_slots(plan_packing_patterns(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    sort_keys = ["length", "doc_id", "start", "_content", "_piece"]
    sorted_chunks = (
        chunks.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    ranked = number_presorted_rows(
        sorted_chunks.select("length", "_piece"),
        ["length"],
        spark_partition_id(),
        "rank",
    )
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "_piece",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )
    return join_one_to_one(chunks, assignments, ["_piece"]).drop(*identity_cols)


def pack_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Split documents with :func:`chunk_documents`, then pack the chunks with :func:`assign_chunks_to_sequences`."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, encoder, capacity), capacity
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``capacity``, and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded, "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")
