"""Verify candidates by exact Jaccard similarity, without materializing a row per candidate pair.

Probe sets with the same hub share most of their candidates, so they form a *block*, whose candidates (its *members*)
are looked up once. Large blocks are split into *tiles* of bounded size. A task holds one tile's probes in memory and
streams its members. Each member is compared with all probes in one vectorized step, using bitmasks that pack 64
common shingles into a machine word.

Larger tiles shuffle fewer texts per comparison. Tiles are therefore split further only to give every task one, and
never so far that shuffling the texts outweighs comparing them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from casemill.llm.arrays import (
    Batches,
    slice_batches,
    offsets,
    concat_ranges,
    run_lengths,
    run_ids,
)
from casemill.llm.frames import BROADCAST_THRESHOLD_BYTES, stored
from casemill.llm.jaccard.index import InvertedIndex
from casemill.llm.jaccard.segments import SLICE_BYTES, JaccardSimilarity
from casemill.operators.joins import Lookup, null_safe_join

SHINGLES_PER_BLOCK = 1_500_000
MEMBERS_PER_TILE = 10_000
LEAST_TILE_SIDE = 64
TILES_PER_PROBE = 8

_EDGES_PER_BATCH = 10_000
_WORD_BITS = 64


class _ProbeSets:
    """In-memory index of a tile's probe sets. If ``spanning``, edges that add no connectivity are skipped.

    Shingles are dictionary-encoded. Common ones are stored in a bitmask per set, and rare ones in short posting lists.
    """

    def __init__(self, similarity: JaccardSimilarity, spanning: bool, rows: pa.Table):
        self._similarity = similarity
        self._spanning = spanning
        self._nodes = rows["node"].to_numpy()
        self._groups = np.arange(len(rows))
        self._words, self._shingles, shingle_ids, self._sizes = (
            similarity.numbered_shingles(rows["text"].combine_chunks())
        )

        counts = np.bincount(shingle_ids)
        self._is_common = counts > len(rows) // _WORD_BITS
        self._bits = np.cumsum(self._is_common) - 1
        self._masks = np.stack(
            list(map(self._mask, np.split(shingle_ids, offsets(self._sizes)[1:-1]))),
            axis=1,
        )

        is_rare = ~self._is_common[shingle_ids]
        self._holders = run_ids(self._sizes)[is_rare][np.argsort(shingle_ids[is_rare])]
        self._lengths = np.where(self._is_common, 0, counts)
        self._starts = offsets(self._lengths)

    def _mask(self, shingle_ids: np.ndarray) -> np.ndarray:
        is_present = np.zeros((self._bits[-1] // _WORD_BITS + 1) * _WORD_BITS, bool)
        is_present[self._bits[shingle_ids[self._is_common[shingle_ids]]]] = True
        return np.packbits(is_present).view(np.uint64)

    def _shared(self, shingle_ids: np.ndarray) -> np.ndarray:
        """Return the size of each probe set's intersection with ``shingle_ids``."""
        common_overlaps = np.bitwise_count(
            self._masks & self._mask(shingle_ids)[:, None]
        ).sum(axis=0, dtype=np.int64)
        rare_ids = shingle_ids[~self._is_common[shingle_ids]]
        if not len(rare_ids):
            return common_overlaps
        postings = self._holders[
            concat_ranges(self._starts[rare_ids], self._lengths[rare_ids])
        ]
        return common_overlaps + np.bincount(postings, minlength=len(common_overlaps))

    def _linked(self, shingle_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the probe sets that match a member. Shingles found in no probe set have id -1."""
        overlaps = self._shared(shingle_ids[shingle_ids >= 0])
        matches = np.flatnonzero(
            self._similarity.links(overlaps, len(shingle_ids), self._sizes)
        )
        if not self._spanning or len(matches) < 2:
            return matches
        components, first_indices = np.unique(self._groups[matches], return_index=True)
        if len(components) > 1:
            self._groups[np.isin(self._groups, components)] = components[0]
        return matches[first_indices]

    def links(self, members: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        encoded = self._similarity.numbered_shingles(members["text"], self._words)
        remapped_ids = (
            pc.index_in(encoded.shingles, self._shingles)
            .fill_null(-1)
            .to_numpy()[encoded.numbers]
        )
        for member, shingle_ids in zip(
            members["node"].to_pylist(),
            np.split(remapped_ids, offsets(encoded.sizes)[1:-1]),
        ):
            yield from (
                (probe, member)
                for probe in self._nodes[self._linked(shingle_ids)].tolist()
                if probe != member
            )


def _iter_tile_slices(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield slices of bounded size, each containing only probes or only members of a single tile."""
    for batch in slice_batches(batches, step_bytes=SLICE_BYTES):
        tiles = batch["tile"].to_numpy()
        is_member = batch["is_member"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            np.union1d(offsets(run_lengths(tiles)), offsets(run_lengths(is_member)))
        ):
            yield tiles[start], is_member[start], batch.slice(start, end - start)


def _compare_tiles(
    similarity: JaccardSimilarity, spanning: bool, batches: Batches
) -> Batches:
    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_slices in groupby(_iter_tile_slices(batches), itemgetter(0)):
            probe_batches, probes = [], None
            for _, is_member, batch in tile_slices:
                if not is_member:
                    probe_batches.append(batch)
                elif probe_batches:
                    probes = probes or _ProbeSets(
                        similarity, spanning, pa.Table.from_batches(probe_batches)
                    )
                    yield from probes.links(batch)

    for edges in batched(iter_edges(), _EDGES_PER_BATCH):
        yield pa.record_batch(list(zip(*edges)), ["a", "b"])


def _build_blocks(index: InvertedIndex) -> DataFrame:
    """Return the probes and members of each ``block`` as ``node`` and ``is_member``. Only probes have a ``size``."""
    list_keys = collect_list("list").alias("lists")
    probes = stored(
        index.probes.groupBy("node", "size").agg(list_keys, F.min("hub").alias("block"))
    )
    probed_lists = probes.select("block", explode("lists").alias("list")).distinct()
    members = stored(
        null_safe_join(index.postings, probed_lists, ["list"])
        .select("block", "node")
        .distinct()
    )
    probes = probes.drop("lists").withColumn("is_member", lit(False))
    return probes.unionByName(
        members.withColumn("is_member", lit(True)), allowMissingColumns=True
    )


def _split_into_tiles(blocks: DataFrame) -> DataFrame:
    """Split each block into a grid of tiles, replicating probes across their row and members across their column."""
    is_member = col("is_member")
    n_rows = col("rows")
    n_columns = col("columns")
    counts = count_if(~is_member).alias("probes"), count_if(is_member).alias("members")
    sizes = blocks.groupBy("block").agg(
        *counts, ceil(F.sum("size") / SHINGLES_PER_BLOCK).alias("parts")
    )
    sizes = stored(
        sizes.filter(
            (greatest("probes", "members") > LEAST_TILE_SIDE) | (col("parts") > 1)
        )
    )
    n_pairs = sizes.agg(F.sum(col("probes") * col("members"))).first()[0] or 0
    tile_side = max(
        isqrt(
            n_pairs // int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
        LEAST_TILE_SIDE,
    )
    grids = sizes.select(
        "block",
        greatest(ceil(col("probes") / tile_side), "parts").alias("rows"),
        ceil(col("members") / min(tile_side, MEMBERS_PER_TILE)).alias("columns"),
    )
    row = pmod(F.hash("node"), n_rows)
    column = pmod(F.hash("node"), n_columns)
    row_cells = sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_cells = sequence(column, n_rows * n_columns - 1, n_columns)
    return (
        null_safe_join(
            blocks, Lookup(grids, BROADCAST_THRESHOLD_BYTES), ["block"], "left"
        )
        .fillna({"rows": 1, "columns": 1})
        .filter(n_columns > 0)
        .withColumn("cell", explode(when(is_member, column_cells).otherwise(row_cells)))
        .select(xxhash64("block", "cell").alias("tile"), "is_member", "node")
    )


def verified_links(
    index: InvertedIndex,
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    spanning: bool,
) -> DataFrame:
    """Return verified edges (``a``, ``b``) between probes and the members of their posting lists.

    If ``spanning``, edges that do not affect the connected components may be omitted.
    """
    return stored(
        null_safe_join(
            _split_into_tiles(_build_blocks(index)),
            nodes.select("node", "text"),
            ["node"],
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "is_member")
        .mapInArrow(partial(_compare_tiles, similarity, spanning), "a bigint, b bigint")
    )
