"""Generate candidate case pairs from blocking keys, given as rows of ``caseid`` and ``key``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from casemill.operators.components import connected_components
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import ROWS_PER_WINDOW
from casemill.operators.skew import Transform, split_hot_keys
from casemill.sources.scratch import materialize

TILE_ROWS = 128
PIVOTS_PER_BLOCK = 16

# A block is considered large if it has more than this many members per pivot.
_MEMBERS_PER_PIVOT = 4


def _materialize_blocks(keys: DataFrame) -> DataFrame:
    """Materialize the rows that share a key, typically a small fraction, with their block size as ``members``."""
    block_size = count("*")
    is_shared = col("members") > 1

    def count_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "members", block_size.over(Window.partitionBy("key"))
        ).filter(is_shared)

    def count_with_join(df: DataFrame) -> DataFrame:
        return null_safe_join(
            df,
            Lookup.store(
                df.groupBy("key").agg(block_size.alias("members")).filter(is_shared)
            ),
            ["key"],
        )

    keys = materialize(keys.select("caseid", "key"))
    return materialize(
        split_hot_keys(
            keys, ["key"], ROWS_PER_WINDOW, usual=count_with_window, hot=count_with_join
        )
    )


def _generate_tiled_pairs(blocks: DataFrame, tile_rows: int) -> DataFrame:
    """Return the distinct within-block pairs in which at least one row has ``is_probe`` set.

    The ``probes`` column estimates the number of probes per block. Probes and members are hashed into tiles, and
    each pair of tiles gets its own join key. This limits skew: no join key has much more than ``tile_rows`` rows
    on either side, regardless of block size.
    """

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64("caseid"), ceil(col(count_col) / tile_rows))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / tile_rows) - 1))

    probes = blocks.filter("is_probe").select(
        "key", assign_tile("probes"), explode_tiles("members"), "caseid"
    )
    members = blocks.select(
        "key", explode_tiles("probes"), assign_tile("members"), "caseid", "is_probe"
    )
    join_keys = ["key", "row", "column"]
    a = col("a")
    b = col("b")
    return (
        null_safe_join(
            probes.toDF(*join_keys, "a"),
            members.toDF(*join_keys, "b", "b_is_probe"),
            join_keys,
        )
        .filter(~col("b_is_probe") | (a < b))
        .select(least(a, b).alias("caseid_a"), greatest(a, b).alias("caseid_b"))
        .distinct()
    )


def generate_candidate_pairs(keys: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return all pairs ``caseid_a`` < ``caseid_b`` that share a blocking key. Use this when every pair is needed."""
    return _generate_tiled_pairs(
        _materialize_blocks(keys).withColumns(
            {"is_probe": lit(True), "probes": col("members")}
        ),
        tile_rows,
    )


def find_spanning_edges(
    keys: DataFrame, filter_matches: Transform, scouts: int = PIVOTS_PER_BLOCK
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all candidate pairs that pass ``filter_matches``.

    A block of near-duplicates has quadratically many pairs, but few are needed to connect it. In a large block,
    about ``scouts`` sampled pivots are first compared with every member. Members that end up in the block's largest
    component need no comparison with each other, so only the rest are then compared with the whole block.
    """

    def find_matching_edges(blocks: DataFrame) -> DataFrame:
        return (
            filter_matches(_generate_tiled_pairs(blocks, TILE_ROWS))
            .select("caseid_a", "caseid_b")
            .toDF("a", "b")
        )

    blocks = _materialize_blocks(keys)
    block_size = col("members")
    is_large_block = block_size > scouts * _MEMBERS_PER_PIVOT
    # Sampling ignores the blocking key so that heavily overlapping blocks select the same pivots.
    is_pivot = ~is_large_block | (
        pmod(F.hash("caseid"), 1 << 30) < scouts / block_size * (1 << 30)
    )
    edges = materialize(
        find_matching_edges(
            blocks.withColumns({"is_probe": is_pivot, "probes": lit(scouts)})
        )
    )
    large_blocks = blocks.filter(is_large_block)
    if large_blocks.isEmpty():
        return edges

    labelled = null_safe_join(
        large_blocks,
        connected_components(edges).toDF("caseid", "group"),
        ["caseid"],
        "left",
    )
    labelled = labelled.withColumn("group", coalesce("group", "caseid"))
    component_sizes = labelled.groupBy("key", "group").count()
    largest_components = component_sizes.groupBy("key").agg(
        F.max(struct("count", "group")).alias("top")
    )
    probe_columns = {
        "is_probe": col("group") != col("top.group"),
        "probes": block_size - col("top.count"),
    }
    unresolved_blocks = (
        null_safe_join(labelled, largest_components, ["key"])
        .withColumns(probe_columns)
        .filter(col("probes") > 0)
    )
    return edges.union(find_matching_edges(materialize(unresolved_blocks)))


def join_pair_attributes(
    pairs: DataFrame, cases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the ``columns`` of both cases onto each pair as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        renamed = cases.select(
            *(col(column).alias(f"{column}_{side}") for column in ("caseid", *columns))
        )
        pairs = null_safe_join(pairs, renamed, [f"caseid_{side}"])
    return pairs
