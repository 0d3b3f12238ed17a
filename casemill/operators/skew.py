"""Skew handling for hot keys and very large arrays."""

from collections.abc import Callable, Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    explode,
    greatest,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from casemill.operators.joins import Lookup, null_safe_join

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a key at the limit. Keys above half this count are treated as hot.
# The probability of missing a key with twice the limit is below 1e-18.
SAMPLED_ROWS_AT_LIMIT = 50
MAX_LISTED_KEYS = 1000
TILE_SIZE = 256
COMBINATIONS_PER_TASK = 2_000_000


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    *,
    usual: Transform,
    hot: Transform,
) -> DataFrame:
    """Apply ``usual`` to keys with up to roughly ``limit`` rows and ``hot`` to the rest, then union the results.

    This lets ``usual`` process all rows of a key in one task, which is faster for nearly all keys. Both
    transforms must produce the same result: sampling only decides which one handles each row.
    Sampling eagerly triggers a small Spark job.
    """
    key_hash = xxhash64(*keys)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / limit)
    sample_counts = (
        rows.sample(fraction, seed=0)
        .select(key_hash.alias("_hot"))
        .groupBy("_hot")
        .count()
    )
    hot_keys = sample_counts.filter(F.col("count") > limit * fraction / 2).select(
        "_hot"
    )

    hot_hashes = [row[0] for row in hot_keys.take(MAX_LISTED_KEYS + 1)]
    if not hot_hashes:
        return usual(rows)
    if len(hot_hashes) <= MAX_LISTED_KEYS:
        is_hot = key_hash.isin(hot_hashes)
        return usual(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))
    hashed, hot_keys = rows.withColumn("_hot", key_hash), Lookup.store(hot_keys)
    usual_rows, hot_rows = (
        null_safe_join(hashed, hot_keys, ["_hot"], how).drop("_hot")
        for how in ("anti", "semi")
    )
    return usual(usual_rows).unionByName(hot(hot_rows))


def _pieces(array_col: str, length: int) -> Column:
    starts = sequence(lit(1), greatest(size(array_col), lit(1)), lit(length))
    return transform(starts, lambda start: F.slice(array_col, start, length))


def estimate_combination_tasks(rows: DataFrame, *array_cols: str) -> int:
    """Estimate the number of tasks needed to hold the Cartesian product of ``array_cols`` for every row."""
    combinations = (
        rows.agg(
            F.sum(prod(array_size(col).cast("double") for col in array_cols))
        ).first()[0]
        or 0
    )
    return int(combinations // COMBINATIONS_PER_TASK) + 1


def co_occurrences(
    rows: DataFrame, *keep_cols: str, side: int = TILE_SIZE, **array_cols: str
) -> DataFrame:
    """Explode two array columns into one row per pair of elements, retaining ``keep_cols``.

    ``array_cols`` maps output names to the two arrays, e.g. ``drug="drugs", reaction="reactions"``. Small rows are
    exploded within their partition, so a downstream count is partially aggregated before any shuffle. Rows with very
    large arrays are first split into ``side`` by ``side`` tiles, which are distributed across the cluster.
    Spark sizes scan partitions by stored bytes, a poor predictor of exploded size. If a task could produce more than
    ``COMBINATIONS_PER_TASK`` rows, all of which an aggregation may have to hold, the input is repartitioned first.
    ``rows`` is scanned three times and should be materialized.
    """
    (outer, outer_array), (inner, inner_array) = array_cols.items()
    arrays = rows.select(
        *keep_cols, F.col(outer_array).alias(outer), F.col(inner_array).alias(inner)
    )
    is_large = size(outer).cast("bigint") * size(inner) > side * side
    num_tasks = estimate_combination_tasks(arrays, outer, inner)
    tiles = (
        arrays.filter(is_large)
        .withColumn(outer, explode(_pieces(outer, side)))
        .withColumn(inner, explode(_pieces(inner, side)))
    )
    small_rows = arrays.filter(~is_large)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if num_tasks > 1 and num_tasks > min(arrays.rdd.getNumPartitions(), parallelism):
        balanced = small_rows.unionByName(tiles).repartition(
            max(num_tasks, parallelism)
        )
    else:
        balanced = small_rows.unionByName(tiles.repartition(parallelism))
    return balanced.withColumn(outer, explode(outer)).withColumn(inner, explode(inner))
