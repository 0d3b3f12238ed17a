"""Skew-tolerant top-N selection and row numbering per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from casemill.functions.text import ColumnOrName
from casemill.operators.joins import null_safe_join
from casemill.operators.skew import split_hot_keys
from casemill.sources.scratch import materialize

ROWS_PER_WINDOW = 10_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at most
    ``n`` rows for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_column: str,
    hot_key_threshold: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_column``.

    Keys with more than about ``hot_key_threshold`` rows are range-partitioned instead of using a window. This
    spreads them across many tasks, each of which numbers its own partition.
    """

    def number_by_window(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumn(
            output_column,
            row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )

    def number_by_range(hot_df: DataFrame) -> DataFrame:
        sorted_df = hot_df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        return number_presorted_rows(
            sorted_df, keys, spark_partition_id(), output_column
        )

    return split_hot_keys(
        df, keys, hot_key_threshold, usual=number_by_window, hot=number_by_range
    )


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], segment_id: Column, output_column: str
) -> DataFrame:
    """Number presorted rows held in contiguous segments, which ``segment_id`` orders within each key.

    Only per-segment counts are shuffled to compute the offsets that keep numbers consecutive across segments.
    Row positions are materialized first so that they stay stable across task retries.
    """
    indexed = materialize(
        df.withColumns({"_stretch": segment_id, "_row": monotonically_increasing_id()})
    )
    segment_sizes = indexed.groupBy(*keys, "_stretch").agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_stretch")
    ) - col("_size")
    offsets = segment_sizes.select(
        *keys, "_stretch", (rows_before - col("_first") + 1).alias("_shift")
    )
    return (
        null_safe_join(indexed, offsets, [*keys, "_stretch"])
        .withColumn(output_column, col("_row") + col("_shift"))
        .drop("_stretch", "_row", "_shift")
    )
