"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, translate, xxhash64

from casemill.llm.arrays import SLICE_BYTES
from casemill.operators.joins import Lookup, null_safe_join
from casemill.session import session_settings
from casemill.sources.scratch import materialize, materialize_with_cleanup

# Identifies documents even when IDs are null or duplicated. Rows with the same ID and text share a key.
DOC_KEY = ("doc_id", "text_hash")

# A broadcast of this size is far cheaper than shuffling the corpus.
BROADCAST_THRESHOLD_BYTES = 32 << 20

# Spark's Parquet and Arrow batches default to thousands of rows. These limits apply unless already set on the session.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def select_id_and_text(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions with the caller's columns."""
    return docs_df.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_columns
    )


def to_keyed_documents(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``DOC_KEY`` and ``text``, with the full original ``row`` as a struct."""
    return select_id_and_text(docs_df, struct("*").alias("row")).withColumn(
        "text_hash", xxhash64("text")
    )


def _use_small_batches(spark: SparkSession) -> AbstractContextManager:
    missing_settings = {
        key: value
        for key, value in _SMALL_BATCH_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table, using batches small enough for document-sized rows."""
    with _use_small_batches(df.sparkSession):
        return materialize(df)


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize one side of a join. It is broadcast if at most ``BROADCAST_THRESHOLD_BYTES``, otherwise shuffled."""
    return Lookup(stored(df), BROADCAST_THRESHOLD_BYTES)


def compute_lookup(spark: SparkSession, build_df: Callable[[], DataFrame]) -> Lookup:
    """Like :func:`materialize_lookup` for the result of ``build_df``, but also drop its intermediate scratch tables."""
    with _use_small_batches(spark):
        return Lookup(
            materialize_with_cleanup(spark, build_df), BROADCAST_THRESHOLD_BYTES
        )


def exclude_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``keys_df`` on ``DOC_KEY``, returning the remaining rows unchanged."""
    return null_safe_join(
        to_keyed_documents(docs_df),
        materialize_lookup(keys_df.select(*DOC_KEY).distinct()),
        DOC_KEY,
        "anti",
    ).select("row.*")


def with_running_totals(
    df: DataFrame, block: Column, order_by: Sequence[Column | str], **sum_columns: str
) -> DataFrame:
    """Add running totals that include the current row. ``sum_columns`` maps output names to the columns to sum.

    Rows are ordered by ``block``, then by ``order_by``. Blocks are summed in parallel, and only the block totals
    are shuffled to a single partition. ``df`` is read twice and should be materialized.
    """

    def running_sum(column: str, window) -> Column:
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    df = df.withColumn("_block", block)
    block_totals_df = df.groupBy("_block").agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    block_offsets_df = block_totals_df.withColumns(
        {
            name: running_sum(name, Window.orderBy("_block")) - col(name)
            for name in sum_columns
        }
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    running_totals = {
        name: col(name) + running_sum(column, block_window)
        for name, column in sum_columns.items()
    }
    return (
        null_safe_join(df, block_offsets_df, ["_block"])
        .withColumns(running_totals)
        .drop("_block")
    )
