"""Operators on validity intervals ``[valid_from, valid_to)`` over releases. A null ``valid_to`` is open-ended.

After a key's rows are split at every interval boundary, each resulting interval is a regular snapshot. Any
per-key operator can then process all snapshots at once by adding ``valid_from`` to its key. Cost scales
with the number of changes rather than the number of releases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    lag,
    lead,
    sequence,
    size,
    sort_array,
    when,
)

from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import null_safe_join

VALIDITY_COLUMNS = ("valid_from", "valid_to")


def change_points(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Collect each key's interval boundaries in ``dfs`` into a sorted ``_points`` array, at most one per release."""
    bounds = union_by_name(
        df.select(*keys, explode(array(*VALIDITY_COLUMNS)).alias("point")) for df in dfs
    )
    return (
        bounds.filter(isnotnull("point"))
        .groupBy(*keys)
        .agg(sort_array(collect_set("point")).alias("_points"))
    )


def split_at_points(df: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each row into one row per interval between its key's :func:`change_points`."""
    start_pos, end_pos = (
        array_position("_points", col(bound)).cast("int") for bound in VALIDITY_COLUMNS
    )
    interval_pos = col("_piece")
    return (
        null_safe_join(df, points, keys)
        .withColumn(
            "_piece",
            explode(sequence(start_pos, coalesce(end_pos - 1, size("_points")))),
        )
        .withColumns(
            {
                "valid_from": get("_points", interval_pos - 1),
                "valid_to": get("_points", interval_pos),
            }
        )
        .drop("_points", "_piece")
    )


def split_at_change_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split rows so that intervals with the same key are either identical or disjoint."""
    return split_at_points(df, change_points(keys, df), keys)


def merge_adjacent_intervals(df: DataFrame) -> DataFrame:
    """Merge contiguous intervals that have the same values in all other columns."""
    value_cols = [column for column in df.columns if column not in VALIDITY_COLUMNS]
    window = Window.partitionBy(*value_cols).orderBy("valid_from")
    adjacent_to_prev = lag("valid_to").over(window).eqNullSafe(col("valid_from"))
    adjacent_to_next = lead("valid_from").over(window) == col("valid_to")
    flagged = df.withColumns(
        {
            "_opening": when(~adjacent_to_prev, col("valid_from")),
            "_goes_on": adjacent_to_next,
        }
    )
    islands = flagged.withColumn("valid_from", F.max("_opening").over(window))
    return islands.filter(~col("_goes_on").eqNullSafe(True)).select(*df.columns)
