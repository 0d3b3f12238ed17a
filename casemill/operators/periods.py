"""Operations on date intervals with inclusive ``start`` and ``end`` bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.skew import TILE_SIZE

BUCKET_DAYS = 128


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping periods within each key.

    Periods are pre-aggregated to one per start date, so the number of dates bounds the window size even for hot keys.
    """
    longest_periods = periods.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = longest_periods.withColumn(
        "opening", when(previous_max_end >= col("start"), None).otherwise(col("start"))
    )
    merged = with_group_starts.withColumn("start", F.max("opening").over(window))
    return merged.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def _date_bucket(date_column: str) -> Column:
    return floor(unix_date(date_column) / BUCKET_DAYS)


def find_overlapping_periods(
    periods: DataFrame, keys: Sequence[str], item: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the overlaps between different items within a key as ``<item>_a``, ``<item>_b``, ``start``, ``end``.

    When two periods overlap, one starts inside the other. Each start is therefore joined to the periods active in
    its date bucket, so each overlap is found once and distant periods are never compared. Skewed buckets are salted
    into tiles of about ``tile_size`` starts, each with its own join key. ``periods`` should be materialized.
    """
    active = periods.select(
        *keys,
        struct("start", item, "end").alias("earlier"),
        explode(sequence(_date_bucket("start"), _date_bucket("end"))).alias("cell"),
    )
    starts = periods.select(
        *keys,
        struct("start", item, "end").alias("later"),
        _date_bucket("start").alias("cell"),
    )
    bucket_keys = [*keys, "cell"]
    earlier = col("earlier")
    later = col("later")
    hot_buckets = Lookup.store(
        starts.groupBy(*bucket_keys)
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = coalesce("tiles", lit(1))
    starts = null_safe_join(starts, hot_buckets, bucket_keys, "left").withColumn(
        "tiles", pmod(xxhash64(later), num_tiles)
    )
    active = null_safe_join(active, hot_buckets, bucket_keys, "left").withColumn(
        "tiles", explode(sequence(lit(0), num_tiles - 1))
    )
    return (
        null_safe_join(starts, active, [*bucket_keys, "tiles"])
        .filter(
            (earlier < later)
            & (later["start"] <= earlier["end"])
            & (earlier[item] != later[item])
        )
        .select(
            *keys,
            least(earlier[item], later[item]).alias(f"{item}_a"),
            greatest(earlier[item], later[item]).alias(f"{item}_b"),
            later["start"].alias("start"),
            least(earlier["end"], later["end"]).alias("end"),
        )
    )
