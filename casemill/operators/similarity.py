"""Blocking keys for set similarity joins: similar sets always share a key, and dissimilar sets rarely do.

The method is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Wang, Li and Feng, 2012). All sets are sorted
by ascending global member frequency. Two sets with enough overlap must then have overlapping prefixes, so only
those cases are compared. There are no false negatives, and very frequent members rarely generate candidate
pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from casemill.functions.text import ColumnOrName
from casemill.operators.joins import Lookup, null_safe_join

# Minimum size of the smaller set -> members per key. More members make a key more selective, but
# generate too many combinations for large sets.
_MEMBERS_PER_KEY = {0: 4, 20: 2, 60: 1}

# Broadcast the member counts up to this size, which avoids two shuffles of the exploded sets.
MAX_COUNTS_BYTES = 64 << 20


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size divided by union size."""
    intersection_size = F.size(array_intersect(left, right))
    return try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def sort_members_by_frequency(cases: DataFrame, *set_columns: str) -> DataFrame:
    """Convert each of ``set_columns`` to an array of (``cases``, ``member``) structs, sorted by ascending frequency.

    The input must be unique on ``caseid`` and is scanned twice. Cases with no members are dropped.
    """
    other_columns = [column for column in cases.columns if column not in set_columns]
    members = cases.select(
        *other_columns, posexplode(array(*set_columns)).alias("set", "member")
    )
    members = members.withColumn("member", explode("member"))
    counts = members.groupBy("member", "set").agg(count("*").alias("cases"))
    sorted_sets = [
        sort_array(
            collect_list(when(col("set") == index, struct("cases", "member")))
        ).alias(name)
        for index, name in enumerate(set_columns)
    ]
    return (
        null_safe_join(
            members, Lookup.store(counts, MAX_COUNTS_BYTES), ["member", "set"]
        )
        .groupBy(*other_columns)
        .agg(*sorted_sets)
    )


def _max_missing_members(size: Column, threshold: Fraction) -> Column:
    """Return how many of a set's members another set can lack while still meeting the Jaccard ``threshold``."""
    return floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    ).cast("int")


def prefix(sorted_set: ColumnOrName, threshold: Fraction) -> Column:
    """Return the prefix of a sorted set. Sets that meet the Jaccard ``threshold`` have overlapping prefixes."""
    return F.slice(
        sorted_set, 1, _max_missing_members(F.size(sorted_set), threshold) + 1
    )


def prefix_keys(
    cases: DataFrame, sorted_set: str, threshold: Fraction, min_size: int
) -> DataFrame:
    """Generate (``caseid``, ``key``) rows such that sorted sets meeting the Jaccard ``threshold`` share a key.

    The first k common members of such sets fall within the first ``_max_missing_members`` + k positions of each.
    Each key hashes one k-combination from that prefix. Sets must have at least ``min_size`` members.
    """
    size = F.size("members")
    depth = col("depth")
    position = col("place")
    min_overlap = -(-min_size * threshold.numerator // threshold.denominator)
    bounds = [*_MEMBERS_PER_KEY, float("inf")]
    depths = [
        when(
            (size >= low) & (size - col("spare") < high), min(num_members, min_overlap)
        )
        for low, high, num_members in zip(bounds, bounds[1:], _MEMBERS_PER_KEY.values())
    ]
    combinations = (
        cases.select("caseid", col(sorted_set).alias("members"))
        .withColumns(
            {
                "spare": _max_missing_members(size, threshold),
                "place": lit(0),
                "key": lit(0),
            }
        )
        .withColumn("depth", explode(array_distinct(array(*depths))))
        .filter(depth.isNotNull())
    )
    for step in range(1, max(_MEMBERS_PER_KEY.values()) + 1):
        next_positions = when(
            depth >= step, sequence(position + 1, col("spare") + step)
        )
        combinations = combinations.withColumn("place", explode_outer(next_positions))
        combinations = combinations.withColumn(
            "key", xxhash64("key", get("members", position - 1))
        )
    return combinations.select("caseid", "key")


def neighbor_buckets(value: Column, max_distance: int) -> Column:
    """Assign an integer to one or two buckets such that values at most ``max_distance`` apart share a bucket."""
    width = max(2 * max_distance, 1)
    return array_distinct(
        array(floor(value / width), floor((value + max_distance) / width))
    )
