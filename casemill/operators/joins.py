"""Size-aware, skew-tolerant joins.

Spark chooses broadcast joins from size estimates, which are far too low for compressed text and exploded data.
These joins use explicit hints instead: a side is broadcast only if its measured size is small, and is shuffled
otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, equal_null, octet_length

from casemill.sources.scratch import materialize

_BYTES_PER_VALUE = 16


class Lookup:
    """A join side with a measured size, broadcast if it fits within Spark's broadcast threshold.

    Measuring scans ``rows``, which should be materialized or cheap to compute. Use it where a broadcast may avoid
    shuffling a large table. ``max_broadcast_bytes`` raises the threshold for joins with especially costly shuffles,
    unless broadcasting is disabled.
    """

    def __init__(self, rows: DataFrame, max_broadcast_bytes: int = 0):
        row_text = concat_ws(
            "", *(col(column).cast("string") for column in rows.columns)
        )
        size_bytes = (
            rows.agg(
                F.sum(octet_length(row_text) + _BYTES_PER_VALUE * len(rows.columns))
            ).first()[0]
            or 0
        )
        threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        self.rows = rows
        self.size = size_bytes
        self.is_empty = size_bytes == 0
        self.may_broadcast = threshold >= 0
        self.is_small = self.may_broadcast and size_bytes <= max(
            threshold, max_broadcast_bytes
        )

    @classmethod
    def store(cls, rows: DataFrame, max_broadcast_bytes: int = 0) -> "Lookup":
        """Materialize ``rows`` to scratch storage and measure the result."""
        return cls(materialize(rows), max_broadcast_bytes)


def null_safe_join(
    left: DataFrame, right: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Tolerates arbitrary key skew in ``left``.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle. A plain
    equi-join to an aggregate inherits its partitioning and sends the whole key to one task, whereas null-safe
    keys always force a new shuffle.
    """
    right_df, is_small = (
        (right.rows, right.is_small) if isinstance(right, Lookup) else (right, False)
    )
    if how in ("semi", "anti") and not is_small:
        # Skewed partitions can only be split on the left side of these joins, so deduplicate the right first.
        right_df = right_df.select(*keys).distinct()
    renames = {key: f"_right_{key}" for key in keys}
    right_df = right_df.withColumnsRenamed(renames).hint(
        "broadcast" if is_small else "merge"
    )
    conditions = [equal_null(key, right_key) for key, right_key in renames.items()]
    return left.join(right_df, conditions, how).drop(*renames.values())


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join DataFrames with unique keys. There is no key skew, so existing partitioning is reused."""
    return left.join(right.hint("merge"), list(keys), how)
