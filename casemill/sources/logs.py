"""Append-only warehouse tables for incremental batch writes.

Each batch adds one part, which is immutable once committed. A job that derives each part from the parts of
earlier batches is therefore idempotent and can retry a batch after failing at any point: committed parts
are reused, missing ones are written, and nothing is double-counted.

Tiered compaction merges every eight parts into one (a "fold"), every eight of those into one, and so on, so the
number of parts to read grows logarithmically with the number of batches. Batch 0, the initial load, is never rewritten.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import first_per_key
from casemill.sources.filesystem import escape_glob
from casemill.sources.scratch import materialize
from casemill.sources.warehouse import COMMIT_FILE, Warehouse

BATCH = "batch"
DELETED = "deleted"
PARTS_PER_FOLD = 8

# Broadcast threshold for a batch's keys. Broadcasting avoids shuffling the stored table.
BATCH_KEY_BYTES = 64 << 20

# Above the threshold, the keys are broadcast as a bounded-size Bloom filter of 64-bit words.
MAX_FILTER_WORDS = 1 << 20
_KEY_BYTES_PER_WORD = 256

# A DataFrame, or a factory that is called only if the batch has not been committed yet.
Rows = DataFrame | Callable[[], DataFrame]


def _apply_bloom_filter(stored_rows: DataFrame, batch_keys: Lookup) -> DataFrame:
    """Filter ``stored_rows`` with a Bloom filter built from ``batch_keys``. No-op if broadcasting is disabled."""
    if not batch_keys.may_broadcast:
        return stored_rows
    key_hash = xxhash64(*batch_keys.rows.columns)
    word_index = pmod(
        key_hash, lit(min(batch_keys.size // _KEY_BYTES_PER_WORD + 1, MAX_FILTER_WORDS))
    )
    one = lit(1).cast("bigint")
    bit_a, bit_b = (
        call_function("shiftleft", one, shiftright(key_hash, shift).cast("int"))
        for shift in (40, 52)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = materialize(
        batch_keys.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    return stored_rows.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def filter_by_batch_keys(
    stored_rows: DataFrame,
    batch_rows: DataFrame,
    keys: Sequence[str],
    exactly: bool = True,
) -> DataFrame:
    """Semi-join ``stored_rows`` to ``batch_rows`` on ``keys``. Materialize ``batch_rows`` first so its size is known.

    ``stored_rows`` is filtered during the scan. Large batches use a Bloom filter, followed by a shuffle join to remove
    false positives. Callers that join on the keys anyway can pass ``exactly=False`` to skip that shuffle.
    """
    batch_keys = Lookup(batch_rows.select(*keys), BATCH_KEY_BYTES)
    # The key types must match, since equal values of different types can hash differently.
    if (
        not batch_keys.is_small
        and stored_rows.select(*keys).dtypes == batch_keys.rows.dtypes
    ):
        stored_rows = _apply_bloom_filter(stored_rows, batch_keys)
        if not exactly:
            return stored_rows
    return null_safe_join(stored_rows, batch_keys, keys, "semi")


class BatchLog:
    """An append-only table. Each stored row has its batch ID in the ``batch`` column."""

    _FOLD = "fold"

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._name = name

    def _part(self, batch_id: int) -> str:
        return f"{self._name}/batch-{batch_id:08d}"

    def _versions(self) -> dict[range, str]:
        """Map the batch range of each part, compacted or not, to its current warehouse-relative directory."""
        versions = {}
        for commit_path in self._warehouse.folder.glob(
            f"{self._name}/*/v*/{COMMIT_FILE}"
        ):
            if match := re.fullmatch(
                rf"batch-(\d+)|{self._FOLD}-(\d+)-(\d+)", commit_path.split("/")[-3]
            ):
                bounds = [int(group) for group in match.groups() if group]
                versions[range(bounds[0], bounds[-1] + 1)] = commit_path.removesuffix(
                    f"/{COMMIT_FILE}"
                )
        return versions

    def _fewest_parts(self, first: int = 0, before: int | None = None) -> list[str]:
        selected_paths, versions = [], self._versions()
        for batch_range in sorted(
            versions, key=lambda batch_range: (batch_range.start, -batch_range.stop)
        ):
            if batch_range.start >= first and (
                before is None or batch_range.stop <= before
            ):
                selected_paths.append(versions[batch_range])
                first = batch_range.stop
        return selected_paths

    def _read(self, versions: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(
            self._warehouse.description(versions[-1].rpartition("/")[0])["schema"]
        )
        paths = (
            escape_glob(f"{self._warehouse.folder.path}/{version}")
            for version in versions
        )
        return self._warehouse.spark.read.schema(schema).parquet(*paths)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return rows

    def _fold_up_to(self, batch_id: int) -> None:
        span = 1
        while batch_id and batch_id % (span * PARTS_PER_FOLD) == 0:
            span *= PARTS_PER_FOLD
        compacted_part = (
            f"{self._name}/{self._FOLD}-{batch_id - span + 1:08d}-{batch_id:08d}"
        )
        if span > 1 and compacted_part not in self._warehouse:
            self._warehouse.replace_table(
                compacted_part,
                self._folded(
                    self._read(self._fewest_parts(batch_id - span + 1, batch_id + 1))
                ),
            )

    def batches(self) -> list[int]:
        return sorted(set().union(*self._versions()))

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, excluding those needed to replay the last batch."""
        last_batch = max(self.batches(), default=0)
        retained = {
            *self._fewest_parts(),
            *self._fewest_parts(before=last_batch),
            *self._fewest_parts(first=last_batch),
        }
        return [
            f"{self._warehouse.folder.path}/{path}"
            for path in self._versions().values()
            if path not in retained
        ]

    def append(self, batch_id: int, rows: Rows) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if self._part(batch_id) in self._warehouse:
            stored_rows = self._warehouse[self._part(batch_id)]
        else:
            batch_rows = _resolve_rows(rows).withColumn(
                BATCH, lit(batch_id).cast("bigint")
            )
            stored_rows = self._warehouse.replace_table(
                self._part(batch_id), batch_rows
            )
        self._fold_up_to(batch_id)
        return stored_rows.drop(BATCH)

    def unseen(
        self, batch_id: int, rows: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the distinct rows not in earlier batches, matching on ``keys``, which must uniquely identify a row."""
        keys = keys or rows.columns
        existing_rows = self.read(before=batch_id)
        if existing_rows is None:
            return rows.distinct()
        distinct_rows = materialize(rows.distinct())
        return null_safe_join(
            distinct_rows,
            filter_by_batch_keys(existing_rows, distinct_rows, keys),
            keys,
            "anti",
        )

    def append_unseen(
        self, batch_id: int, rows: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Deduplicate ``rows`` with :meth:`unseen` and append the result."""
        return self.append(batch_id, lambda: self.unseen(batch_id, rows, keys))

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read all batches, or only those with an ID below ``before``. Return None if there are none."""
        versions = self._fewest_parts(before=before)
        return self._read(versions) if versions else None


def _resolve_rows(rows: Rows) -> DataFrame:
    return rows if isinstance(rows, DataFrame) else rows()


class KeyedLog(BatchLog):
    """A table with one row per key. Each batch upserts its rows; rows flagged ``deleted`` are tombstones.

    Compaction keeps only the latest row per key. Open it as a :class:`BatchLog` to read the full change history.
    """

    _FOLD = "latest"

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        super().__init__(warehouse, name)
        self._keys = list(keys)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self._keys, [desc(BATCH)])

    def current(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the latest snapshot, or the snapshot preceding batch ``before``.

        If given, ``among`` restricts the result to its keys and should be materialized.
        """
        rows = self.read(before)
        if rows is None:
            return None
        latest = self._folded(
            rows if among is None else filter_by_batch_keys(rows, among, self._keys)
        ).drop(BATCH)
        return (
            latest.filter(~col(DELETED)).drop(DELETED)
            if DELETED in latest.columns
            else latest
        )

    def add_counts(self, batch_id: int, deltas: DataFrame) -> None:
        """Add ``deltas`` to the counts in the non-key columns. Keys whose counts are all 0 are deleted."""
        count_columns = [
            column for column in deltas.columns if column not in self._keys
        ]
        deltas = materialize(deltas)
        previous_totals = self.current(before=batch_id, among=deltas)
        combined = (
            deltas if previous_totals is None else deltas.unionByName(previous_totals)
        )
        totals = combined.groupBy(*self._keys).agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )
        self.append(
            batch_id,
            totals.withColumn(
                DELETED, sum(F.abs(column) for column in count_columns) == 0
            ),
        )
