"""Incremental maintenance of the unique cases as report rows arrive.

A new row can change the top-ranked report of only one case, or of the few that share its report id. That change
can affect only the cases that share the report's old or new fingerprint. Each batch scans the stored rows for
the affected cases, and shuffles, recomputes and writes only those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, struct, when

from casemill.operators import dedup
from casemill.operators.harmonize import REPORT_FIELDS, harmonize_reports, union_by_name
from casemill.operators.keyed import first_per_key
from casemill.operators.precedence import CASE_KEYS, precedence_order
from casemill.schemas import REPORT_KEY
from casemill.sources.logs import (
    BATCH,
    DELETED,
    BatchLog,
    KeyedLog,
    Rows,
    filter_by_batch_keys,
)
from casemill.sources.scratch import materialize
from casemill.sources.tables import Tables
from casemill.sources.warehouse import Warehouse


def union_report_rows(tables: Tables) -> DataFrame:
    """Union harmonized reports with their drug and reaction rows. Also supports streaming DataFrames."""
    reports = harmonize_reports(tables).withColumns(
        {"report_id": dedup.era_report_id(), "is_report": lit(True)}
    )
    names = dedup.get_name_rows_with_id(tables).withColumn("is_report", lit(False))
    return union_by_name([reports, names])


def _heads(reports: DataFrame, names: DataFrame) -> DataFrame:
    """Return the ranking columns and match key of each case's head (top-ranked report), with sign 1."""
    cases = dedup.build_cases_with_names(reports.select(*REPORT_FIELDS), names)
    return cases.select(
        *CASE_KEYS, dedup.match_key().alias("match"), lit(1).alias("sign")
    )


def _changed_cases(heads: DataFrame, batch_id: int) -> DataFrame:
    """Diff the canonical cases before ``batch_id`` against the latest state, using the signed ``heads`` rows."""
    signs = {"old": when(col(BATCH) < batch_id, col("sign")), "new": col("sign")}
    active_flags = heads.groupBy("match", *CASE_KEYS).agg(
        *((F.sum(sign) > 0).alias(side) for side, sign in signs.items())
    )
    active_heads = active_flags.unpivot(
        ["match", *CASE_KEYS], list(signs), "side", "stands"
    ).filter("stands")
    canonical_cases = first_per_key(
        active_heads, ["match", "side"], precedence_order(CASE_KEYS)
    )
    known_cases = heads.filter(col(BATCH) < batch_id).select(
        "caseid", lit(True).alias("known")
    )

    report_id_aggs = [
        F.max(when(col("side") == side, struct("primaryid", "isr"))).alias(side)
        for side in signs
    ]
    old, new = col("old"), col("new")
    change_type = (
        when(new.isNull(), "merged")
        .when(old.isNotNull(), "replaced")
        .when(col("known"), "revived")
        .otherwise("added")
    )
    return (
        union_by_name([dedup.project_report_key(canonical_cases, "side"), known_cases])
        .groupBy("caseid")
        .agg(*report_id_aggs, bool_or("known").alias("known"))
        .filter(~old.eqNullSafe(new))
        .select(
            "caseid",
            change_type.alias("change_type"),
            *(
                col(side)[column].alias(f"{side}_{column}")
                for side in signs
                for column in ("primaryid", "isr")
            ),
        )
    )


class UniqueCaseStore:
    """Stores the unique cases, their change log and the state for incremental updates under ``name``.

    The ``heads`` log gets a row with sign 1 when a report becomes its case's top-ranked report under a fingerprint,
    and the same row with sign -1 when it is retracted. A fingerprint's rows therefore record its full history.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._received = BatchLog(warehouse, f"{name}/received")
        self._heads = BatchLog(warehouse, f"{name}/heads")
        self.change_log = KeyedLog(warehouse, f"{name}/changes", ["caseid"])

    def cases(self) -> DataFrame | None:
        """Return the current unique cases from each case's latest change, or None before the first batch."""
        latest = self.change_log.current()
        return (
            None
            if latest is None
            else latest.select("caseid", "new_primaryid", "new_isr").toDF(
                *dedup.CASE_IDS
            )
        )

    def next_batch(self) -> int:
        """Return the id of the first batch that has not been fully applied."""
        return max(self.change_log.batches(), default=-1) + 1

    def apply(self, batch_id: int, rows: Rows) -> DataFrame:
        """Apply a batch of :func:`union_report_rows` output idempotently and return the resulting changes.

        The batch's inserts, updates and deletes take effect atomically when its change log entries are committed.
        """
        new_rows = self._received.append(batch_id, rows)
        self._heads.append(batch_id, lambda: self._moved_heads(batch_id, new_rows))
        is_deleted = col("change_type") == "merged"
        changes = self.change_log.append(
            batch_id,
            lambda: self.changes_since(batch_id).withColumn(DELETED, is_deleted),
        )
        return changes.drop(DELETED)

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the net changes from ``batch_id`` and all later batches."""
        heads = [self._heads.read().filter(col(BATCH) >= batch_id)]
        if (previous_heads := self._heads.read(before=batch_id)) is not None:
            heads.append(filter_by_batch_keys(previous_heads, heads[0], ["match"]))
        return _changed_cases(union_by_name(heads), batch_id)

    def _moved_heads(self, batch_id: int, new_rows: DataFrame) -> DataFrame:
        previous_heads = self._heads.read(before=batch_id)
        is_report = col("is_report")
        if previous_heads is None:
            return _heads(new_rows.filter(is_report), new_rows.filter(~is_report))
        history = self._received.read(before=batch_id).drop(BATCH)

        heads_by_report = previous_heads.withColumn("report_id", dedup.era_report_id())
        heads_with_new_names = filter_by_batch_keys(
            heads_by_report, new_rows.filter(~is_report), REPORT_KEY
        )
        affected_cases = materialize(
            union_by_name([heads_with_new_names, new_rows.filter(is_report)])
            .select("caseid")
            .distinct()
        )
        previous_reports = materialize(
            filter_by_batch_keys(history.filter(is_report), affected_cases, ["caseid"])
        )
        reports = previous_reports.unionByName(new_rows.filter(is_report))
        previous_names = materialize(
            filter_by_batch_keys(
                history.filter(~is_report), reports, REPORT_KEY, exactly=False
            )
        )
        names = previous_names.unionByName(new_rows.filter(~is_report))

        superseded_heads = filter_by_batch_keys(
            previous_heads.filter(col("sign") > 0), affected_cases, ["caseid"]
        )
        retractions = (
            first_per_key(superseded_heads, ["caseid"], [desc(BATCH)])
            .drop(BATCH)
            .withColumn("sign", lit(-1))
        )
        return _heads(reports, names).unionByName(retractions)
