"""Incremental drug-reaction pair counts based on each case's latest report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from casemill.operators.harmonize import select_era_rows, union_by_name
from casemill.operators.joins import null_safe_join
from casemill.operators.names import aggregate_names, union_name_rows
from casemill.operators.skew import co_occurrences
from casemill.schemas import CURRENT
from casemill.sources.logs import BatchLog, KeyedLog, filter_by_batch_keys
from casemill.sources.scratch import materialize
from casemill.sources.warehouse import Warehouse
from casemill.streaming.landing import (
    StreamingInputTables,
    process_available_batches,
    stored,
)

SET_COLUMNS = ("drugs", "reactions")


class _PairCounter:
    """Tracks each case's contribution to the counts so that a later batch can retract and recompute it."""

    def __init__(self, warehouse: Warehouse):
        self._received = BatchLog(warehouse, "pair_count_rows")
        self._counted = KeyedLog(warehouse, "pair_count_cases", ["caseid"])
        self.counts = KeyedLog(
            warehouse, "live_drug_reaction_counts", ["drug", "reaction"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rows = self._received.append(batch_id, batch_df)
        cases = self._counted.append(
            batch_id, lambda: self._affected_cases(batch_id, new_rows)
        )
        signed_cases = [cases.withColumn("sign", lit(1))]
        if (
            retractions := self._counted.current(before=batch_id, among=cases)
        ) is not None:
            signed_cases.append(materialize(retractions).withColumn("sign", lit(-1)))
        pairs = co_occurrences(
            union_by_name(signed_cases), "sign", drug="drugs", reaction="reactions"
        )
        deltas = pairs.groupBy("drug", "reaction").agg(F.sum("sign").alias("cases"))
        self.counts.add_counts(batch_id, deltas.filter(col("cases") != 0))

    def _affected_cases(self, batch_id: int, new_rows: DataFrame) -> DataFrame:
        """Return the updated state of cases that received a new report or new drug or reaction names."""
        is_report = isnotnull("caseid")
        reports = new_rows.filter(is_report).select("caseid", "report_id")
        if (counted_cases := self._counted.read(before=batch_id)) is not None:
            cases_with_new_names = filter_by_batch_keys(
                counted_cases, new_rows.filter(~is_report), ["report_id"]
            )
            case_ids = materialize(
                reports.select("caseid").union(cases_with_new_names.select("caseid"))
            )
            reports = reports.union(
                self._counted.current(before=batch_id, among=case_ids).select(
                    *reports.columns
                )
            )
        latest = materialize(
            reports.groupBy("caseid").agg(F.max("report_id").alias("report_id"))
        )

        names = filter_by_batch_keys(
            self._received.read(before=batch_id + 1).filter(~is_report),
            latest,
            ["report_id"],
        )
        return null_safe_join(
            latest,
            aggregate_names(names, SET_COLUMNS, ["report_id"]),
            ["report_id"],
            "left",
        )


def stream_drug_reaction_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain case counts per drug-reaction pair, retracting a report's pairs when it is superseded.

    Each case is counted using its highest ``primaryid``. Detail rows may arrive before or after their report.
    """
    sources = StreamingInputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    reports = select_era_rows(sources, "demo", CURRENT, "caseid").filter(
        isnotnull("caseid")
    )
    stream_df = (
        union_by_name([reports, union_name_rows(sources, SET_COLUMNS, eras=[CURRENT])])
        .filter(isnotnull("report_id"))
        .drop("era")
    )
    counter = _PairCounter(warehouse)
    process_available_batches(
        stream_df, warehouse, "drug_reaction_counts", counter.apply
    )
    return stored(counter.counts.current())
