"""Incremental merges of newly delivered files into stored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull, lit

from casemill.functions.text import fold_case
from casemill.operators import conform, dedup
from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import Lookup, null_safe_join, join_one_to_one
from casemill.operators.keyed import first_per_key
from casemill.plans.maintenance.case_store import UniqueCaseStore, union_report_rows
from casemill.schemas import CURRENT, REPORT_COLUMNS
from casemill.session import run_concurrently
from casemill.sources.logs import BATCH_KEY_BYTES, BatchLog
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables, Tables
from casemill.sources.warehouse import Warehouse


def _latest_file_first() -> list[Column]:
    return [fold_case("file_name").desc(), desc("file_name")]


def _merge_files(
    inputs: Tables,
    warehouse: Warehouse,
    table: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite ``table`` with ``merge(target, incoming)``. The first run initializes it from the input table."""
    columns = REPORT_COLUMNS[table]

    def get_or_create_target() -> DataFrame:
        if table in warehouse:
            return warehouse[table]
        return warehouse.replace_table(table, inputs[table].select(*columns))

    lines = conform.filter_files(inputs["release_lines"], [table], CURRENT)
    target, parsed = run_concurrently(
        warehouse.spark,
        get_or_create_target,
        lambda: materialize(conform.parse_lines(lines)),
    )
    records = conform.table_rows(parsed, table, "file_name", "line_no")
    has_id = isnotnull("primaryid")
    results = {
        table: merge(target.select(*columns), records.filter(has_id)),
        f"{table}_quarantine": conform.malformed(parsed),
        f"{table}_without_id": records.filter(~has_id),
    }
    return warehouse.replace_tables(**results)[table]


def upsert_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming reports into the stored ``demo``. The latest record for an id replaces its existing rows.

    ``action`` indicates whether a row was ``kept``, ``updated`` or ``inserted`` by this merge.
    """

    def merge(target: DataFrame, incoming: DataFrame) -> DataFrame:
        latest = first_per_key(
            incoming, ["primaryid"], [*_latest_file_first(), desc("line_no")]
        )
        incoming_ids = Lookup(incoming.select("primaryid"))
        updated = null_safe_join(target, incoming_ids, ["primaryid"], "semi").select(
            "primaryid", lit("updated").alias("action")
        )
        unchanged = null_safe_join(
            target, incoming_ids, ["primaryid"], "anti"
        ).withColumn("action", lit("kept"))
        upserts = join_one_to_one(
            latest, updated.distinct(), ["primaryid"], "left"
        ).fillna({"action": "inserted"})
        return unchanged.unionByName(upserts.select(*unchanged.columns))

    return _merge_files(
        InputTables(spark, data_dir), Warehouse(spark, out_dir), "demo", merge
    )


def replace_report_drugs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming drug rows into the stored ``drug`` at report level, to avoid duplicating drug lists.

    All rows of a report are replaced by those from the latest file containing it, recorded in ``source_file``.
    """

    def merge(target: DataFrame, incoming: DataFrame) -> DataFrame:
        report_files = incoming.select("primaryid", "file_name")
        latest_files = Lookup.store(
            first_per_key(report_files, ["primaryid"], _latest_file_first())
        )
        upserts = null_safe_join(
            incoming, latest_files, ["primaryid", "file_name"], "semi"
        ).drop("line_no")
        unchanged = null_safe_join(target, latest_files, ["primaryid"], "anti")
        return union_by_name(
            [unchanged, upserts.withColumnRenamed("file_name", "source_file")]
        )

    return _merge_files(
        InputTables(spark, data_dir), Warehouse(spark, out_dir), "drug", merge
    )


def update_unique_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed release files to the stored unique cases and return the changes.

    The first run initializes the store from the input tables. A case is ``added`` if it is new, ``replaced``
    if another report now represents it, ``merged`` if it became a duplicate and ``revived`` if it no longer is one.

    A file is marked as applied only after its lines are stored. After an interruption, the next run completes the
    interrupted batch from those lines, then processes any new files, and returns the combined changes of both batches.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store = UniqueCaseStore(warehouse, "updated_unique_case")
    applied_lines = BatchLog(warehouse, "applied_lines")
    applied_files = BatchLog(warehouse, "applied_files")

    def parse_new_files(batch_id: int) -> DataFrame:
        lines = conform.filter_files(inputs["release_lines"], dedup.SUBJECTS_READ)
        if (applied := applied_files.read(before=batch_id)) is not None:
            lines = null_safe_join(
                lines, Lookup(applied, BATCH_KEY_BYTES), conform.FILE_KEY, "anti"
            )
        return conform.parse_lines(lines)

    def ingest_batch(batch_id: int) -> DataFrame:
        parsed = applied_lines.append(batch_id, lambda: parse_new_files(batch_id))
        applied_files.append(batch_id, parsed.select(*conform.FILE_KEY).distinct())
        BatchLog(warehouse, "update_quarantine").append(
            batch_id, conform.malformed(parsed)
        )
        tables = {
            table: conform.table_rows(parsed, table) for table in dedup.TABLES_READ
        }
        return union_report_rows({**tables, "country_code": inputs["country_code"]})

    start_batch = max(store.next_batch(), 1)
    was_interrupted = start_batch in applied_lines.batches()
    _, incoming = run_concurrently(
        spark,
        lambda: store.apply(0, lambda: union_report_rows(inputs)),
        lambda: ingest_batch(start_batch),
    )
    changes = store.apply(start_batch, incoming)
    if not was_interrupted:
        return changes
    store.apply(start_batch + 1, ingest_batch(start_batch + 1))
    return store.changes_since(start_batch)
