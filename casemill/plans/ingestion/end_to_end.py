"""End-to-end jobs that build the unique cases from raw release files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit

from casemill.operators import conform, dedup, releases
from casemill.operators.cleaners import Cleaners, cleaning_signature
from casemill.operators.harmonize import union_eras_distinct, union_by_name
from casemill.operators.joins import null_safe_join
from casemill.plans.deduplication.stages import store_unique_cases
from casemill.plans.ingestion.normalize import (
    COMBINED_CSV,
    load_csv,
    store_combined_csv,
)
from casemill.schemas import ERAS, FINGERPRINT, REPORT_KEY
from casemill.sources.progress import ResumableRun
from casemill.sources.tables import InputTables, Tables
from casemill.sources.warehouse import Warehouse


def parse_raw_report_tables(
    inputs: Tables, *extra_subjects: str
) -> conform.ParsedRelease:
    """Parse the deduplication input tables, plus ``extra_subjects``, directly from the release files."""
    lines = conform.filter_files(
        inputs["release_lines"], [*dedup.SUBJECTS_READ, *extra_subjects]
    )
    return conform.ParsedRelease(lines, country_code=inputs["country_code"])


def deduplicate_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate extracted files into unique cases with their fingerprint columns, without loading tables first."""
    tables = parse_raw_report_tables(InputTables(spark, data_dir))
    unique_cases = dedup.dedup_by_fingerprint(
        dedup.latest_reports(tables, shorten=False)
    )
    stored = Warehouse(spark, out_dir).replace_tables(
        unique_raw_case=dedup.project_report_key(unique_cases, *FINGERPRINT),
        quarantine=conform.malformed(tables.parsed),
    )
    return stored["unique_raw_case"]


def _store_combined_details(warehouse: Warehouse) -> None:
    warehouse.replace_tables(
        all_drug=union_eras_distinct(warehouse, "drug"),
        all_outc=union_eras_distinct(warehouse, "outc"),
    )


def _cases_with_detail_counts(warehouse: Warehouse) -> DataFrame:
    count_sources = {"drug_rows": "all_drug", "outcome_rows": "all_outc"}
    details = union_by_name(
        warehouse[table].withColumn(name, lit(1))
        for name, table in count_sources.items()
    )
    counts = (
        details.withColumns(dedup.detail_join_key())
        .filter(isnotnull("report_id"))
        .groupBy(*REPORT_KEY)
        .agg(*(count(name).alias(name) for name in count_sources))
    )
    cases = warehouse["unique_all_case"].withColumns(dedup.detail_join_key())
    return null_safe_join(cases, counts, REPORT_KEY, "left").drop(*REPORT_KEY).fillna(0)


def rebuild_from_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cleaners: Cleaners = None
) -> DataFrame:
    """Rebuild all tables from the saved archives: unpack, normalize, load, deduplicate and combine.

    Returns the unique cases with their drug and outcome row counts. An interrupted run resumes from the first
    unfinished stage when restarted with the same ``out_dir``, input and ``cleaners``. If the previous run finished,
    or any of these changed, every table is replaced.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    archives = releases.saved_archives(inputs["downloads"], *ERAS)
    countries = inputs["country_code"]

    def unpack() -> None:
        blocks = warehouse.replace_table(
            "extracted_text", releases.inflate_reports(archives)
        )
        warehouse.write_table(
            "unreadable_archives", releases.unreadable_archives(blocks)
        )

    def normalize() -> None:
        blocks = releases.latest_issue_only(
            releases.without_damaged_text(warehouse["extracted_text"])
        )
        store_combined_csv(releases.extracted_lines(blocks), warehouse, cleaners)

    def deduplicate() -> None:
        loaded = {table: warehouse[table] for table in dedup.TABLES_READ}
        store_unique_cases({**loaded, "country_code": countries}, warehouse)

    signature = inputs.signature("downloads", "country_code") + cleaning_signature(
        cleaners
    )
    run = ResumableRun(warehouse, "rebuild", signature)
    run.stage("unpack", unpack)
    run.stage("normalize", normalize)
    run.stage("load", lambda: load_csv(warehouse, COMBINED_CSV, ERAS, warehouse))
    run.stage("deduplicate", deduplicate)
    run.stage("combine", lambda: _store_combined_details(warehouse))
    run.finish()
    return _cases_with_detail_counts(warehouse)
