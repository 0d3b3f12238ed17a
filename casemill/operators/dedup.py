"""Deduplicate reports into unique cases: keep the top-ranked report per case, then one case per fingerprint."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnotnull, isnull, when

from casemill.functions.text import all_not_null, row_digest
from casemill.operators.harmonize import harmonize_reports
from casemill.operators.impute import impute_single_missing
from casemill.operators.joins import null_safe_join
from casemill.operators.keyed import first_per_key
from casemill.operators.names import (
    LIST_SOURCE_COLUMNS,
    aggregate_names,
    union_name_rows,
)
from casemill.operators.precedence import precedence_order, precedence_struct
from casemill.schemas import (
    CURRENT,
    ERAS,
    FINGERPRINT,
    LEGACY,
    NAME_LISTS,
    REPORT_KEY,
    table_name,
)
from casemill.session import run_concurrently
from casemill.sources.tables import Tables

SUBJECTS_READ = ("demo", "drug", "reac")
TABLES_READ = tuple(
    table_name(subject, era) for era in ERAS for subject in SUBJECTS_READ
)

CASE_IDS = ("caseid", "primaryid", "isr")


def era_report_id() -> Column:
    """Return a harmonized report's id within its era: ``primaryid`` if current, otherwise ``isr``."""
    return when(col("era") == CURRENT, col("primaryid")).otherwise(col("isr"))


def published_primaryid() -> Column:
    """Return ``primaryid`` for output, or null when ``isr`` is set, to hide the synthetic ids of legacy reports."""
    return when(isnull("isr"), col("primaryid"))


def project_report_key(cases: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the published ``caseid``, ``primaryid`` and ``isr``, followed by ``extra_columns``."""
    return cases.select(
        "caseid", published_primaryid().alias("primaryid"), "isr", *extra_columns
    )


def detail_join_key() -> dict[str, Column]:
    """Derive the join key for a case's detail rows (``report_id`` and ``era``) from its published ids."""
    return {
        "report_id": coalesce("isr", "primaryid"),
        "era": when(isnull("isr"), CURRENT).otherwise(LEGACY),
    }


def get_name_rows_with_id(
    tables: Tables, name_columns: Sequence[str] = NAME_LISTS, *extra_columns: str
) -> DataFrame:
    """Return the rows of :func:`~casemill.operators.names.union_name_rows` that have a ``report_id`` to join on."""
    return union_name_rows(tables, name_columns, *extra_columns).filter(
        isnotnull("report_id")
    )


def collect_report_names(
    tables: Tables, name_columns: Sequence[str] = NAME_LISTS, **options
) -> DataFrame:
    """Aggregate the lists and sets in ``name_columns`` per report id, passing ``options`` to ``aggregate_names``."""
    return aggregate_names(
        get_name_rows_with_id(tables, name_columns), name_columns, **options
    )


def join_names(
    reports: DataFrame, names: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Left-join the lists and sets in ``names`` to harmonized reports. Missing lists are null, missing sets empty.

    Sets are keyed by :func:`detail_join_key` and lists by the report's own id. The keys differ only for a legacy
    report without an ``isr``, which has no lists, so a single join covers both.
    """
    join_keys = {f"_{name}": value for name, value in detail_join_key().items()}
    name_columns = [
        column for column in names.columns if column not in (*REPORT_KEY, *also_on)
    ]
    names = names.withColumnsRenamed({name: f"_{name}" for name in REPORT_KEY})
    has_id = era_report_id().isNotNull()
    return null_safe_join(
        reports.withColumns(join_keys), names, [*join_keys, *also_on], "left"
    ).select(
        *reports.columns,
        *(
            (
                when(has_id, col(name))
                if name in LIST_SOURCE_COLUMNS
                else coalesce(name, array())
            ).alias(name)
            for name in name_columns
        ),
    )


def top_report_per_case(
    reports: DataFrame,
    keys: Sequence[str] = ("caseid",),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the top-ranked report for each case. All reports with a null case id are treated as one case."""
    return first_per_key(reports, keys, order or precedence_order())


def top_imputed_report(
    reports: DataFrame, keys: Sequence[str] = ("caseid",)
) -> DataFrame:
    """Impute missing demographics and return the top-ranked report for each case, in a single shuffle."""
    top_reports = impute_single_missing(
        reports, keys, then=lambda imputed: top_report_per_case(imputed, keys)
    )
    return top_reports.drop("imputed_field_name")


def build_cases_with_names(
    reports: DataFrame, names: DataFrame, *set_columns: str, shorten: bool = True
) -> DataFrame:
    """Return each case's top-ranked harmonized report with its lists and ``set_columns``, aggregated from ``names``.

    Lists are joined only to the top-ranked reports and are shortened by default.
    """
    top_reports, aggregated_names = run_concurrently(
        reports.sparkSession,
        lambda: top_imputed_report(reports),
        lambda: aggregate_names(names, [*NAME_LISTS, *set_columns], shorten=shorten),
    )
    return join_names(top_reports, aggregated_names)


def latest_reports(
    tables: Tables, *set_columns: str, shorten: bool = True
) -> DataFrame:
    """Apply :func:`build_cases_with_names` to the report tables of both eras."""
    names = get_name_rows_with_id(tables, [*NAME_LISTS, *set_columns])
    return build_cases_with_names(
        harmonize_reports(tables), names, *set_columns, shorten=shorten
    )


def is_complete() -> Column:
    """Check that ``caseid`` and all fingerprint columns are non-null, as required for deduplication."""
    return all_not_null(["caseid", *FINGERPRINT])


def match_key() -> Column:
    """Return a key that two cases share if and only if they are duplicates. Incomplete cases get a unique key."""
    return when(is_complete(), row_digest(*FINGERPRINT)).otherwise(row_digest("caseid"))


def dedup_by_fingerprint(
    top_reports: DataFrame, order: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the top-ranked complete case per fingerprint and all incomplete cases. Expects one row per case."""
    keyed = top_reports.withColumn("_match", match_key())
    return first_per_key(keyed, ["_match"], order or precedence_order()).drop("_match")


def with_canonical_case(top_reports: DataFrame) -> DataFrame:
    """Add ``group_size``, ``is_kept`` and the ids of its duplicate group's canonical case to each case.

    ``top_reports`` is scanned twice, so it should be materialized first.
    """
    cases = top_reports.withColumn("_group", match_key())
    groups = cases.groupBy("_group").agg(
        F.max(precedence_struct()).alias("top"), count("*").alias("group_size")
    )
    canonical_cases = project_report_key(
        groups.select("_group", "group_size", "top.*"), "_group", "group_size"
    )
    canonical_cases = canonical_cases.withColumnsRenamed(
        {column: f"kept_{column}" for column in CASE_IDS}
    )
    is_canonical = col("caseid").eqNullSafe(col("kept_caseid"))
    return (
        null_safe_join(cases, canonical_cases, ["_group"])
        .withColumn("is_kept", is_canonical)
        .drop("_group")
    )


def unique_cases(tables: Tables, *set_columns: str) -> DataFrame:
    """Return the top-ranked harmonized report of each unique case, with ``set_columns`` such as ``"drugs"``."""
    return dedup_by_fingerprint(latest_reports(tables, *set_columns)).drop(*NAME_LISTS)


def join_case_details(
    cases: DataFrame, details: DataFrame, *case_columns: str
) -> DataFrame:
    """Join ``details`` to ``cases`` on ``report_id`` and ``era``, returning each detail row once per matching case."""
    join_keys = [value.alias(name) for name, value in detail_join_key().items()]
    return null_safe_join(
        details.filter(isnotnull("report_id")),
        cases.select(*join_keys, *case_columns),
        REPORT_KEY,
    )
