"""Deduplication diagnostics: incomplete cases, ambiguous imputations and low-confidence merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, isnotnull, isnull

from casemill.functions.text import clean_name, concat_matching_names
from casemill.operators import dedup
from casemill.operators.harmonize import harmonize_reports
from casemill.operators.impute import (
    filter_incomplete,
    impute_single_missing,
    get_donor_values,
)
from casemill.operators.joins import null_safe_join
from casemill.operators.precedence import precedence_order
from casemill.schemas import DEMOGRAPHICS, FINGERPRINT
from casemill.session import run_concurrently
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables


def incomplete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases excluded from exact matching, with the fields still missing after imputation."""
    required = ["caseid", *FINGERPRINT]
    cases = filter_incomplete(
        dedup.latest_reports(InputTables(spark, data_dir)), required
    )
    flagged = cases.withColumn(
        "missing_fields",
        concat_matching_names({field: isnull(field) for field in required}),
    )
    return dedup.project_report_key(flagged, "missing_fields")


def imputation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose imputed value is ambiguous because the case's complete reports have conflicting values."""
    reports = harmonize_reports(InputTables(spark, data_dir))
    join_keys = ["caseid", *DEMOGRAPHICS]
    conflicts = (
        get_donor_values(reports)
        .distinct()
        .groupBy(*join_keys, "field_name")
        .agg(
            F.max("default_value").alias("filled_value"),
            F.min("default_value").alias("least_value"),
            count("*").alias("values_offered"),
        )
        .filter(col("values_offered") > 1)
    )
    imputed = null_safe_join(reports, conflicts, join_keys).withColumn(
        "report_id", dedup.era_report_id()
    )
    return imputed.select(
        "era", "report_id", "caseid", *conflicts.columns[len(join_keys) :]
    ).distinct()


def doubtful_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged cases that matched their canonical case on an imputed value or on ages in different units.

    Matching ignores the age unit, so a 6-month-old can be merged with a 6-year-old.
    """
    tables = InputTables(spark, data_dir)
    # Break remaining ties by preferring reported values over imputed ones.
    order = [
        *precedence_order(),
        asc_nulls_first("imputed_field_name"),
        desc("age_unit"),
    ]
    reports = harmonize_reports(tables, "age_cod").withColumn(
        "age_unit", clean_name("age_cod")
    )
    latest, names = run_concurrently(
        spark,
        lambda: impute_single_missing(
            reports,
            then=lambda imputed: dedup.top_report_per_case(imputed, order=order),
        ),
        lambda: dedup.collect_report_names(tables, shorten=True),
    )
    cases = materialize(
        dedup.join_names(latest, names).withColumnRenamed(
            "imputed_field_name", "imputed_field"
        )
    )

    audit_cols = ("caseid", "imputed_field", "age_unit")
    merged = (
        dedup.with_canonical_case(cases)
        .filter(~col("is_kept"))
        .select(*audit_cols, "kept_caseid")
    )
    canonical = cases.select(
        *(col(column).alias(f"kept_{column}") for column in audit_cols)
    )
    is_imputed = isnotnull("imputed_field") | isnotnull("kept_imputed_field")
    return null_safe_join(merged, canonical, ["kept_caseid"]).filter(
        is_imputed | (col("age_unit") != col("kept_age_unit"))
    )
