"""Combined and deduplicated drug, reaction and outcome tables, and the nested export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, count, isnotnull, when

from casemill.operators import dedup
from casemill.operators.harmonize import (
    select_both_eras,
    union_eras_distinct,
    union_eras,
)
from casemill.operators.joins import Lookup, null_safe_join
from casemill.plans.deduplication.profiles import load_cases
from casemill.schemas import DEMOGRAPHICS, OUTCOMES, REPORT_KEY
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse


def all_drug(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the drug tables of both eras by column name and store the distinct rows."""
    drugs = union_eras_distinct(InputTables(spark, data_dir), "drug")
    return Warehouse(spark, out_dir).replace_table("all_drug", drugs)


def all_outc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the outcome tables of both eras by column name and store the distinct rows."""
    outcomes = union_eras_distinct(InputTables(spark, data_dir), "outc")
    return Warehouse(spark, out_dir).replace_table("all_outc", outcomes)


def surviving_drugs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the ``all_drug`` rows that belong to a unique case, excluding superseded and duplicate reports."""
    tables = InputTables(spark, data_dir)
    drugs = (
        union_eras(tables, "drug")
        .withColumns(dedup.detail_join_key())
        .filter(isnotnull("report_id"))
    )
    report_keys = (
        load_cases(tables).withColumns(dedup.detail_join_key()).select(*REPORT_KEY)
    )
    case_drugs = (
        null_safe_join(drugs, Lookup.store(report_keys), REPORT_KEY, "semi")
        .drop(*REPORT_KEY)
        .distinct()
    )
    return Warehouse(spark, out_dir).replace_table("unique_drug", case_drugs)


def surviving_reactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each unique case's raw reaction terms, with a row count per term."""
    tables = InputTables(spark, data_dir)
    reactions = select_both_eras(tables, "reac", "pt").dropna()
    term_counts = reactions.groupBy(*REPORT_KEY, "pt").agg(count("*").alias("mentions"))
    matched = dedup.join_case_details(load_cases(tables), term_counts, *dedup.CASE_IDS)
    case_reactions = dedup.project_report_key(matched, "pt", "mentions")
    return Warehouse(spark, out_dir).replace_table("unique_reac", case_reactions)


def case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flag per outcome and the most severe outcome code for each unique case."""
    has_outcome = {code: array_contains("outcomes", code) for code in OUTCOMES}
    return load_cases(InputTables(spark, data_dir), "outcomes").select(
        "caseid",
        *(has_outcome[code].alias(label) for code, label in OUTCOMES.items()),
        coalesce(*(when(has_outcome[code], code) for code in OUTCOMES)).alias(
            "worst_outcome"
        ),
    )


def export_case_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each unique case as one nested JSON line, partitioned by receipt year, and read the result back."""
    set_columns = ("drugs", "suspect_drugs", "reactions", "outcomes")
    receipt_date = col("fda_dt")
    year = when(receipt_date.rlike(r"\A[0-9]{4}"), receipt_date.substr(1, 4)).otherwise(
        "unknown"
    )
    cases = load_cases(InputTables(spark, data_dir), *set_columns)
    documents = cases.select(
        "caseid", "era", year.alias("receipt_year"), *DEMOGRAPHICS, *set_columns
    )
    return Warehouse(spark, out_dir).replace_table(
        "case_documents", documents, ["receipt_year"], "json"
    )
