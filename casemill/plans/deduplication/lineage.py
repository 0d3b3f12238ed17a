"""Deduplication lineage for cases and reports, and metrics on the duplicates removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from casemill.operators import dedup
from casemill.operators.harmonize import (
    select_both_eras,
    harmonize_reports,
    union_by_name,
)
from casemill.operators.impute import impute_single_missing
from casemill.operators.joins import null_safe_join, join_one_to_one
from casemill.operators.keyed import top_per_key
from casemill.schemas import ERAS, NAME_LISTS, REPORT_KEY, table_name
from casemill.session import run_concurrently
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables, Tables
from casemill.sources.warehouse import Warehouse

_IMPUTATION_COUNT_FIELDS = {
    "imputed_event_dt": "event_dt",
    "imputed_age": "age",
    "imputed_sex": "sex",
    "imputed_country": "reporter_country",
}


def _cases_with_kept_case(tables: Tables) -> DataFrame:
    return dedup.with_canonical_case(materialize(dedup.latest_reports(tables)))


def duplicate_case_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each case to its canonical case after exact matching. Incomplete cases map to themselves."""
    cases = _cases_with_kept_case(InputTables(spark, data_dir))
    return cases.select(
        "caseid",
        dedup.is_complete().alias("complete"),
        "kept_caseid",
        "group_size",
        "is_kept",
    )


def report_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each report's status (``kept``, ``superseded`` or ``merged``) and its canonical report."""
    tables = InputTables(spark, data_dir)
    latest = materialize(dedup.latest_reports(tables))
    canonical_id_cols = [f"kept_{column}" for column in dedup.CASE_IDS]
    cases = dedup.with_canonical_case(latest).select(
        "caseid",
        col("era").alias("top_era"),
        dedup.era_report_id().alias("top_id"),
        "is_kept",
        *canonical_id_cols,
    )
    is_latest = (col("era") == col("top_era")) & col("report_id").eqNullSafe(
        col("top_id")
    )
    status = (
        when(~is_latest, "superseded").when(col("is_kept"), "kept").otherwise("merged")
    )
    reports = null_safe_join(
        select_both_eras(tables, "demo", "caseid").distinct(), cases, ["caseid"]
    )
    output_tables = Warehouse(spark, out_dir).replace_tables(
        report_lineage=reports.select(
            "era", "report_id", "caseid", status.alias("fate"), *canonical_id_cols
        ),
        unique_all_case=dedup.project_report_key(dedup.dedup_by_fingerprint(latest)),
    )
    return output_tables["report_lineage"]


def deduplication_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports loaded, imputed and remaining after each deduplication stage, per era."""
    tables = InputTables(spark, data_dir)
    reports, names = run_concurrently(
        spark,
        lambda: materialize(
            impute_single_missing(
                harmonize_reports(tables), then=lambda imputed: imputed.distinct()
            )
        ),
        lambda: dedup.collect_report_names(tables, shorten=True),
    )
    latest = materialize(dedup.join_names(dedup.top_report_per_case(reports), names))

    row_count = count("*")
    imputed_counts = [
        count_if(col("imputed_field_name") == field).alias(name)
        for name, field in _IMPUTATION_COUNT_FIELDS.items()
    ]
    counts = union_by_name(
        [
            *(
                tables[table_name("demo", era)].agg(
                    lit(era).alias("era"), row_count.alias("loaded")
                )
                for era in ERAS
            ),
            reports.groupBy("era").agg(row_count.alias("harmonized"), *imputed_counts),
            latest.groupBy("era").agg(
                row_count.alias("latest"),
                count_if(dedup.is_complete()).alias("complete"),
            ),
            dedup.dedup_by_fingerprint(latest)
            .groupBy("era")
            .agg(row_count.alias("kept")),
        ]
    )
    return (
        counts.fillna(0)
        .groupBy("era")
        .agg(*(F.sum(stage).alias(stage) for stage in counts.columns[1:]))
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, cases and unique cases per drug, with the ratio of raw reports to unique cases."""
    tables = InputTables(spark, data_dir)
    latest, names = run_concurrently(
        spark,
        lambda: dedup.top_imputed_report(harmonize_reports(tables)),
        lambda: materialize(
            dedup.collect_report_names(tables, [*NAME_LISTS, "drugs"], shorten=True)
        ),
    )
    latest = materialize(dedup.join_names(latest, names.drop("drugs")))

    def flag_reports(cases: DataFrame, flag_col: str) -> DataFrame:
        return cases.select(
            dedup.era_report_id().alias("report_id"), "era", lit(1).alias(flag_col)
        )

    totals = [F.sum(flag_col).alias(flag_col) for flag_col in ("cases", "unique_cases")]
    canonical = dedup.dedup_by_fingerprint(latest)
    per_report = (
        union_by_name(
            [
                select_both_eras(tables, "demo"),
                flag_reports(latest, "cases"),
                flag_reports(canonical, "unique_cases"),
            ]
        )
        .fillna(0)
        .groupBy(*REPORT_KEY)
        .agg(*totals)
    )
    return (
        join_one_to_one(per_report, names, REPORT_KEY)
        .withColumn("drug", explode("drugs"))
        .groupBy("drug")
        .agg(count("*").alias("reports"), *totals)
        .withColumn("inflation", try_divide("reports", "unique_cases"))
    )


def duplicate_review_sample(
    spark: SparkSession, data_dir: str, *, per_country: int = 10, seed: int = 0
) -> DataFrame:
    """Sample merged cases for manual review, stratified by country and with sampling weights.

    Cases are selected by a hash of their ID, so the sample is deterministic for a given input and ``seed``.
    """
    merged = _cases_with_kept_case(InputTables(spark, data_dir)).filter(~col("is_kept"))
    merged = materialize(merged.select("caseid", "kept_caseid", "reporter_country"))
    stratum_sizes = merged.groupBy("reporter_country").agg(
        count("*").alias("stratum_size")
    )
    hash_order = [xxhash64(lit(seed), "caseid"), "caseid"]
    sampled = top_per_key(merged, ["reporter_country"], hash_order, per_country, "draw")
    weight = col("stratum_size") / least("stratum_size", lit(per_country))
    return null_safe_join(
        sampled.drop("draw"), stratum_sizes, ["reporter_country"]
    ).withColumn("weight", weight)
