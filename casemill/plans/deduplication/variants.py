"""Variants of the main deduplication job that use numeric ID ordering or normalized name matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from casemill.functions.text import hash_if_long
from casemill.operators import dedup
from casemill.operators.harmonize import harmonize_reports
from casemill.operators.impute import impute_single_missing
from casemill.operators.keyed import first_per_key
from casemill.operators.precedence import (
    numeric_id,
    precedence_order,
    precedence_struct,
)
from casemill.schemas import REPORT_KEY
from casemill.session import run_concurrently
from casemill.sources.tables import InputTables


def deduplicate_numeric_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cases with report IDs ordered numerically, so version 10 takes precedence over version 9.

    ``differs`` flags rows that the main job does not return. The numeric and lexicographic rankings run in one
    plan, each on its own copy of the reports, so imputation and the name lists are computed only once.
    """
    tables = InputTables(spark, data_dir)
    order = [when(col("numeric"), numeric_id()).desc_nulls_last(), *precedence_order()]

    def select_top_reports(imputed: DataFrame) -> DataFrame:
        replicated = imputed.withColumn("numeric", explode(lit([True, False])))
        return dedup.top_report_per_case(replicated, ["caseid", "numeric"], order)

    latest, names = run_concurrently(
        spark,
        lambda: impute_single_missing(
            harmonize_reports(tables), then=select_top_reports
        ),
        lambda: dedup.collect_report_names(tables, shorten=True),
    )
    cases = dedup.join_names(latest, names).withColumn("match", dedup.match_key())
    canonical = first_per_key(cases, ["match", "numeric"], order)

    ids = struct(dedup.published_primaryid().alias("primaryid"), "isr")
    by_case = canonical.groupBy("caseid").agg(
        F.max(when(col("numeric"), ids)).alias("by_number"),
        F.max(when(~col("numeric"), ids)).alias("by_text"),
    )
    differs = ~col("by_number").eqNullSafe(col("by_text"))
    return by_case.filter(isnotnull("by_number")).select(
        "caseid", "by_number.*", differs.alias("differs")
    )


def _set_match_key(set_col: str) -> Column:
    return when(size(set_col) > 0, hash_if_long(to_json(set_col)))


def deduplicate_cleaned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cases by comparing names as sets, ignoring letter case, surrounding spaces and duplicates.

    ``merged_cases`` is the number of other cases merged into each canonical case.
    """
    tables = InputTables(spark, data_dir)
    latest, name_sets = run_concurrently(
        spark,
        lambda: dedup.top_imputed_report(harmonize_reports(tables)),
        lambda: dedup.collect_report_names(tables, ["drugs", "reactions"]),
    )
    name_keys = name_sets.select(
        *REPORT_KEY,
        _set_match_key("drugs").alias("drugname_list"),
        _set_match_key("reactions").alias("reac_pt_list")
    )
    groups = (
        dedup.join_names(latest, name_keys)
        .groupBy(dedup.match_key())
        .agg(
            F.max(precedence_struct()).alias("top"),
            (count("*") - 1).alias("merged_cases"),
        )
    )
    return dedup.project_report_key(
        groups.select("top.*", "merged_cases"), "merged_cases"
    )
