"""Indications, report sources and therapy periods of unique cases, available only in the raw release files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode_outer,
    percentile,
    size,
    when,
)

from casemill.functions.dates import parse_full_date
from casemill.functions.text import clean_name
from casemill.operators import dedup
from casemill.operators.harmonize import select_both_eras
from casemill.operators.joins import null_safe_join
from casemill.operators.periods import find_overlapping_periods, merge_periods
from casemill.plans.ingestion.end_to_end import parse_raw_report_tables
from casemill.schemas import REPORT_KEY
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables, Tables

DRUG_KEY = [*REPORT_KEY, "drug_seq"]
EARLY_ONSET_DAYS = 30


def _with_drug_name(tables: Tables, records: DataFrame) -> DataFrame:
    """Join ``records`` to the cleaned ``drug`` name on ``DRUG_KEY``, dropping duplicates and rows with nulls."""
    drugs = select_both_eras(tables, "drug", "drug_seq", "drugname").select(
        *DRUG_KEY, clean_name("drugname").alias("drug")
    )
    return null_safe_join(
        records.dropna().distinct(), drugs.dropna().distinct(), DRUG_KEY
    )


def _therapy_periods(tables: Tables) -> DataFrame:
    therapy = select_both_eras(tables, "ther", "drug_seq", "start_dt", "end_dt")
    return therapy.select(
        *DRUG_KEY,
        parse_full_date("start_dt").alias("start"),
        parse_full_date("end_dt").alias("end")
    )


def drug_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per drug and indication, with their share of the drug's cases that report any indication."""
    tables = parse_raw_report_tables(InputTables(spark, data_dir), "indi")
    indications = select_both_eras(tables, "indi", "drug_seq", "indi_pt")
    indications = indications.select(
        *DRUG_KEY, clean_name("indi_pt").alias("indication")
    )
    case_indications = dedup.join_case_details(
        dedup.unique_cases(tables), _with_drug_name(tables, indications), "caseid"
    )
    case_indications = materialize(
        case_indications.select("caseid", "drug", "indication").distinct()
    )
    drug_totals = case_indications.drop("indication").distinct().groupBy("drug").count()
    counts = case_indications.groupBy("drug", "indication").agg(
        F.count("*").alias("cases")
    )
    return (
        null_safe_join(counts, drug_totals, ["drug"])
        .withColumn("share", col("cases") / col("count"))
        .drop("count")
    )


def cases_by_report_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique cases by report source and country, including how many have no other source."""
    cases = dedup.unique_cases(
        parse_raw_report_tables(InputTables(spark, data_dir), "rpsr"), "sources"
    )
    return (
        cases.withColumn("source", explode_outer("sources"))
        .groupBy("source", "reporter_country")
        .agg(
            F.count("*").alias("cases"),
            count_if(size("sources") <= 1).alias("sole_source_cases"),
        )
    )


def time_to_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from first therapy start to the event per drug: case count, early-onset count and median."""
    tables = parse_raw_report_tables(InputTables(spark, data_dir), "ther")
    start_dates = (
        _therapy_periods(tables).groupBy(*DRUG_KEY).agg(F.min("start").alias("start"))
    )
    onsets = (
        dedup.join_case_details(
            dedup.unique_cases(tables),
            _with_drug_name(tables, start_dates),
            "caseid",
            "event_dt",
        )
        .groupBy("caseid", "drug")
        .agg(F.max(datediff(parse_full_date("event_dt"), "start")).alias("days"))
        .filter(col("days") >= 0)
    )
    count = col("count")
    return (
        onsets.groupBy("drug", "days")
        .count()
        .groupBy("drug")
        .agg(
            F.sum(count).alias("cases"),
            F.sum(when(col("days") <= EARLY_ONSET_DAYS, count).otherwise(0)).alias(
                "within_30_days"
            ),
            percentile("days", 0.5, count).alias("median_days"),
        )
    )


def therapy_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug pairs with overlapping therapy periods in each unique case and count the days of overlap."""
    tables = parse_raw_report_tables(InputTables(spark, data_dir), "ther")
    periods = _with_drug_name(
        tables, _therapy_periods(tables).filter(col("start") <= col("end"))
    )
    periods = dedup.join_case_details(dedup.unique_cases(tables), periods, "caseid")
    periods = materialize(merge_periods(periods, ["caseid", "drug"]))
    return (
        find_overlapping_periods(periods, ["caseid"], "drug")
        .groupBy("caseid", "drug_a", "drug_b")
        .agg(
            F.sum(datediff("end", "start") + 1).alias("overlap_days"),
            F.min("start").alias("first_day"),
            F.max("end").alias("last_day"),
        )
    )
