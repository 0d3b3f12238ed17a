"""Reporting delays from sender to agency, and from agency receipt to release."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    percentile,
    when,
    year,
)

from casemill.functions.dates import parse_full_date, quarter_label
from casemill.functions.text import clean_name
from casemill.operators.harmonize import select_both_eras
from casemill.schemas import RELEASE, REPORT_KEY
from casemill.sources.tables import InputTables

EXPEDITED = "EXP"
EXPEDITED_DEADLINE_DAYS = 15


def late_reports_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by receipt quarter and first release, with the cumulative share of each quarter's total."""
    reports = (
        select_both_eras(InputTables(spark, data_dir), "demo", "fda_dt", RELEASE)
        .filter(isnotnull("report_id"))
        .groupBy(*REPORT_KEY)
        .agg(
            F.min(parse_full_date("fda_dt")).alias("receipt"),
            F.min(RELEASE).alias(RELEASE),
        )
        .filter(isnotnull("receipt"))
    )
    counts = reports.groupBy(
        quarter_label("receipt").alias("receipt_qtr"), RELEASE
    ).agg(count("*").alias("reports"))
    quarter_window = Window.partitionBy("receipt_qtr")
    total = F.sum("reports")
    return counts.withColumn(
        "cumulative_share",
        total.over(quarter_window.orderBy(RELEASE)) / total.over(quarter_window),
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sender-to-agency delay of expedited reports in days, per sender and year.

    Percentiles are exact. They are computed from a histogram of delays, whose size is bounded by the date range.
    """
    reports = (
        select_both_eras(
            InputTables(spark, data_dir),
            "demo",
            "rept_cod",
            "mfr_sndr",
            "mfr_dt",
            "fda_dt",
        )
        .filter(col("rept_cod") == EXPEDITED)
        .select(
            *REPORT_KEY,
            clean_name("mfr_sndr").alias("sender"),
            parse_full_date("mfr_dt").alias("known"),
            parse_full_date("fda_dt").alias("received"),
        )
        .filter(
            isnotnull("report_id")
            & isnotnull("sender")
            & (col("known") <= col("received"))
        )
        .distinct()
    )
    delay_counts = reports.groupBy(
        "sender",
        year("received").alias("receipt_year"),
        datediff("received", "known").alias("days"),
    ).count()
    late_count = when(col("days") > EXPEDITED_DEADLINE_DAYS, col("count")).otherwise(0)
    return delay_counts.groupBy("sender", "receipt_year").agg(
        F.sum("count").alias("reports"),
        F.sum(late_count).alias("late_reports"),
        percentile("days", 0.5, col("count")).alias("median_days"),
        percentile("days", 0.9, col("count")).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
