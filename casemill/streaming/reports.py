"""Streaming jobs over the report tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from casemill.functions.dates import parse_full_date, month_start
from casemill.functions.text import clean_name, row_digest
from casemill.operators import dedup
from casemill.operators.harmonize import (
    select_both_eras,
    current_to_common_schema,
    legacy_to_common_schema,
    union_by_name,
    union_eras,
)
from casemill.operators.joins import null_safe_join
from casemill.operators.precedence import MAIN_KEYS, precedence_struct
from casemill.plans.maintenance.case_store import UniqueCaseStore, union_report_rows
from casemill.schemas import SUSPECT_ROLES
from casemill.sources.logs import BATCH, BatchLog, KeyedLog, filter_by_batch_keys
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse
from casemill.streaming.landing import (
    StreamingInputTables,
    process_available_batches,
    stored,
)

FOLLOW_UP = "F"

# Outcome codes for death and life-threatening events.
ALERTING_OUTCOMES = ("DE", "LT")


def stream_latest_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each case's highest-precedence report and row count, regardless of arrival order."""
    sources = StreamingInputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    era_reports = (
        current_to_common_schema(sources["demo"]),
        legacy_to_common_schema(sources["demo_legacy"]),
    )
    changed_cases = (
        union_by_name(reports.select("caseid", *MAIN_KEYS) for reports in era_reports)
        .groupBy("caseid")
        .agg(
            F.max(precedence_struct(MAIN_KEYS)).alias("top"),
            count("*").alias("rows_seen"),
        )
        .select(
            "caseid",
            "top.era",
            "top.primaryid",
            "top.isr",
            "top.fda_dt",
            "top.i_f_code",
            "rows_seen",
        )
    )
    table = KeyedLog(warehouse, "live_latest_report", ["caseid"])
    process_available_batches(
        changed_cases,
        warehouse,
        "latest_reports",
        lambda batch_df, batch_id: table.append(batch_id, batch_df),
        "update",
    )
    return stored(table.current())


def stream_unique_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the deduplicated cases, retracting cases that merge and restoring those that split again.

    After each micro-batch, the table matches the batch job's output for all rows so far. ``country_code`` is static.
    """
    sources = StreamingInputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    tables = {name: sources[name] for name in dedup.TABLES_READ}
    stream_df = union_report_rows(
        {**tables, "country_code": InputTables(spark, data_dir)["country_code"]}
    )
    store = UniqueCaseStore(warehouse, "live_unique_case")
    process_available_batches(
        stream_df,
        warehouse,
        "unique_cases",
        lambda batch_df, batch_id: store.apply(batch_id, batch_df),
    )
    return stored(store.cases())


def stream_all_drug(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append drug rows from both eras to a single deduplicated table.

    Rows are stored with a digest, so deduplicating a batch reads only one narrow column of the table.
    """
    warehouse = Warehouse(spark, out_dir)
    drugs = union_eras(StreamingInputTables(spark, data_dir), "drug")
    table = BatchLog(warehouse, "live_all_drug")
    drugs_with_digest = drugs.withColumn("digest", row_digest(*drugs.columns))
    process_available_batches(
        drugs_with_digest,
        warehouse,
        "all_drug",
        lambda batch_df, batch_id: table.append_unseen(batch_id, batch_df, ["digest"]),
    )
    return stored(table.read()).select(*drugs.columns)


def stream_monthly_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain distinct report and follow-up counts by receipt month and type, including arbitrarily late data."""
    warehouse = Warehouse(spark, out_dir)
    group_cols = ["era", "month_start", "rept_cod"]
    counters = ["reports", "follow_ups"]
    applicable_counters = when(col("i_f_code") == FOLLOW_UP, lit(counters)).otherwise(
        lit(counters[:1])
    )
    events = (
        select_both_eras(
            StreamingInputTables(spark, data_dir),
            "demo",
            "fda_dt",
            "rept_cod",
            "i_f_code",
        )
        .withColumn("month_start", month_start(parse_full_date("fda_dt")))
        .dropna(subset=["report_id", "month_start"])
        .select("report_id", *group_cols, explode(applicable_counters).alias("counter"))
    )
    event_log = BatchLog(warehouse, "intake_reports")
    intake_log = KeyedLog(warehouse, "live_monthly_intake", group_cols)

    def count_new_events(batch_df: DataFrame, batch_id: int) -> None:
        grouped = event_log.append_unseen(batch_id, batch_df).groupBy(*group_cols)
        intake_log.add_counts(
            batch_id,
            grouped.agg(
                *(count_if(col("counter") == name).alias(name) for name in counters)
            ),
        )

    process_available_batches(events, warehouse, "monthly_intake", count_new_events)
    return stored(intake_log.current())


def stream_severe_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per report, suspect drug and fatal or life-threatening outcome once both rows have arrived."""
    sources = StreamingInputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    suspect_drugs = sources["drug"].filter(col("role_cod").isin(*SUSPECT_ROLES))
    suspect_drugs = suspect_drugs.select(
        "primaryid", clean_name("drugname").alias("drug")
    ).dropna()
    outcomes = (
        sources["outc"]
        .select("primaryid", clean_name("outc_cod").alias("outcome"))
        .dropna()
    )
    stream_df = union_by_name(
        [suspect_drugs, outcomes.filter(col("outcome").isin(*ALERTING_OUTCOMES))]
    )
    evidence_log = BatchLog(warehouse, "alert_evidence")
    alert_log = BatchLog(warehouse, "severe_alerts")

    def join_drugs_to_outcomes(
        drugs: DataFrame, severe_outcomes: DataFrame
    ) -> DataFrame:
        drugs = drugs.select("primaryid", "drug").dropna()
        severe_outcomes = severe_outcomes.select("primaryid", "outcome").dropna()
        return null_safe_join(drugs, severe_outcomes, ["primaryid"])

    def emit_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Evidence is deduplicated, so an alert is emitted only by the batch that delivers the second side of its join.
        new_rows = evidence_log.append_unseen(batch_id, batch_df)
        prior_rows = evidence_log.read(before=batch_id)
        join_inputs = [(new_rows, new_rows)]
        if prior_rows is not None:
            prior_rows = materialize(
                filter_by_batch_keys(prior_rows, new_rows, ["primaryid"])
            )
            join_inputs += [(new_rows, prior_rows), (prior_rows, new_rows)]
        alert_log.append(
            batch_id,
            union_by_name(join_drugs_to_outcomes(*pair) for pair in join_inputs),
        )

    process_available_batches(stream_df, warehouse, "severe_alerts", emit_alerts)
    return stored(alert_log.read()).drop(BATCH)
