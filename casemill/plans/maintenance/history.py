"""History of unique cases across releases, and changes between case versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, isnotnull, lit, when

from casemill.functions.numbers import parse_integer
from casemill.functions.text import clean_name, string_literal
from casemill.operators import dedup, timeline
from casemill.operators.harmonize import harmonize_reports, union_by_name
from casemill.operators.joins import null_safe_join
from casemill.operators.keyed import first_per_key, number_rows
from casemill.operators.names import aggregate_names
from casemill.operators.precedence import CASE_KEYS, precedence_order
from casemill.schemas import NAME_LISTS, RELEASE, REPORT_KEY
from casemill.sources.scratch import materialize, materialize_all
from casemill.sources.tables import InputTables, Tables
from casemill.sources.warehouse import Warehouse

HISTORY_TABLE = "unique_case_history"


def _build_snapshots(tables: Tables, since: str) -> DataFrame:
    """Compute the unique cases for all releases from ``since`` onward in one pass, as validity intervals."""
    open_interval = {
        "valid_from": greatest(RELEASE, lit(since)),
        "valid_to": string_literal(),
    }
    reports = (
        harmonize_reports(tables, RELEASE).withColumns(open_interval).drop(RELEASE)
    )
    names = (
        dedup.get_name_rows_with_id(tables, NAME_LISTS, RELEASE)
        .withColumns(open_interval)
        .drop(RELEASE)
    )

    reports = materialize(timeline.split_at_change_points(reports, ["caseid"]))
    top_reports = dedup.top_imputed_report(reports, ["caseid", "valid_from"])
    top_reports = materialize(
        top_reports.withColumn("report_id", dedup.era_report_id())
    )

    points = materialize(timeline.change_points(REPORT_KEY, top_reports, names))
    top_reports, names = materialize_all(
        *(
            timeline.split_at_points(df, points, REPORT_KEY)
            for df in (top_reports, names)
        )
    )
    name_lists = aggregate_names(
        names, NAME_LISTS, [*REPORT_KEY, "valid_from"], shorten=True
    )
    cases = dedup.join_names(top_reports, name_lists, also_on=["valid_from"])
    cases = materialize(
        cases.select(
            *CASE_KEYS, *timeline.VALIDITY_COLUMNS, dedup.match_key().alias("match")
        )
    )

    candidates = timeline.split_at_change_points(cases, ["match"])
    unique_cases = first_per_key(
        candidates, ["match", "valid_from"], precedence_order(CASE_KEYS)
    )
    return dedup.project_report_key(unique_cases, *timeline.VALIDITY_COLUMNS).select(
        "caseid", *timeline.VALIDITY_COLUMNS, "primaryid", "isr"
    )


def _pending_release_range(
    tables: Tables, last_processed: str | None
) -> tuple[str | None, str | None]:
    """Return the first and last releases after ``last_processed``."""
    releases = union_by_name(tables[name].select(RELEASE) for name in dedup.TABLES_READ)
    pending = (
        releases
        if last_processed is None
        else releases.filter(col(RELEASE) > last_processed)
    )
    return pending.agg(F.min(RELEASE), F.max(RELEASE)).first()


def unique_cases_by_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each unique case with the range of releases in which it was valid, for point-in-time analysis.

    An existing history is updated incrementally: new releases close and open intervals, but earlier releases
    are not recomputed, even if their input has since been corrected.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    last_processed = (
        warehouse.description(HISTORY_TABLE)["last_release"]
        if HISTORY_TABLE in warehouse
        else None
    )
    since, last_release = _pending_release_range(tables, last_processed)
    if last_processed is None:
        intervals = _build_snapshots(tables, since="")
    elif since is None:
        return warehouse[HISTORY_TABLE]
    else:
        intervals = (
            warehouse[HISTORY_TABLE]
            .fillna({"valid_to": since})
            .unionByName(_build_snapshots(tables, since))
        )
    return warehouse.replace_table(
        HISTORY_TABLE,
        timeline.merge_adjacent_intervals(intervals),
        last_release=last_release,
    )


def _successive_versions(reports: DataFrame) -> DataFrame:
    """Pair each ``version`` of a case with the next lower one, ``previous_version``."""
    step, version = col("step"), col("version")
    ranked_versions = number_rows(
        reports.select("caseid", "version").distinct(), ["caseid"], [version], "step"
    )
    return (
        ranked_versions.withColumn("step", explode(array(step, step + 1)))
        .groupBy("caseid", "step")
        .agg(F.max(version).alias("version"), F.min(version).alias("previous_version"))
        .filter(version > col("previous_version"))
        .drop("step")
    )


def follow_up_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs and reactions added or removed between consecutive versions of each current-era case."""
    tables = InputTables(spark, data_dir)
    version = parse_integer("caseversion", max_digits=9).cast("int")
    reports = (
        tables["demo"]
        .select("caseid", version.alias("version"), "primaryid")
        .dropna()
        .distinct()
    )
    names = union_by_name(
        tables[table].select(
            "primaryid", lit(kind).alias("kind"), clean_name(column).alias("name")
        )
        for kind, table, column in (
            ("drug", "drug", "drugname"),
            ("reaction", "reac", "pt"),
        )
    )
    pair_sides = _successive_versions(reports).withColumn(
        "side", explode(array("version", "previous_version"))
    )
    pair_sides = null_safe_join(
        reports.withColumnRenamed("version", "side"), pair_sides, ["caseid", "side"]
    )
    change_type = when(F.min("side") == col("version"), "added").when(
        F.max("side") < col("version"), "removed"
    )
    return (
        null_safe_join(names.dropna().distinct(), pair_sides, ["primaryid"])
        .groupBy("caseid", "version", "previous_version", "kind", "name")
        .agg(change_type.alias("change_type"))
        .filter(isnotnull("change_type"))
    )
