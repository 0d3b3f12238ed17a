"""One master record per unique case, consolidated from all of its versions and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from casemill.functions.dates import parse_full_date, parse_partial_date
from casemill.functions.numbers import age_in_years, weight_in_kilograms
from casemill.operators import dedup
from casemill.operators.harmonize import harmonize_reports
from casemill.operators.joins import null_safe_join, join_one_to_one
from casemill.schemas import NAME_LISTS, REPORT_KEY
from casemill.session import run_concurrently
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables, Tables
from casemill.sources.warehouse import Warehouse

_SCALAR_COLUMNS = ("event_date", "age_years", "weight_kg", "sex", "reporter_country")
_SET_COLUMNS = ("drugs", "reactions", "outcomes")


def _member_rows(tables: Tables, cases: DataFrame) -> DataFrame:
    """Return typed report rows keyed by canonical ``caseid``. ``is_kept`` flags the rows of the surviving report."""
    members = cases.filter(isnotnull("caseid")).select(
        "caseid",
        "kept_caseid",
        "group_size",
        when(col("is_kept"), array(dedup.era_report_id(), "era")).alias("kept_report"),
    )
    reports = harmonize_reports(tables, "age_cod", "wt", "wt_cod").select(
        "caseid",
        dedup.era_report_id().alias("report_id"),
        "era",
        parse_full_date(trim("fda_dt")).alias("received"),
        parse_partial_date(trim("event_dt")).alias("event_date"),
        age_in_years().alias("age_years"),
        weight_in_kilograms().alias("weight_kg"),
        "sex",
        "reporter_country",
    )
    canonical_columns = {
        "caseid": col("kept_caseid"),
        "is_kept": equal_null("kept_report", array(*REPORT_KEY)),
    }
    return (
        null_safe_join(reports, members, ["caseid"])
        .withColumns(canonical_columns)
        .drop("kept_caseid", "kept_report")
    )


def _latest_non_null(fact: str) -> Column:
    return F.max(when(isnotnull(fact), struct("received", fact)))[fact].alias(fact)


def _aggregate_name_sets(member_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Aggregate each unique case's ``reports`` count, combined name sets and surviving report's ``kept_outcomes``.

    Names are exploded first, so partial aggregation shuffles each name of a large group only once per task,
    regardless of how many reports contain it.
    """
    reports = (
        member_rows.dropna(subset="report_id")
        .groupBy("caseid", *REPORT_KEY)
        .agg(bool_or("is_kept").alias("is_kept"))
    )
    kinds = [*_SET_COLUMNS, "kept_outcomes"]
    exploded_names = (
        null_safe_join(reports, names, REPORT_KEY, "left")
        .withColumns(
            {
                "kept_outcomes": when(col("is_kept"), col("outcomes")),
                "reports": array("report_id"),
            }
        )
        .unpivot("caseid", ["reports", *kinds], "kind", "names")
        .select("caseid", "kind", explode("names").alias("name"))
    )
    set_aggs = (
        collect_set(when(col("kind") == kind, col("name"))).alias(kind)
        for kind in kinds
    )
    return exploded_names.groupBy("caseid").agg(
        count_if(col("kind") == "reports").alias("reports"), *set_aggs
    )


def consolidate_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one master record per unique case, enriched from its earlier versions and merged duplicates.

    Deduplication keeps one report and can lose data, such as a death recorded only in an earlier version. Here each
    demographic field takes the latest non-null value by receipt date: null dates sort earliest, and ties resolve to
    the greater value. Drugs, reactions and outcomes are unioned, and ``recovered_outcomes`` lists the outcomes missing
    from the surviving report. Reports without a case id are excluded.
    """
    tables = InputTables(spark, data_dir)
    latest, names = run_concurrently(
        spark,
        lambda: dedup.top_imputed_report(harmonize_reports(tables)),
        lambda: materialize(
            dedup.collect_report_names(
                tables, [*NAME_LISTS, *_SET_COLUMNS], shorten=True
            )
        ),
    )
    cases = dedup.with_canonical_case(
        materialize(dedup.join_names(latest, names.drop(*_SET_COLUMNS)))
    )
    member_rows = materialize(_member_rows(tables, cases))
    attributes = member_rows.groupBy("caseid").agg(
        F.max("group_size").alias("member_cases"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
        *map(_latest_non_null, _SCALAR_COLUMNS),
    )
    set_columns = {
        **{name: name for name in _SET_COLUMNS},
        "recovered_outcomes": array_except("outcomes", "kept_outcomes"),
    }
    master_records = join_one_to_one(
        attributes, _aggregate_name_sets(member_rows, names), ["caseid"], "left"
    ).select(
        "caseid",
        "member_cases",
        coalesce("reports", lit(0)).alias("reports"),
        "first_received",
        "last_received",
        *_SCALAR_COLUMNS,
        *(
            sort_array(coalesce(column, array())).alias(name)
            for name, column in set_columns.items()
        ),
    )
    return Warehouse(spark, out_dir).replace_table("master_case", master_records)
