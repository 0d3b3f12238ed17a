"""Checks for invalid values, broken references and duplicate ids in the input that would affect deduplication."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from casemill.functions.dates import date_precision, parse_full_date, parse_partial_date
from casemill.functions.numbers import (
    age_in_years,
    is_unsigned_decimal,
    weight_in_kilograms,
)
from casemill.functions.text import fold_case, concat_matching_names
from casemill.operators.dedup import era_report_id
from casemill.operators.harmonize import (
    select_both_eras,
    select_era_rows,
    harmonize_reports,
    union_by_name,
)
from casemill.operators.joins import Lookup, null_safe_join, join_one_to_one
from casemill.operators.profile import ColumnIndex
from casemill.schemas import (
    CURRENT,
    DEMOGRAPHICS,
    ERAS,
    LEGACY,
    RELEASE,
    REPORT_COLUMNS,
    REPORT_KEY,
    table_name,
)
from casemill.session import run_concurrently
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse

DETAIL_SUBJECTS = ("drug", "reac", "outc")

# Outcomes are optional, but every report should have drugs and reactions.
REQUIRED_DETAILS = ("drug", "reac")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per release: null count, distinct count, maximum length and most frequent value."""
    tables = InputTables(spark, data_dir)
    table_names = [
        table_name(subject, era)
        for era in ERAS
        for subject in ("demo", *DETAIL_SUBJECTS)
    ]
    index = ColumnIndex({name: REPORT_COLUMNS[name] for name in table_names})
    row_count = col("rows")
    has_value = isnotnull("value")
    most_frequent = F.min(
        when(has_value, struct((-row_count).alias("negated_rows"), "value"))
    )
    profile = (
        index.value_counts(tables, RELEASE)
        .groupBy("column_id", RELEASE)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(has_value, 0).otherwise(row_count)).alias("null_count"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated_rows"], lit(0)).alias("top_count"),
        )
    )
    table, column = index.labels()
    return profile.select(table, RELEASE, column, *profile.columns[2:])


def validate_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate ids, dates, age and country, storing one record per report row and failed rule."""
    tables = InputTables(spark, data_dir)
    columns = ("caseid", "event_dt", "fda_dt", "age", "reporter_country", RELEASE)
    reports = union_by_name(
        [
            select_era_rows(
                tables, "demo", CURRENT, *columns, "caseversion"
            ).withColumn("country", col("reporter_country")),
            select_era_rows(tables, "demo", LEGACY, *columns).withColumn(
                "country", fold_case("reporter_country")
            ),
        ]
    )
    country_by_era = create_map(
        lit(CURRENT), "country_code", lit(LEGACY), fold_case("country_name")
    )
    known_countries = tables["country_code"].select(
        explode(country_by_era).alias("era", "country"), lit(True).alias("known")
    )

    rules = {
        "no_report_id": isnull("report_id"),
        "no_case_id": isnull("caseid"),
        "id_mismatch": col("report_id") != concat("caseid", "caseversion"),
        "bad_event_date": isnotnull("event_dt")
        & parse_partial_date("event_dt").isNull(),
        "event_after_receipt": parse_full_date("event_dt") > parse_full_date("fda_dt"),
        "bad_age": ~is_unsigned_decimal("age"),
        "unknown_country": isnotnull("country") & isnull("known"),
    }
    failed_rule = explode(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    failures = (
        null_safe_join(
            reports, Lookup(known_countries.distinct()), ["country", "era"], "left"
        )
        .select("era", "report_id", "caseid", RELEASE, failed_rule.alias("rule"))
        .filter(isnotnull("rule"))
    )
    return Warehouse(spark, out_dir).replace_table("reports_to_review", failures)


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of detail rows with no parent report (``orphan``) and of reports missing drugs or reactions."""
    tables = InputTables(spark, data_dir)
    subjects = ("demo", *DETAIL_SUBJECTS)
    ids = union_by_name(
        select_both_eras(tables, subject).withColumn(subject, lit(True))
        for subject in subjects
    )
    counts = ids.groupBy(*REPORT_KEY).agg(
        *(count(subject).alias(subject) for subject in subjects)
    )

    has_report = isnotnull("report_id") & (col("demo") > 0)
    has_details = col("detail_rows") > 0
    lacks_details = has_report & ~has_details & col("subject").isin(*REQUIRED_DETAILS)
    problem = when(has_details & ~has_report, "orphan").when(
        lacks_details, "no_details"
    )
    table = concat_ws("_", "subject", when(col("era") == LEGACY, LEGACY))
    return (
        counts.unpivot(
            [*REPORT_KEY, "demo"], list(DETAIL_SUBJECTS), "subject", "detail_rows"
        )
        .select(
            table.alias("table_name"),
            "report_id",
            problem.alias("problem"),
            "detail_rows",
        )
        .filter(isnotnull("problem"))
    )


def _find_conflicts(demo: DataFrame, era: str) -> DataFrame:
    id_column, *columns = REPORT_COLUMNS[table_name("demo", era)]
    demo = demo.withColumnRenamed(id_column, "report_id").filter(isnotnull("report_id"))
    # Duplicate ids are rare. Find them from the id column alone to avoid grouping the wide rows of all other reports.
    duplicate_ids = demo.groupBy("report_id").count().filter(col("count") > 1)
    variants = (
        null_safe_join(demo, Lookup.store(duplicate_ids), ["report_id"], "semi")
        .groupBy("report_id", *columns)
        .agg(
            count("*").alias("copies"),
            F.min(RELEASE).alias("first"),
            F.max(RELEASE).alias("last"),
        )
    )
    partly_null = {
        column: count(column).between(1, count("*") - 1) for column in columns
    }
    differing_columns = concat_matching_names(
        {
            column: partly_null[column] | (F.min(column) != F.max(column))
            for column in columns
        }
    )
    conflicts = variants.groupBy("report_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        differing_columns.alias("differing_columns"),
        F.min("first").alias("first_release"),
        F.max("last").alias("last_release"),
    )
    return conflicts.select(lit(era).alias("era"), "*")


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report ids loaded more than once, with the columns that differ between the duplicates."""
    tables = InputTables(spark, data_dir)
    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(_find_conflicts, tables[table_name("demo", era)], era)
                for era in ERAS
            ),
        )
    )


def cross_era_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases reported in both eras, flagging whether the eras share a value for each demographic field."""
    tables = InputTables(spark, data_dir)
    current_ids, legacy_ids = (
        select_era_rows(tables, "demo", era, "caseid").select("caseid").distinct()
        for era in ERAS
    )
    shared_ids = Lookup.store(join_one_to_one(current_ids, legacy_ids, ["caseid"]))
    reports = null_safe_join(harmonize_reports(tables), shared_ids, ["caseid"], "semi")
    field_values = (
        reports.withColumn("report_id", era_report_id())
        .unpivot(["caseid", "era"], ["report_id", *DEMOGRAPHICS], "field", "value")
        .groupBy("caseid", "field", "value")
        .agg(
            *(
                bool_or((col("era") == era) & isnotnull("value")).alias(era)
                for era in ERAS
            )
        )
    )

    def count_values(field: str, *eras: str) -> Column:
        return count_if((col("field") == field) & col(eras[0]) & col(eras[-1]))

    def has_shared_value(field: str) -> Column:
        return when(
            (count_values(field, CURRENT) > 0) & (count_values(field, LEGACY) > 0),
            count_values(field, *ERAS) > 0,
        )

    return field_values.groupBy("caseid").agg(
        *(count_values("report_id", era).alias(f"{era}_reports") for era in ERAS),
        *(
            has_shared_value(field).alias(f"{field.removeprefix('reporter_')}_agrees")
            for field in DEMOGRAPHICS
        ),
    )


def typed_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's dates and convert age to years and weight to kilograms. Invalid values become null."""
    reports = select_both_eras(
        InputTables(spark, data_dir),
        "demo",
        "event_dt",
        "fda_dt",
        "age",
        "age_cod",
        "wt",
        "wt_cod",
    )
    return reports.withColumn(
        "event_date", parse_partial_date(trim("event_dt"))
    ).select(
        "era",
        "report_id",
        "event_date",
        when(isnotnull("event_date"), date_precision(trim("event_dt"))).alias(
            "event_precision"
        ),
        parse_full_date(trim("fda_dt")).alias("receipt_date"),
        age_in_years().alias("age_years"),
        weight_in_kilograms().alias("weight_kg"),
    )
