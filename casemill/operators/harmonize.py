"""Harmonize the current and legacy eras into a common schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from casemill.functions.text import ColumnOrName, fold_case, string_literal
from casemill.schemas import (
    CURRENT,
    DEMOGRAPHICS,
    ERAS,
    LEGACY,
    REPORT_COLUMNS,
    REPORT_ID,
    table_name,
)
from casemill.sources.tables import Tables

# Report columns required for deduplication, in addition to drugs and reactions.
REPORT_FIELDS = (
    "era",
    "caseid",
    "isr",
    "caseversion",
    "i_f_code",
    *DEMOGRAPHICS,
    "primaryid",
    "fda_dt",
)

# Per-table column mappings: common name -> source column name.
_SOURCE_COLUMN_NAMES = {
    "demo_legacy": {"caseid": "case_no", "i_f_code": "i_f_cod", "sex": "gndr_cod"},
    "indi": {"drug_seq": "indi_drug_seq"},
    "ther": {"drug_seq": "dsg_drug_seq"},
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_era_rows(tables: Tables, subject: str, era: str, *columns: str) -> DataFrame:
    """Select ``report_id``, ``era`` and ``columns`` from a subject's table for one era, using the common names."""
    table = table_name(subject, era)
    source_names = _SOURCE_COLUMN_NAMES.get(table, {})
    return tables[table].select(
        col(REPORT_ID[era]).alias("report_id"),
        lit(era).alias("era"),
        *(
            (
                col(source_names[column]).alias(column)
                if column in source_names
                else column
            )
            for column in columns
        ),
    )


def select_both_eras(tables: Tables, subject: str, *columns: str) -> DataFrame:
    """Select a subject's rows from both eras; see :func:`select_era_rows`."""
    return union_by_name(
        select_era_rows(tables, subject, era, *columns) for era in ERAS
    )


def union_eras(tables: Tables, subject: str) -> DataFrame:
    """Union a subject's tables from both eras, with the current columns first and legacy-only columns last."""
    table_names = [table_name(subject, era) for era in ERAS]
    return union_by_name(
        tables[name].select(*REPORT_COLUMNS[name]) for name in table_names
    )


def union_eras_distinct(tables: Tables, subject: str) -> DataFrame:
    """Return the distinct rows of :func:`union_eras`."""
    return union_eras(tables, subject).distinct()


def legacy_primaryid(case_no: ColumnOrName) -> Column:
    """Build the id used to rank a legacy report against current ones: version 0 of its case."""
    return concat(case_no, lit("0"))


def with_country_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_code`` by a case-insensitive lookup of ``reporter_country``; null if unmatched.

    Duplicate names in the lookup produce one row per match. Spark broadcasts the lookup as long as
    its files stay under the broadcast threshold.
    """
    codes = countries.select(
        fold_case("country_name").alias("_country"), "country_code"
    )
    return df.join(
        codes, fold_case("reporter_country") == col("_country"), "left"
    ).drop("_country")


def current_to_common_schema(demo: DataFrame) -> DataFrame:
    """Add ``era`` and a null ``isr`` to current reports."""
    return demo.withColumns({"era": lit(CURRENT), "isr": string_literal()})


def legacy_to_common_schema(demo_legacy: DataFrame) -> DataFrame:
    """Rename legacy columns to the current names and mark each report as version 0 of its case."""
    renames = {
        source: common for common, source in _SOURCE_COLUMN_NAMES["demo_legacy"].items()
    }
    return demo_legacy.withColumnsRenamed(renames).withColumns(
        {
            "era": lit(LEGACY),
            "caseversion": string_literal(0),
            "primaryid": legacy_primaryid("caseid"),
        }
    )


def harmonize_current(demo: DataFrame, *extra_columns: str) -> DataFrame:
    """Project current reports onto :data:`REPORT_FIELDS`. Their country is already a code."""
    return current_to_common_schema(demo).select(*REPORT_FIELDS, *extra_columns)


def harmonize_legacy(
    demo_legacy: DataFrame, countries: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project legacy reports onto :data:`REPORT_FIELDS`, replacing the country name with its code."""
    reports = with_country_code(legacy_to_common_schema(demo_legacy), countries)
    return reports.withColumn("reporter_country", col("country_code")).select(
        *REPORT_FIELDS, *extra_columns
    )


def harmonize_reports(tables: Tables, *extra_columns: str) -> DataFrame:
    """Union the reports of both eras as :data:`REPORT_FIELDS` plus ``extra_columns``, keeping duplicates."""
    legacy = harmonize_legacy(
        tables["demo_legacy"], tables["country_code"], *extra_columns
    )
    return harmonize_current(tables["demo"], *extra_columns).unionByName(legacy)
