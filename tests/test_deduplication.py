"""Tests for the deduplication rules, using a small set of hand-written reports."""

import random

import pytest
from pyspark.sql.functions import isnotnull
from casemill.operators.harmonize import harmonize_reports
from casemill.operators.impute import (
    filter_complete,
    filter_incomplete,
    impute_single_missing,
)
from casemill.operators.names import aggregate_names, union_name_rows
from casemill.plans.deduplication import variants
from casemill.plans.publishing.details import case_outcomes
from casemill.schemas import DEMOGRAPHICS, table_name
from casemill.sources.tables import InputTables
from tests.compare import assert_rows

# Synthetic reports. "-" is a null value, and "none" means the report has no detail row.
REPORTS = """
era      id     case  version  i_f  event_dt  age  sex  country  fda_dt    drugs                    reactions
legacy   74     100   -        I    20120101  9    F    Arvonia  20120801  Aspirin                  Nausea
current  1001   100   1        F    20120101  65   F    AV       20130201  Aspirin                  Nausea
current  1002   100   2        F    20120101  -    F    AV       20130301  Insulin,Aspirin,Aspirin  Nausea
current  1101   110   1        I    20130909  30   F    AV       20131001  -                        Rash
current  1201   120   1        I    20130909  30   F    AV       20131001  -                        Rash
current  1301   130   1        I    20130202  55   M    JP       20130301  Heparin                  Fever
current  1302   130   2        F    -         55   M    JP       20130401  Heparin                  Fever
current  1303   130   3        F    20130202  55   -    JP       20130501  Heparin                  Fever
current  1304   130   4        F    20130202  55   M    -        20130601  Heparin                  Fever
current  1305   130   5        F    20130202  -    -    JP       20130701  none                     none
current  2009   200   9        F    20130505  40   M    GB       20130601  Warfarin                 Rash
current  20010  200   10       F    20130505  40   M    GB       20130701  Warfarin                 Rash
current  3001   300   1        I    20120303  50   F    DE       20130101  Ibuprofen,Aspirin        Headache
legacy   71     600   -        I    20120303  50   F    GERMANY  20120401  ASPIRIN,IBUPROFEN        HEADACHE
current  4001   400   1        I    20130707  -    M    FR       20130801  Insulin                  Fever
current  5001   500   1        I    20130707  -    M    FR       20130801  Insulin                  Fever
legacy   72     700   -        I    20120101  20   M    NOWHERE  -         CODEINE                  RASH
legacy   73     700   -        F    20120101  20   M    NOWHERE  20120601  CODEINE                  RASH
current  8001   -     1        I    20130404  33   F    AV       20130501  Aspirin                  Rash
current  9001   -     1        I    20130606  44   M    AV       20130701  Codeine                  Fever
"""


@pytest.fixture
def written_dir(data_with) -> str:
    tables = {}
    for line in REPORTS.strip().splitlines()[1:]:
        (
            era,
            report_id,
            case_id,
            version,
            i_f,
            event_dt,
            age,
            sex,
            country,
            fda_dt,
            drugs,
            reactions,
        ) = (None if cell == "-" else cell for cell in line.split())
        row = {
            "primaryid": report_id,
            "isr": report_id,
            "caseid": case_id,
            "case_no": case_id,
            "release_qtr": "2013Q4",
        }
        demographics = {
            "event_dt": event_dt,
            "age": age,
            "sex": sex,
            "gndr_cod": sex,
            "reporter_country": country,
        }
        version_fields = {
            "caseversion": version,
            "i_f_code": i_f,
            "i_f_cod": i_f,
            "fda_dt": fda_dt,
        }
        tables.setdefault(table_name("demo", era), []).append(
            row | demographics | version_fields
        )
        for subject, column, names in (
            ("drug", "drugname", drugs),
            ("reac", "pt", reactions),
        ):
            values = (
                {None: [None], "none": []}[names]
                if names in (None, "none")
                else names.split(",")
            )
            tables.setdefault(table_name(subject, era), []).extend(
                row | {column: value} for value in values
            )
    countries = [
        {"country_name": "Germany", "country_code": "DE"},
        {"country_name": "ARVONIA", "country_code": "AV"},
    ]
    return data_with(**tables, country_code=countries)


def test_numeric_order_only_changes_case_with_two_digit_version(spark, written_dir):
    changed_df = variants.deduplicate_numeric_order(spark, written_dir).filter(
        "differs"
    )
    assert_rows(changed_df, [("200", "20010", None, True)])


@pytest.mark.parametrize("limit", [1, 1000])
def test_aggregate_names_sorts_by_collation(spark, data_with, limit):
    drugs = [{"primaryid": "1", "drugname": name} for name in ("b", "C", "b", "Ä")]
    names_df = union_name_rows(
        InputTables(spark, data_with(drug=drugs)), ["drugname_list"]
    )
    aggregated_df = aggregate_names(
        names_df, ["drugname_list"], collation="en_USA", limit=limit
    ).select("drugname_list")
    assert aggregated_df.dtypes == [("drugname_list", "string")]
    assert_rows(aggregated_df, [("Ä|B|B|C",)])


def test_single_pass_imputation_matches_per_field_and_is_idempotent(spark, odd_dir):
    reports_df = harmonize_reports(InputTables(spark, odd_dir))
    single_pass_df = impute_single_missing(reports_df).drop("imputed_field_name")
    per_field_df = reports_df
    for field in reversed(DEMOGRAPHICS):
        imputed_df = impute_single_missing(per_field_df, only=[field])
        assert {row.imputed_field_name for row in imputed_df.collect()} == {field, None}
        per_field_df = imputed_df.drop("imputed_field_name")
    assert_rows(per_field_df, single_pass_df)
    assert (
        impute_single_missing(single_pass_df)
        .filter(isnotnull("imputed_field_name"))
        .isEmpty()
    )


def test_union_of_complete_and_incomplete_rows_equals_input(spark, odd_dir):
    demo_df = InputTables(spark, odd_dir)["demo"]
    assert_rows(
        filter_complete(demo_df, DEMOGRAPHICS).union(
            filter_incomplete(demo_df, DEMOGRAPHICS)
        ),
        demo_df,
    )
