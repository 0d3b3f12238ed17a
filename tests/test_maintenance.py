"""Tests for merges, incremental updates and release history across reruns and interrupted runs."""

import pytest

from casemill.definitions import get_sql_definition
from casemill.operators.dedup import TABLES_READ
from casemill.plans.maintenance.history import unique_cases_by_release
from casemill.plans.maintenance.merges import (
    replace_report_drugs,
    update_unique_cases,
    upsert_reports,
)
from casemill.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stopped_before_commit
from tests.made_up import make_file_lines


@pytest.mark.parametrize(
    ("job", "table"), [(upsert_reports, "demo"), (replace_report_drugs, "drug")]
)
def test_merge_is_atomic_and_idempotent(spark, odd_dir, out_dir, job, table):
    warehouse = Warehouse(spark, out_dir)
    with stopped_before_commit(f"{table}(?=/v000002)"):
        job(spark, odd_dir, out_dir)
    assert_matches_sql(
        warehouse[table], odd_dir, f"SELECT * EXCLUDE (release_qtr) FROM {table}"
    )

    merged_df = job(spark, odd_dir, out_dir)
    assert_matches_sql(merged_df, odd_dir, get_sql_definition(job.__name__))
    assert_rows(job(spark, odd_dir, out_dir).drop("action"), merged_df.drop("action"))
    assert (
        not warehouse[f"{table}_quarantine"].isEmpty()
        and not warehouse[f"{table}_without_id"].isEmpty()
    )


def test_incremental_update_emits_each_change_type(spark, data_with):
    # Synthetic cases: before the new files are ingested, case 1 is a duplicate of case 2, and case 3 is unique.
    shared_fields = {
        "event_dt": "2012",
        "sex": "F",
        "reporter_country": "AV",
        "drugname": "A",
        "pt": "B",
    }
    existing = [
        {"primaryid": f"{case_id}1", "caseid": case_id, "age": age, **shared_fields}
        for case_id, age in ("19", "29", "35")
    ]
    header = ["$".join(["primaryid", "caseid", "age", *shared_fields])]
    incoming = header + [
        "$".join([*report, *shared_fields.values()])
        for report in (["22", "2", "8"], ["41", "4", "5"])
    ]
    lines = [
        row
        for name in ("demo.txt", "drug.txt", "reac.txt")
        for row in make_file_lines(name, incoming)
    ]
    assert_rows(
        update_unique_cases(
            spark,
            data_with(demo=existing, drug=existing, reac=existing, release_lines=lines),
        ),
        [
            ("1", "revived", None, None, "11", None),
            ("2", "replaced", "21", None, "22", None),
            ("3", "merged", "31", None, None, None),
            ("4", "added", None, None, "41", None),
        ],
    )


@pytest.mark.parametrize("stop_at", ["applied_files", "changes/batch-00000001"])
def test_interrupted_update_recovers_when_input_files_change(
    spark, data_with, out_dir, stop_at
):
    def make_input_dir(file_name: str, *reports: str) -> str:
        return data_with(
            release_lines=make_file_lines(file_name, ["primaryid$caseid", *reports])
        )

    with stopped_before_commit(stop_at):
        update_unique_cases(spark, make_input_dir("demo1.txt", "11$1", "21$2"), out_dir)
    changes_df = update_unique_cases(
        spark, make_input_dir("demo2.txt", "22$2", "31$3"), out_dir
    )
    assert_rows(
        changes_df,
        [
            (report_id[0], "added", None, None, report_id, None)
            for report_id in ("11", "22", "31")
        ],
    )


def test_last_release_without_changes_is_not_reprocessed(spark, data_with, out_dir):
    reports = [
        {"caseid": "1", "primaryid": "11", "release_qtr": release}
        for release in ("2013Q1", "2013Q2")
    ]
    unique_cases_by_release(spark, data_with(demo=reports), out_dir)
    late_report = {"caseid": "1", "primaryid": "12", "release_qtr": "2013Q2"}
    new_report = {"caseid": "2", "primaryid": "21", "release_qtr": "2013Q3"}
    assert_rows(
        unique_cases_by_release(
            spark, data_with(demo=[*reports, late_report, new_report]), out_dir
        ).drop("isr"),
        [
            ("1", "2013Q1", "2013Q3", "11"),
            ("1", "2013Q3", None, "12"),
            ("2", "2013Q3", None, "21"),
        ],
    )
