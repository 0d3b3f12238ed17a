"""Tests for archive extraction, auditing and rebuilds, using ``zipfile`` as the reference."""

import re
import zipfile

import pytest

from casemill.definitions import get_sql_definition
from casemill.plans.acquisition.links import plan_legacy_downloads
from casemill.plans.ingestion.end_to_end import rebuild_from_archives
from casemill.plans.quality.checks import column_profile
from casemill.schemas import ERAS
from casemill.sources.warehouse import Warehouse
from tests import brute_force, made_up
from tests.brute_force import member_basename, extract_report_files
from tests.compare import assert_rows, query
from tests.faults import stopped_before_commit


def test_legacy_download_plan_keeps_first_entry_per_file_name(
    spark, data_with, out_dir
):
    urls = [
        "x/UCM1.zip",
        "../old/UCM2.zip",
        "UCM2.zip",
        "ucm1.zip",
        "//other.example/a%20b.zip",
        "UCM3.zip",
    ]
    manifest = [
        {"entry_id": entry_id, "url": url}
        for entry_id, url in enumerate([*urls, None, "", "x/"])
    ]
    existing_downloads = [
        made_up.make_download(1, "legacy"),
        made_up.make_download(3, "current"),
    ]
    base_url = "https://reports.agency.example"
    expected = [
        ("UCM2.zip", f"{base_url}/old/UCM2.zip", 2),
        ("ucm1.zip", f"{base_url}/files/ucm1.zip", 1),
        ("a%20b.zip", "https://other.example/a%20b.zip", 1),
        ("UCM3.zip", f"{base_url}/files/UCM3.zip", 1),
    ]
    data_dir = data_with(legacy_manifest=manifest[::-1], downloads=existing_downloads)
    assert_rows(plan_legacy_downloads(spark, data_dir, out_dir), expected)
    assert_rows(Warehouse(spark, out_dir)["legacy_download_manifest"], expected)


def unpack_to_data_dir(data_dir: str, data_with) -> str:
    """Extract archives into a new data directory in plain Python. Later archives overwrite files with the same name."""
    files = {}
    sorted_archives = sorted(
        brute_force.read_archives(data_dir, *ERAS),
        key=lambda a: (a["file_name"] or "", a["download_id"]),
    )
    for archive in sorted_archives:
        for path, lines in sorted(extract_report_files(archive).items()):
            files[archive["feed"], member_basename(path)] = lines
    lines = [
        row
        for (era, name), content in files.items()
        for row in made_up.make_file_lines(name, content, era)
    ]
    return data_with(
        release_lines=lines, country_code=brute_force.table(data_dir, "country_code")
    )


def expected_rebuild_rows(data_dir: str, data_with) -> list[tuple]:
    count_subqueries = ", ".join(
        f"(SELECT count(DISTINCT v) FROM records WHERE table_name LIKE '{subject}%' "
        "AND era = c.detail_era AND v[1] = c.detail_id)"
        for subject in ("drug", "outc")
    )
    return query(
        unpack_to_data_dir(data_dir, data_with),
        f"WITH records AS ({get_sql_definition('normalized_records')}) "
        f"SELECT caseid, primaryid, isr, {count_subqueries} FROM ({get_sql_definition('raw_cases')}) c",
    )


def test_rebuild_does_not_resume_when_input_changes(spark, odd_dir, empty_dir, out_dir):
    with stopped_before_commit("combined_csv"):
        rebuild_from_archives(spark, odd_dir, out_dir)
    assert rebuild_from_archives(spark, empty_dir, out_dir).isEmpty()
