"""Tests that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, nullif

from casemill.definitions import get_sql_definition
from casemill.schemas import ERAS
from casemill.session import session_settings
from casemill.sources import logs
from casemill.sources.logs import BatchLog
from casemill.sources.warehouse import Warehouse
from casemill.streaming import pair_counts, releases, reports
from casemill.streaming.landing import FILES_PER_BATCH_SETTING
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stopped_before_commit
from tests.test_scale import count_shuffled_rows


def split_into_batches(
    tables: dict[str, list[dict]], num_batches: int
) -> list[dict[str, list[dict]]]:
    """Assign rows to random batches, keeping each file's lines together and country codes in the first batch."""
    rng = random.Random(2)
    batches = [{name: [] for name in tables} for _ in range(num_batches)]
    for name, rows in tables.items():
        batch_by_key = {}
        for index, row in enumerate(rows):
            group_key = (
                (row["era"], row["file_name"]) if name == "release_lines" else index
            )
            batch_id = (
                0
                if name == "country_code"
                else batch_by_key.setdefault(group_key, rng.randrange(num_batches))
            )
            batches[batch_id][name].append(row)
    return batches


@pytest.fixture
def every_batch_is_large(spark, monkeypatch):
    monkeypatch.setattr(logs, "BATCH_KEY_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_large_batch_filter_returns_exactly_matching_keys(
    spark, every_batch_is_large, key_type
):
    key = nullif("id", lit(0))
    history_df = spark.range(5000).select(key.alias("key"))
    batch_df = spark.range(50).select(key.cast(key_type).alias("key"))
    assert_rows(
        logs.filter_by_batch_keys(history_df, batch_df, ["key"]),
        [(None,), *zip(range(1, 50))],
    )


def test_large_batch_does_not_shuffle_full_history(spark, every_batch_is_large):
    assert (
        count_shuffled_rows(
            logs.filter_by_batch_keys(spark.range(50_000), spark.range(1000), ["id"])
        )
        < 12_000
    )


def test_backlog_is_processed_in_bounded_batches(spark, odd_tables, tmp_path, out_dir):
    for batch in split_into_batches(odd_tables, 3):
        landing_dir = made_up.append_tables(tmp_path / "landing", batch)
    with session_settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        assert_matches_sql(
            reports.stream_all_drug(spark, landing_dir, out_dir),
            landing_dir,
            get_sql_definition("all_drug"),
        )
    assert BatchLog(Warehouse(spark, out_dir), "live_all_drug").batches() == [0, 1, 2]


def test_landed_text_files_are_ingested_exactly_once(spark, tmp_path, out_dir):
    def write_landing_file(name: str, text: str) -> None:
        path = Path(tmp_path, "landing", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    write_landing_file(
        "current/OUTC14Q1.txt", "outc_cod$primaryid\nDE$11\n\nDE$11\nbroken\n"
    )
    releases.ingest_new_releases(spark, str(tmp_path / "landing"), out_dir)
    write_landing_file("legacy/OUTC14Q1.txt", "ISR\n7$a,b$\n")
    write_landing_file("legacy/STAT14Q1.txt", "prose\nprose\n")
    assert_rows(
        releases.ingest_new_releases(spark, str(tmp_path / "landing"), out_dir),
        [
            ("outc", "OUTC14Q1.txt", 2, "11,,DE"),
            ("outc", "OUTC14Q1.txt", 4, "11,,DE"),
            ("outc_legacy", "OUTC14Q1.txt", 2, '7,"a,b"'),
        ],
    )
    quarantine_df = releases.StreamingReportTables(
        Warehouse(spark, out_dir)
    ).quarantine.read()
    assert_rows(quarantine_df.select("line_no", "line"), [(5, "broken")])


def first_downloads(data_dir: str) -> list[tuple]:
    sorted_archives = sorted(
        brute_force.read_archives(data_dir, *ERAS),
        key=lambda a: (a["fetched_at"], a["download_id"]),
    )
    earliest = {
        (a["feed"], a["file_name"]): a
        for a in reversed(sorted_archives)
        if a["file_name"] is not None
    }
    return [
        (archive["download_id"], path, era, name, len(lines), sum(map(len, lines)))
        for (era, name), archive in earliest.items()
        for path, lines in brute_force.extract_report_files(archive).items()
        if lines
    ]


def test_extracts_only_earliest_download_per_file_name(spark, data_dir):
    assert_rows(
        releases.stream_new_archives(spark, data_dir), first_downloads(data_dir)
    )


@pytest.mark.parametrize("first", [0, 1])
def test_handles_out_of_order_archives(
    spark, odd_dir, odd_tables, tmp_path, out_dir, first
):
    batches = [
        [
            row
            for row in odd_tables["downloads"]
            if (row["download_id"] in (5, 12)) == index
        ]
        for index in (0, 1)
    ]
    releases.stream_new_archives(
        spark,
        made_up.append_tables(tmp_path / "landing", {"downloads": batches[first]}),
        out_dir,
    )
    landing_dir = made_up.append_tables(
        tmp_path / "landing", {"downloads": batches[1 - first]}
    )
    with stopped_before_commit("live_unreadable_archives"):
        releases.stream_new_archives(spark, landing_dir, out_dir)
    assert_rows(
        releases.stream_new_archives(spark, landing_dir, out_dir),
        first_downloads(odd_dir),
    )
