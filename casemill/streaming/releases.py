"""Streaming ingestion of raw data: downloaded archives and release files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, isnotnull, length, lit, split_part

from casemill.functions.delimited import to_csv_record
from casemill.operators import conform, releases
from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import first_per_key
from casemill.schemas import ERAS, REPORT_COLUMNS
from casemill.session import run_concurrently
from casemill.sources.filesystem import Folder, escape_glob
from casemill.sources.logs import BatchLog, KeyedLog
from casemill.sources.raw_files import with_file_metadata, with_line_numbers
from casemill.sources.warehouse import Warehouse
from casemill.streaming.landing import (
    StreamingInputTables,
    process_available_batches,
    stored,
    stream_reader,
)


class StreamingReportTables:
    """The fourteen incrementally loaded report tables. Rows retain their source ``file_name`` and ``line_no``."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._tables = {
            table: BatchLog(warehouse, f"live_{table}") for table in REPORT_COLUMNS
        }
        self.files = BatchLog(warehouse, "landed_files")
        self.quarantine = BatchLog(warehouse, "live_quarantine")

    def __getitem__(self, table: str) -> DataFrame:
        return stored(self._tables[table].read())

    def take_in(self, lines: DataFrame, batch_id: int) -> None:
        """Append records from complete files, skipping files whose era and name were already ingested."""
        lines = lines.drop("path")
        batch_files = lines.select(
            *conform.FILE_KEY, conform.routing_status().alias("status")
        )
        new_files = self.files.append_unseen(batch_id, batch_files, conform.FILE_KEY)
        parsed = conform.ParsedRelease(
            null_safe_join(lines, Lookup(new_files), conform.FILE_KEY, "semi")
        ).parsed
        append_tasks = [
            partial(
                log.append,
                batch_id,
                partial(conform.table_rows, parsed, table, "file_name", "line_no"),
            )
            for table, log in self._tables.items()
        ]
        run_concurrently(
            self._spark,
            *append_tasks,
            partial(self.quarantine.append, batch_id, conform.malformed(parsed)),
        )

    def records(self) -> DataFrame:
        """Return every stored row as a CSV record with its table name, source file and line number."""
        return union_by_name(
            self[table].select(
                lit(table).alias("table_name"),
                "file_name",
                "line_no",
                array(*columns).alias("record"),
            )
            for table, columns in REPORT_COLUMNS.items()
        ).withColumn("record", to_csv_record("record"))


def ingest_new_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new release files to the fourteen report tables and return all stored records.

    Files must arrive complete. They are read from ``release_lines.parquet`` if ``data_dir`` has that table,
    and otherwise as raw text from its ``current`` and ``legacy`` subdirectories.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = StreamingReportTables(warehouse)
    if Folder(spark, data_dir).exists("release_lines.parquet"):
        process_available_batches(
            StreamingInputTables(spark, data_dir)["release_lines"],
            warehouse,
            "new_releases",
            tables.take_in,
        )
    else:
        raw_lines = stream_reader(spark).text(
            f"{escape_glob(str(data_dir))}/{{{','.join(ERAS)}}}/*", lineSep="\n"
        )
        lines = with_file_metadata(raw_lines).withColumn(
            "era", split_part("file_path", lit("/"), lit(-2))
        )
        process_available_batches(
            lines,
            warehouse,
            "new_releases",
            lambda batch_df, batch_id: tables.take_in(
                with_line_numbers(batch_df), batch_id
            ),
        )
    return tables.records()


def stream_new_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract report archives as they are downloaded and return the size of each extracted member.

    Downloads are deduplicated by feed and file name, keeping the earliest; later ones are never opened.
    An earlier download that arrives out of order replaces the one previously selected.
    """
    warehouse = Warehouse(spark, out_dir)
    key_cols = ["feed", "file_name"]
    order_cols = ["fetched_at", "download_id"]
    archive_log = KeyedLog(warehouse, "landed_archives", key_cols)
    line_log = BatchLog(warehouse, "live_extracted_lines")
    unreadable_log = BatchLog(warehouse, "live_unreadable_archives")

    def extract_new_archives(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.select(*key_cols, *order_cols, lit(True).alias("is_new"))
        if (
            existing := archive_log.current(before=batch_id, among=candidates)
        ) is not None:
            candidates = union_by_name([candidates, existing])
        new_archives = archive_log.append(
            batch_id,
            first_per_key(candidates, key_cols, order_cols)
            .filter("is_new")
            .drop("is_new"),
        )
        blocks = releases.report_blocks(
            null_safe_join(batch_df, Lookup(new_archives), ["download_id"], "semi")
        )
        run_concurrently(
            spark,
            lambda: line_log.append(
                batch_id, releases.extracted_lines(blocks, "archive_name")
            ),
            lambda: unreadable_log.append(
                batch_id, releases.unreadable_archives(blocks)
            ),
        )

    archives = releases.saved_archives(
        StreamingInputTables(spark, data_dir)["downloads"], *ERAS
    )
    named_archives = archives.filter(isnotnull("file_name")).select(
        *key_cols, *order_cols, "zip_bytes"
    )
    process_available_batches(
        named_archives, warehouse, "new_archives", extract_new_archives
    )
    member_sizes = (
        stored(line_log.read())
        .groupBy("download_id", "member", "era", "archive_name")
        .agg(
            count("*").alias("line_count"), F.sum(length("line")).alias("total_length")
        )
    )
    return null_safe_join(member_sizes, archive_log.current(), ["download_id"], "semi")
