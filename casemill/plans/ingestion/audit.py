"""Pre-load audits of release files: routing, line counts, malformed lines and header drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    when,
)

from casemill.functions.delimited import last_position
from casemill.functions.paths import base_name, file_prefix
from casemill.operators import conform
from casemill.operators.joins import join_one_to_one
from casemill.schemas import CURRENT, SUBJECTS
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted file's routing status and target table, based on its file name."""
    lines = InputTables(spark, data_dir)["release_lines"]
    key = conform.file_key(lines)
    return (
        lines.groupBy(*key)
        .count()
        .select(
            *key,
            file_prefix("file_name").alias("prefix"),
            base_name("file_name").alias("base_name"),
            conform.routing_status().alias("status"),
            conform.routed_table().alias("table_name"),
            col("count").alias("line_count"),
        )
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data lines, blank lines, lines with too few or too many fields, and rows written per routed file."""
    lines = InputTables(spark, data_dir)["release_lines"].filter(
        conform.routed_table().isNotNull()
    )
    return conform.count_lines_per_file(conform.parse_lines(lines))


def malformed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine current-era lines whose field count differs from the header's, so they can be repaired."""
    lines = conform.filter_files(
        InputTables(spark, data_dir)["release_lines"], SUBJECTS, CURRENT
    )
    return Warehouse(spark, out_dir).replace_table(
        "quarantine", conform.malformed(conform.parse_lines(lines))
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current-era header to its table schema, marking columns as present, missing, alias or unknown."""
    lines = conform.filter_files(
        InputTables(spark, data_dir)["release_lines"], SUBJECTS, CURRENT
    )
    files = (
        lines.select(*conform.file_key(lines))
        .distinct()
        .withColumn("table_name", conform.routed_table())
    )
    files = join_one_to_one(
        files, conform.extract_file_headers(lines), files.columns, "left"
    ).select(
        "file_name",
        coalesce("header", array()).alias("header"),
        conform.table_layout().alias("layout"),
    )
    column_name = col("column_name")
    header = col("header")
    schema = col("layout.name")
    status = (
        when(~array_contains(header, column_name), "missing")
        .when(array_contains(schema, column_name), "present")
        .when(array_contains("layout.alias", column_name), "alias")
        .otherwise("unknown")
    )
    return files.withColumn(
        "column_name", explode(array_remove(array_union(schema, header), ""))
    ).select(
        "file_name",
        column_name,
        status.alias("status"),
        last_position(header, column_name).alias("header_position"),
        last_position(schema, column_name).alias("schema_position"),
    )
