"""Parse release file lines into rows of the fourteen report tables.

The input has one row per line: ``era``, ``file_name``, ``line_no`` and ``line``, plus ``path`` when file names may
repeat. Lines are parsed within their input partitions, so a large file is processed by one task per split. Only the
headers are moved between tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from casemill.functions.delimited import last_position, clean_line, split_fields
from casemill.functions.paths import file_prefix
from casemill.functions.text import nested_literal
from casemill.operators.cleaners import Cleaners, cleaned_values, table_columns
from casemill.operators.joins import Lookup, null_safe_join
from casemill.schemas import CURRENT, HEADER_ALIASES, LEGACY, REPORT_COLUMNS, SUBJECTS
from casemill.sources.scratch import materialize

SEPARATOR = "$"
FILE_KEY = ("era", "file_name")

# Legacy releases include free-text statistics files, which are expected and intentionally skipped.
SKIPPED_LEGACY_PREFIX = "stat"

# Line classifications, stored in the ``kind`` column.
HEADER = "header"
BLANK = "blank"
RECORD = "record"
MALFORMED = "malformed"
IGNORED = "ignored"


def _optional_path_column(lines: DataFrame) -> list[str]:
    return ["path"] if "path" in lines.columns else []


def file_key(lines: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a file in ``lines``."""
    return [*FILE_KEY, *_optional_path_column(lines)]


def routed_table() -> Column:
    """Return the target table for a file's ``era`` and ``file_name``, or null if there is none."""
    prefix = file_prefix("file_name")
    era = col("era")
    suffix = when(era == CURRENT, "").when(era == LEGACY, f"_{LEGACY}")
    return when(prefix.isin(*SUBJECTS), concat(prefix, suffix))


def routing_status() -> Column:
    """Return ``routed`` for files with a target table, ``skipped`` for legacy statistics, otherwise ``unrouted``."""
    is_stats_file = (col("era") == LEGACY) & (
        file_prefix("file_name") == SKIPPED_LEGACY_PREFIX
    )
    return (
        when(routed_table().isNotNull(), "routed")
        .when(is_stats_file, "skipped")
        .otherwise("unrouted")
    )


def filter_files(
    lines: DataFrame, subjects: Sequence[str], era: str | None = None
) -> DataFrame:
    """Filter ``lines`` to the files for the given ``subjects`` and, optionally, a single ``era``."""
    lines = lines.filter(file_prefix("file_name").isin(*subjects))
    return lines.filter(col("era") == era) if era else lines


def table_layout() -> Column:
    """Return the ordered columns of the row's ``table_name`` as structs of ``name`` and nullable ``alias``."""
    layouts = {
        table: [
            {"name": column, "alias": HEADER_ALIASES.get(table, {}).get(column)}
            for column in columns
        ]
        for table, columns in REPORT_COLUMNS.items()
    }
    return nested_literal(
        layouts, "map<string, array<struct<name: string, alias: string>>>"
    )[col("table_name")]


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Extract the ``header`` names from the first line of each current-era file that has a target table."""
    first_lines = filter_files(lines, SUBJECTS, CURRENT).filter(col("line_no") == 1)
    header = split_fields(clean_line(), SEPARATOR)
    return first_lines.select(
        *file_key(lines), routed_table().alias("table_name"), header.alias("header")
    )


def _build_header_mappings(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, field count and, if the header differs from the schema, column indices."""
    header, layout = col("header"), table_layout()

    def find_field_indices(column: Column) -> Column:
        return struct(
            *(
                (last_position(header, column[name]) - 1).alias(name)
                for name in ("name", "alias")
            )
        )

    mapping = when(header != layout["name"], transform(layout, find_field_indices))
    return (
        extract_file_headers(lines)
        .withColumns({"_width": size(header), "_binding": mapping})
        .drop("table_name")
    )


def _values_in_schema_order() -> Column:
    fields = col("fields")
    expected_count = col("expected_fields")

    def resolve_value(indices: Column) -> Column:
        value = get(fields, indices["name"])
        return when(indices["alias"].isNull() | (value != ""), value).otherwise(
            get(fields, indices["alias"])
        )

    padded = F.slice(
        concat(fields, array_repeat(lit(""), expected_count)), 1, expected_count
    )
    return (
        when(isnotnull("_binding"), transform("_binding", resolve_value))
        .when(size(fields) != expected_count, padded)
        .otherwise(fields)
    )


def parse_lines(lines: DataFrame, cleaners: Cleaners = None) -> DataFrame:
    """Classify every line and map each record's fields to its table's columns.

    Current files are mapped by header, falling back to a column's older name when its value is missing. Lines whose
    field count differs from the header are malformed. Legacy files are mapped by position and padded or truncated.
    Returns the :func:`file_key`, ``line_no``, ``table_name``, ``kind``, ``expected_fields`` and ``found_fields``,
    with the cleaned ``values`` in column order for records and ``line`` for malformed lines.
    """
    key_columns = file_key(lines)
    routed = lines.select(
        *key_columns,
        "line_no",
        routed_table().alias("table_name"),
        clean_line().alias("line"),
    )
    header_mappings = (
        _build_header_mappings(lines)
        if cleaners
        else _build_header_mappings(lines).drop("header")
    )
    is_legacy = col("era") == LEGACY
    kind = col("kind")
    expected_count = when(is_legacy, size(table_layout())).otherwise(
        coalesce("_width", lit(0))
    )
    classification = (
        when(isnull("table_name"), IGNORED)
        .when(col("line_no") <= 1, HEADER)
        .when(col("line") == "", BLANK)
        .when(is_legacy | (size("fields") == col("expected_fields")), RECORD)
        .otherwise(MALFORMED)
    )
    return (
        null_safe_join(routed, Lookup.store(header_mappings), key_columns, "left")
        .withColumns(
            {
                "fields": split_fields("line", SEPARATOR),
                "expected_fields": expected_count,
            }
        )
        .withColumns({"kind": classification, "values": _values_in_schema_order()})
        .select(
            *key_columns,
            "line_no",
            "table_name",
            "kind",
            "expected_fields",
            when(kind.isin(RECORD, MALFORMED), size("fields")).alias("found_fields"),
            when(kind == RECORD, cleaned_values(cleaners)).alias("values"),
            when(kind == MALFORMED, col("line")).alias("line"),
        )
    )


def records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("kind") == RECORD)


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with the source location and field counts needed to repair them."""
    source_columns = [
        "table_name",
        "file_name",
        *_optional_path_column(parsed),
        "line_no",
    ]
    return parsed.filter(col("kind") == MALFORMED).select(
        *source_columns, "expected_fields", "found_fields", "line"
    )


def count_lines_per_file(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count each file's data, blank, short and long lines and rows written, and compute any ``extra_aggs``."""
    actual_count = col("found_fields")
    expected_count = col("expected_fields")
    return parsed.groupBy(*file_key(parsed), "table_name").agg(
        count(actual_count).alias("data_lines"),
        count_if(col("kind") == BLANK).alias("blank_lines"),
        count_if(actual_count < expected_count).alias("short_lines"),
        count_if(actual_count > expected_count).alias("long_lines"),
        count_if(col("kind") == RECORD).alias("rows_written"),
        *extra_aggs,
    )


def build_file_report(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return :func:`count_lines_per_file` with each file's routing ``status``, so nothing is dropped silently."""
    return count_lines_per_file(parsed, *extra_aggs).withColumn(
        "status", routing_status()
    )


def table_rows(
    parsed: DataFrame, table: str, *extra: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a table's records from all its files, with its standard or cleaned ``columns`` followed by ``extra``."""
    select_exprs = [
        f"nullif(`values`[{index}], '') AS `{name}`"
        for index, name in enumerate(columns or REPORT_COLUMNS[table])
    ]
    return (
        records(parsed)
        .filter(col("table_name") == table)
        .selectExpr(*select_exprs, *extra)
    )


class ParsedRelease:
    """The report tables in a set of release files, parsed and cleaned once and materialized to scratch storage."""

    def __init__(
        self, lines: DataFrame, cleaners: Cleaners = None, **lookups: DataFrame
    ):
        self.parsed = materialize(parse_lines(lines, cleaners), "table_name")
        self.columns = table_columns(cleaners)
        self._lookups = lookups

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._lookups:
            return self._lookups[name]
        return table_rows(self.parsed, name, columns=self.columns[name])
