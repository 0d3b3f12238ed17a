"""Parsing and formatting of delimited lines.

Spark's CSV reader applies one schema to the whole scan and does not expose per-line field counts.
Release files each have their own header and are validated by field count, so lines are split here instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from casemill.functions.text import ColumnOrName, as_column, empty_as_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a fully quoted field with inner quotes doubled. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def clean_line(
    line: ColumnOrName = "line", line_no: ColumnOrName = "line_no"
) -> Column:
    """Strip one trailing carriage return and, on line 1, a leading byte-order mark."""
    line = as_column(line)
    bom_length = ((as_column(line_no) == 1) & line.startswith(BYTE_ORDER_MARK)).cast(
        "int"
    )
    num_stripped = bom_length + line.endswith("\r").cast("int")
    return when(num_stripped == 0, line).otherwise(
        line.substr(bom_length + 1, length(line) - num_stripped)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted
    ).otherwise(field)


def split_fields(line: ColumnOrName, separator: str, quoting: bool = True) -> Column:
    """Split a line into untrimmed fields.

    With ``quoting``, fully quoted fields are unquoted and may contain the separator; any other quote
    is treated as a literal. Only the few lines that contain a quote incur the extra parsing cost.
    """
    line = as_column(line)
    escaped_separator = re.escape(separator)
    plain_fields = split(line, escaped_separator, -1)
    if not quoting:
        return plain_fields
    field_pattern = lit(
        f"({_QUOTED_FIELD_PATTERN}|[^{escaped_separator}]*+){escaped_separator}"
    )
    raw_fields = regexp_extract_all(concat(line, lit(separator)), field_pattern, 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def last_position(header: ColumnOrName, name: Column) -> Column:
    """Return the 1-based position of the last occurrence of ``name`` in ``header``, or null if absent."""
    reverse_position = nullif(array_position(reverse(header), name), lit(0))
    return (size(header) - reverse_position + 1).cast("int")


def field_at(fields: ColumnOrName, position: Column | int) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    return empty_as_null(get(fields, position - 1))


def to_csv_record(values: ColumnOrName) -> Column:
    """Format an array of values as a standard CSV record with minimal quoting."""

    def needs_quotes(text: Column) -> Column:
        return text.rlike('[,"\\r\\n]')

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(needs_quotes(value), quoted).otherwise(value)

    # Check the whole record first so that most records skip the per-value check.
    fields = when(
        needs_quotes(array_join(values, "")), transform(values, quote_if_needed)
    ).otherwise(as_column(values))
    return array_join(fields, ",", "")
