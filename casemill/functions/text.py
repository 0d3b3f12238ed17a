"""Column expressions for cleaning and comparing free-text report fields."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    nullif,
    octet_length,
    sha2,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
)

ColumnOrName = Column | str

# Length of a SHA-256 digest in hex digits.
DIGEST_LENGTH = 64

_INVALID_UTF8_BYTES = (b"\xff", b"\xfe")


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def string_literal(value: object = None) -> Column:
    """Return a string literal, or a string-typed null if no value is given."""
    return lit(value).cast("string")


def nested_literal(value: object, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def fold_case(text: ColumnOrName) -> Column:
    """Uppercase text for case-insensitive comparison, using locale-independent Unicode rules."""
    return upper(text)


def empty_as_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def clean_name(text: ColumnOrName) -> Column:
    """Trim and uppercase a name or code, returning null if the result is empty."""
    return fold_case(empty_as_null(trim(text)))


def hash_if_long(text: ColumnOrName) -> Column:
    """Return a bounded-size equality key: ``text`` itself if short, otherwise its SHA-256 digest."""
    text = as_column(text)
    return when(octet_length(text) < DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def row_digest(*columns: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest of the string columns for null-safe row comparison."""
    separator, null_sentinel = (
        lit(byte).cast("string") for byte in _INVALID_UTF8_BYTES
    )
    return unhex(
        sha2(
            call_function("array_join", array(*columns), separator, null_sentinel), 256
        )
    )


def descending_sort_key(text: ColumnOrName) -> Column:
    """Build a reverse-order sort key: the complemented bytes in hex, plus a terminator above every hex digit."""
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null."""
    return reduce(operator.and_, (isnotnull(column) for column in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if there are none."""
    return empty_as_null(
        concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        )
    )


def tokens(*array_columns: str, **values: ColumnOrName) -> Column:
    """Build ``name=value`` tokens from the elements of ``array_columns`` and the non-null ``values``.

    The name prefix prevents collisions between tokens from different fields.
    """

    def add_prefix(name: str, value: ColumnOrName) -> Column:
        return concat(lit(f"{name}="), value)

    def prefix_elements(name: str) -> Column:
        return transform(name, lambda element: add_prefix(name, element))

    scalar_tokens = array_compact(
        array(*(add_prefix(name, value) for name, value in values.items()))
    )
    return concat(*map(prefix_elements, array_columns), scalar_tokens)
