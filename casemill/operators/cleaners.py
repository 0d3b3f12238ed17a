"""User-defined cleaning rules for release file records.

A cleaner takes a :class:`Record` and returns its table's columns, in order. The columns are Spark expressions, so the
cleaner runs in the same scan that parses the files::

    def clean_drug(record):
        return {**record, "drugname": F.upper(record["drugname"]), "batch": record["batch_no"]}

    load_report_tables(spark, data_dir, out_dir, cleaners={"drug": clean_drug})
"""

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, when

from casemill.functions.delimited import field_at, last_position
from casemill.schemas import REPORT_COLUMNS


class Record(dict[str, Column]):
    """A mapping from a table's standard column names to a record's field expressions.

    Any other column in the source file can be looked up by its header name. Empty and missing fields are null.
    """

    def __init__(self, table: str):
        super().__init__(
            {
                name: field_at("values", position)
                for position, name in enumerate(REPORT_COLUMNS[table], 1)
            }
        )

    def __missing__(self, name: str) -> Column:
        return field_at("fields", last_position("header", lit(name)))


Cleaner = Callable[[Record], Mapping[str, Column]]
Cleaners = Mapping[str, Cleaner] | None


def _build_cleaner_expressions(cleaners: Cleaners) -> dict[str, Mapping[str, Column]]:
    if unknown_tables := sorted(set(cleaners or ()) - set(REPORT_COLUMNS)):
        raise ValueError(
            f"cleaners for tables that do not exist: {', '.join(unknown_tables)}"
        )
    return {
        table: cleaner(Record(table)) for table, cleaner in (cleaners or {}).items()
    }


def table_columns(cleaners: Cleaners) -> dict[str, tuple[str, ...]]:
    """Return the column names of all fourteen tables, using the standard columns for tables without a cleaner."""
    return REPORT_COLUMNS | {
        table: tuple(expressions)
        for table, expressions in _build_cleaner_expressions(cleaners).items()
    }


def cleaned_values(cleaners: Cleaners) -> Column:
    """Apply each table's cleaner to ``values``. Requires the ``table_name``, ``fields`` and ``header`` columns."""
    values = col("values")
    for table, expressions in _build_cleaner_expressions(cleaners).items():
        cleaned = array(
            *(coalesce(value.cast("string"), lit("")) for value in expressions.values())
        )
        values = when(col("table_name") == table, cleaned).otherwise(values)
    return values


def cleaning_signature(cleaners: Cleaners) -> str:
    """Return a short hash of the cleaner expressions for change detection."""
    return hashlib.sha256(
        repr(_build_cleaner_expressions(cleaners)).encode()
    ).hexdigest()[:8]
