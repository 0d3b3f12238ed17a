"""Parsing of ``yyyyMMdd`` report dates. Invalid dates and dates outside 1900 to 2099 parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    quarter,
    rpad,
    trunc,
    when,
    year,
)

from casemill.functions.text import ColumnOrName, as_column


def parse_full_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string of exactly eight digits into a date."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(19|20)[0-9]{6}\z"), iso_date.try_cast("date"))


def parse_partial_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy``, ``yyyyMM`` or ``yyyyMMdd`` into a date, defaulting a missing month or day to 1."""
    return when(F.length(text).isin(4, 6, 8), parse_full_date(rpad(text, 8, "01")))


def date_precision(text: ColumnOrName) -> Column:
    """Return the precision of a valid partial date: ``year``, ``month`` or ``day``."""
    length = F.length(text)
    return when(length == 4, "year").when(length == 6, "month").otherwise("day")


def quarter_label(date: ColumnOrName) -> Column:
    """Format a date as its calendar quarter, e.g. ``2014Q3``."""
    return concat(year(date).cast("string"), lit("Q"), quarter(date).cast("string"))


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")
