"""Parsing of numbers and measurements. Malformed values return null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, trim, when

from casemill.functions.text import (
    ColumnOrName,
    as_column,
    clean_name,
    empty_as_null,
    nested_literal,
)

# Conversion factors to years and kilograms, as (numerator, denominator) pairs.
YEARS_PER_UNIT = {
    "DEC": (10, 1),
    "YR": (1, 1),
    "MON": (1, 12),
    "WK": (7, 365.25),
    "DY": (1, 365.25),
    "HR": (1, 8766),
}
KILOGRAMS_PER_UNIT = {"KG": (1, 1), "LBS": (0.45359237, 1), "GMS": (1, 1000)}


def parse_integer(text: ColumnOrName, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def is_unsigned_decimal(text: ColumnOrName) -> Column:
    """Return whether the text is ASCII digits, optionally followed by a decimal point and more digits."""
    return as_column(text).rlike(r"\A[0-9]+(\.[0-9]+)?\z")


def _convert_units(
    amount: ColumnOrName, unit: ColumnOrName, factors: Mapping[str, tuple]
) -> Column:
    amount = trim(amount)
    factor = nested_literal(factors, "map<string, array<double>>")[clean_name(unit)]
    return when(
        is_unsigned_decimal(amount), amount.try_cast("double") * factor[0] / factor[1]
    )


def age_in_years(age: ColumnOrName = "age", unit: ColumnOrName = "age_cod") -> Column:
    return _convert_units(age, unit, YEARS_PER_UNIT)


def weight_in_kilograms(
    weight: ColumnOrName = "wt", unit: ColumnOrName = "wt_cod"
) -> Column:
    return _convert_units(weight, unit, KILOGRAMS_PER_UNIT)


def normalize_application_number(text: ColumnOrName) -> Column:
    """Extract the first digit sequence and strip leading zeros, so that ``NDA 4711`` matches ``004711``."""
    return empty_as_null(regexp_extract(text, r"\A[^0-9]*+0*+([0-9]*)", 1))
