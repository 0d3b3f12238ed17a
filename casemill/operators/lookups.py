"""Parse the product list and the country lookup from rows of ``file_name``, ``line_no`` and ``line``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, instr, regexp_replace, size, substr, when

from casemill.functions.delimited import field_at, clean_line, split_fields
from casemill.functions.text import fold_case
from casemill.operators.joins import null_safe_join
from casemill.schemas import COUNTRY_FIELDS, PRODUCT_FIELDS

PRODUCT_FILE = "products.txt"
PREVIOUS_PRODUCT_FILE = "products_previous.txt"
COUNTRY_FILE = "countries.csv"
COUNTRY_ALIAS_FILE = "country_aliases.csv"

PRODUCT_COLUMNS = (*PRODUCT_FIELDS, "drug_form", "route")


def _parse_data_lines(
    lines: DataFrame, file_names: Sequence[str], separator: str, quoting: bool
) -> DataFrame:
    data_lines = lines.filter(
        col("file_name").isin(*file_names) & (col("line_no") > 1)
    ).withColumn("line", clean_line())
    return data_lines.filter(col("line") != "").withColumn(
        "fields", split_fields("line", separator, quoting)
    )


def _map_fields_to_columns(
    data_lines: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    columns = {
        name: field_at("fields", position)
        for position, name in enumerate(field_names, 1)
    }
    return (
        data_lines.filter(size("fields") == len(field_names))
        .withColumns(columns)
        .drop("fields", "line")
    )


def _get_malformed_lines(
    data_lines: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    malformed = data_lines.filter(size("fields") != len(field_names))
    return malformed.select(
        "file_name", "line_no", size("fields").alias("found_fields"), "line"
    )


def _parse_product_lines(lines: DataFrame, file_name: str) -> DataFrame:
    return _parse_data_lines(lines, [file_name], "~", quoting=False)


def _parse_country_lines(lines: DataFrame) -> DataFrame:
    return _parse_data_lines(
        lines, [COUNTRY_FILE, COUNTRY_ALIAS_FILE], ",", quoting=True
    )


def product_drug_form(dfroute: Column) -> Column:
    """Extract the dosage form: the text before the last semicolon."""
    return when(dfroute.contains(";"), regexp_replace(dfroute, r";[^;]*\z", ""))


def product_route(dfroute: Column) -> Column:
    """Extract the route of administration: the text after the first semicolon."""
    return when(dfroute.contains(";"), substr(dfroute, instr(dfroute, ";") + 1))


def read_products(lines: DataFrame, file_name: str = PRODUCT_FILE) -> DataFrame:
    """Parse a product file's well-formed lines into :data:`PRODUCT_COLUMNS`, keeping ``file_name`` and ``line_no``."""
    dfroute = col("dfroute")
    products = _map_fields_to_columns(
        _parse_product_lines(lines, file_name), PRODUCT_FIELDS
    )
    return products.withColumns(
        {"drug_form": product_drug_form(dfroute), "route": product_route(dfroute)}
    )


def rejected_product_lines(lines: DataFrame) -> DataFrame:
    """Return the product file lines with the wrong number of fields."""
    return _get_malformed_lines(
        _parse_product_lines(lines, PRODUCT_FILE), PRODUCT_FIELDS
    )


def read_country_codes(lines: DataFrame) -> DataFrame:
    """Parse the standard country names and aliases with their codes.

    ``name_clash`` flags names that are duplicates after upper-casing, since they would fan out reports in a join.
    """
    countries = _map_fields_to_columns(
        _parse_country_lines(lines), COUNTRY_FIELDS
    ).withColumn("folded", fold_case("country_name"))
    name_counts = countries.groupBy("folded").agg(count("folded").alias("uses"))
    return null_safe_join(countries, name_counts, ["folded"]).select(
        *COUNTRY_FIELDS,
        (col("file_name") == COUNTRY_ALIAS_FILE).alias("is_alias"),
        (col("uses") > 1).alias("name_clash"),
    )


def rejected_country_lines(lines: DataFrame) -> DataFrame:
    """Return the country file lines with the wrong number of fields."""
    return _get_malformed_lines(_parse_country_lines(lines), COUNTRY_FIELDS)
