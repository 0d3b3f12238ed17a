"""Impute a report's single missing demographic field from another report of the same case.

A *donor* is a report with a case id and no missing fields. A report missing exactly one field takes the
lexicographic maximum among its case's donors that match it on the other fields. An imputed report equals
an existing donor, so imputation never creates a new donor value and all fields can be imputed in one pass.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from casemill.functions.text import all_not_null, string_literal
from casemill.operators.joins import null_safe_join
from casemill.operators.skew import Transform, split_hot_keys
from casemill.schemas import DEMOGRAPHICS

HOT_CASE_THRESHOLD = 500


def filter_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with no nulls in ``columns``."""
    return df.filter(all_not_null(columns))


def filter_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with at least one null in ``columns``."""
    return df.filter(~all_not_null(columns))


def get_donor_values(
    reports: DataFrame,
    keys: Sequence[str] = ("caseid",),
    fields: Sequence[str] = DEMOGRAPHICS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per donor and ``field_name``, with the keys, other fields and the field's ``default_value``.

    The named field's own column is null, so each row matches the reports it can impute in a null-safe join.
    """

    def build_donor_struct(target: str) -> Column:
        masked_fields = [
            string_literal().alias(field) if field == target else col(field)
            for field in fields
        ]
        return struct(
            lit(target).alias("field_name"),
            *masked_fields,
            col(target).alias("default_value"),
        )

    donors = filter_complete(reports, [*keys, *fields])
    return donors.select(*keys, inline(array(*map(build_donor_struct, only or fields))))


def select_max_donor_values(donor_values: DataFrame) -> DataFrame:
    """Aggregate :func:`get_donor_values` to the maximum ``default_value``, grouping by all other columns."""
    group_columns = donor_values.drop("default_value").columns
    return donor_values.groupBy(*group_columns).agg(
        F.max("default_value").alias("default_value")
    )


def impute_single_missing(
    reports: DataFrame,
    keys: Sequence[str] = ("caseid",),
    fields: Sequence[str] = DEMOGRAPHICS,
    *,
    only: Sequence[str] | None = None,
    then: Transform = lambda df: df,
    then_if_hot: Transform | None = None,
    limit: int = HOT_CASE_THRESHOLD,
) -> DataFrame:
    """Impute ``fields``, or just those in ``only``, and record the imputed field in ``imputed_field_name``.

    Regular cases use a single window. Hot cases, with more than about ``limit`` reports, are joined to their
    pre-aggregated donor values instead. Pass a downstream per-case transform as ``then`` to reuse the window's
    shuffle, and use ``then_if_hot`` if hot cases need a different implementation.
    """
    missing_field_name = coalesce(
        *(when(isnull(field), field) for field in only or fields)
    )

    def fill_missing(df: DataFrame, has_donor: Column, get_value) -> DataFrame:
        imputed_columns = {
            field: coalesce(field, get_value(field)) for field in only or fields
        }
        imputed = df.withColumns(
            {
                **imputed_columns,
                "imputed_field_name": when(has_donor, missing_field_name),
            }
        )
        return imputed.select(*reports.columns, "imputed_field_name")

    def matches_report(donor: Column) -> Column:
        return reduce(
            operator.and_,
            (isnull(field) | (donor[field] == col(field)) for field in fields),
        )

    def impute_with_window(df: DataFrame) -> DataFrame:
        donor_struct = when(all_not_null([*keys, *fields]), struct(*fields))
        has_one_null = sum(isnull(field).cast("int") for field in fields) == 1
        df = df.withColumn(
            "_donors", collect_set(donor_struct).over(Window.partitionBy(*keys))
        )
        df = df.withColumn(
            "_donor", when(has_one_null, array_max(F.filter("_donors", matches_report)))
        )
        return then(fill_missing(df, isnotnull("_donor"), col("_donor").getField))

    def impute_with_join(df: DataFrame) -> DataFrame:
        df = null_safe_join(
            df,
            select_max_donor_values(get_donor_values(df, keys, fields, only)),
            [*keys, *fields],
            "left",
        )
        return (then_if_hot or then)(
            fill_missing(df, isnotnull("default_value"), lambda _: col("default_value"))
        )

    return split_hot_keys(
        reports, keys, limit, usual=impute_with_window, hot=impute_with_join
    )
