"""Unique cases with their drugs, reactions and outcomes, used as the base table for analysis jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from casemill.operators import dedup
from casemill.operators.harmonize import REPORT_FIELDS
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROFILES_TABLE = "case_profiles"

_SET_COLUMNS = ("drugs", "suspect_drugs", "primary_suspects", "reactions", "outcomes")
_SOURCE_TABLES = (*dedup.TABLES_READ, "outc", "outc_legacy", "country_code")


def case_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per unique case, with its top-ranked report and its sets of drugs, reactions and outcomes.

    If the table is written to ``data_dir``, analysis jobs reuse it and skip deduplication until the source
    report tables change.
    """
    tables = InputTables(spark, data_dir)
    signature = tables.signature(*_SOURCE_TABLES)
    return Warehouse(spark, out_dir).replace_table(
        PROFILES_TABLE, dedup.unique_cases(tables, *_SET_COLUMNS), made_from=signature
    )


def load_cases(tables: InputTables, *set_cols: str) -> DataFrame:
    """Load stored case profiles, falling back to :func:`~casemill.operators.dedup.unique_cases` if missing or stale."""
    stored = tables.stored
    if PROFILES_TABLE in stored:
        if stored.description(PROFILES_TABLE)["made_from"] == tables.signature(
            *_SOURCE_TABLES
        ):
            return stored[PROFILES_TABLE].select(*REPORT_FIELDS, *set_cols)
        log.warning(
            "the report tables have changed since %s was stored; deduplicating afresh",
            PROFILES_TABLE,
        )
    return dedup.unique_cases(tables, *set_cols)
