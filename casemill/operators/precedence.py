"""Precedence rules for selecting the surviving report of a case and the surviving case among duplicates.

Strings compare by code point and null is greater than any string. ``legacy`` is greater than ``current``, so a
legacy report wins a tie on the id. The trailing keys are tie-breakers that give a total order, making results
independent of input row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, isnull, struct

from casemill.functions.numbers import parse_integer
from casemill.functions.text import descending_sort_key
from casemill.schemas import DEMOGRAPHICS

MAIN_KEYS = ("primaryid", "era", "fda_dt", "i_f_code", "isr")
CASE_KEYS = (*MAIN_KEYS, "caseid")
ALL_KEYS = (*CASE_KEYS, "caseversion", *DEMOGRAPHICS)

# Sorted ascending so that a follow-up (F) precedes an initial report (I). All other keys sort descending.
_ASCENDING_KEY = "i_f_code"


def precedence_order(keys: tuple[str, ...] = ALL_KEYS) -> list[Column]:
    """Return sort expressions that put the highest-precedence report first."""
    return [
        asc_nulls_last(key) if key == _ASCENDING_KEY else desc_nulls_first(key)
        for key in keys
    ]


def numeric_id() -> Column:
    """Parse ``primaryid`` as an integer. Used as the leading sort key, it ranks version 10 above version 9."""
    return parse_integer("primaryid", max_digits=18)


def precedence_struct(keys: tuple[str, ...] = CASE_KEYS) -> Column:
    """Build a struct that includes ``keys`` and compares greatest for the highest-precedence report.

    Its ``max`` selects that report in an aggregation, including alongside counts and in streaming state. The
    default keys are sufficient to rank distinct cases.
    """
    fields = []
    for key in keys:
        sort_prefix = descending_sort_key(key) if key == _ASCENDING_KEY else isnull(key)
        fields += [sort_prefix.alias(f"_before_{key}"), col(key)]
    return struct(*fields)
