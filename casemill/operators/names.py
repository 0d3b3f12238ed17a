"""Aggregate drug names, reaction terms and outcome codes per report.

A *list* is used to match cases: a report's non-null values including duplicates, sorted by raw code point,
joined with ``|`` and only then upper-cased. It is null if there are no values. A *set* is used for counts
in analyses: the distinct normalized values as a sorted array.
"""

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    trim,
    udf,
    when,
)

from casemill.functions.text import DIGEST_LENGTH, ColumnOrName, fold_case, hash_if_long
from casemill.operators.harmonize import select_era_rows, union_by_name
from casemill.operators.skew import split_hot_keys
from casemill.schemas import ERAS, REPORT_KEY, SUSPECT_ROLES
from casemill.session import register_module_by_value
from casemill.sources.tables import Tables

register_module_by_value(__name__)

SEPARATOR = "|"
BINARY_COLLATION = "UTF8_BINARY"
HOT_REPORT_THRESHOLD = 20_000

# Supported output columns, mapped to their source columns in :func:`union_name_rows`.
LIST_SOURCE_COLUMNS = {"drugname_list": "drugname", "reac_pt_list": "pt"}
SET_SOURCE_COLUMNS = {
    "drugs": "drugname",
    "suspect_drugs": "suspect_name",
    "primary_suspects": "primary_suspect_name",
    "reactions": "pt",
    "outcomes": "outc_cod",
    "sources": "rpsr_cod",
}

# Run-length encoding: a name and its number of occurrences in a report.
_RUN_TYPE_TEMPLATE = "struct<name: {}, count: bigint>"

_ROLES_BY_COLUMN = {
    "suspect_name": SUSPECT_ROLES,
    "primary_suspect_name": SUSPECT_ROLES[:1],
}
_SUBJECT_BY_COLUMN = {"pt": "reac", "outc_cod": "outc", "rpsr_cod": "rpsr"}


def _get_source_columns(output_columns: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            (LIST_SOURCE_COLUMNS | SET_SOURCE_COLUMNS)[name] for name in output_columns
        )
    )


def union_name_rows(
    tables: Tables,
    output_columns: Sequence[str],
    *extra_columns: str,
    eras: Sequence[str] = ERAS,
) -> DataFrame:
    """Union the detail rows needed for ``output_columns`` so that they can be aggregated in a single shuffle."""
    sources = _get_source_columns(output_columns)
    role_columns = {
        source: when(col("role_cod").isin(*roles), col("drugname"))
        for source, roles in _ROLES_BY_COLUMN.items()
        if source in sources
    }
    dfs = []
    for era in eras:
        if role_columns:
            dfs.append(
                select_era_rows(
                    tables, "drug", era, "drugname", "role_cod", *extra_columns
                ).withColumns(role_columns)
            )
        elif "drugname" in sources:
            dfs.append(select_era_rows(tables, "drug", era, "drugname", *extra_columns))
        dfs += [
            select_era_rows(
                tables, _SUBJECT_BY_COLUMN[source], era, source, *extra_columns
            )
            for source in sources
            if source in _SUBJECT_BY_COLUMN
        ]
    return union_by_name(dfs)


def aggregate_names(
    names: DataFrame,
    output_columns: Sequence[str],
    keys: Sequence[str] = REPORT_KEY,
    *,
    shorten: bool = False,
    collation: str = BINARY_COLLATION,
    limit: int = HOT_REPORT_THRESHOLD,
) -> DataFrame:
    """Aggregate :func:`union_name_rows` to one row per key, with the lists and sets in ``output_columns``.

    ``shorten`` applies :func:`~casemill.functions.text.hash_if_long` to each list, which is enough for equality
    checks. Lists are sorted using the given Spark ``collation``. Reports with more than about ``limit`` rows are
    pre-aggregated across the cluster to one count per name, so no single task receives all their rows.
    """
    sources = _get_source_columns(output_columns)
    list_columns = {
        name: LIST_SOURCE_COLUMNS[name]
        for name in output_columns
        if name in LIST_SOURCE_COLUMNS
    }
    set_columns = {
        name: SET_SOURCE_COLUMNS[name]
        for name in output_columns
        if name in SET_SOURCE_COLUMNS
    }

    # Use a separate projection per step so that Spark does not re-evaluate it at every reference in the next step.
    def aggregate_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(*(collect_list(source).alias(source) for source in sources))
            .withColumns(
                {
                    name: _sort_with_collation(source, "{}", collation)
                    for name, source in list_columns.items()
                }
            )
            .withColumns({name: _concat_names(name) for name in list_columns})
            .withColumns({name: hash_if_long(name) for name in list_columns if shorten})
            .select(
                *keys,
                *list_columns,
                *(_as_set(source).alias(name) for name, source in set_columns.items()),
            )
        )

    def aggregate_from_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, *sources)
            .count()
            .groupBy(*keys)
            .agg(*(_collect_runs(source).alias(source) for source in sources))
            .withColumns(
                {
                    name: _sort_with_collation(source, _RUN_TYPE_TEMPLATE, collation)
                    for name, source in list_columns.items()
                }
            )
            .withColumns(
                {
                    name: _hash_runs_if_long(name) if shorten else _expand_runs(name)
                    for name in list_columns
                }
            )
            .select(
                *keys,
                *list_columns,
                *(
                    _as_set(f"{source}.name").alias(name)
                    for name, source in set_columns.items()
                ),
            )
        )

    return split_hot_keys(
        names, keys, limit, usual=aggregate_rows, hot=aggregate_from_counts
    )


def _as_set(array_column: str) -> Column:
    normalized = transform(array_column, lambda value: fold_case(trim(value)))
    return sort_array(array_remove(array_distinct(normalized), ""))


def _sort_with_collation(
    array_column: str, element_type: str, collation: str
) -> Column:
    """Sort an array using ``collation``. In ``element_type``, ``{}`` is a placeholder for the string type."""
    collated_type, plain_type = (
        f"array<{element_type.format(string_type)}>"
        for string_type in (f"string collate {collation}", "string")
    )
    return sort_array(col(array_column).cast(collated_type)).cast(plain_type)


def _concat_names(sorted_names: ColumnOrName) -> Column:
    return when(size(sorted_names) > 0, fold_case(array_join(sorted_names, SEPARATOR)))


def _collect_runs(source: str) -> Column:
    return collect_list(
        when(isnotnull(source), struct(col(source).alias("name"), "count"))
    )


def _expand_runs(runs: str) -> Column:
    def expand_run(run: Column) -> Column:
        repeats = repeat(
            concat(run["name"], lit(SEPARATOR)), (run["count"] - 1).cast("int")
        )
        return concat(repeats, run["name"])

    return _concat_names(transform(runs, expand_run))


def _hash_runs_if_long(runs: str) -> Column:
    normalized_runs = transform(
        runs, lambda run: run.withField("name", fold_case(run["name"]))
    )
    return when(
        size(runs) > 0,
        udf(_stream_hash_if_long, "string", useArrow=True)(normalized_runs),
    )


def _iter_list_chunks(
    runs: Sequence[tuple[str, int]], repeats_per_chunk: int = 4096
) -> Iterator[bytes]:
    for position, (name, count) in enumerate(runs):
        delimited_name = (SEPARATOR + name).encode()
        yield delimited_name if position else name.encode()
        for offset in range(1, count, repeats_per_chunk):
            yield delimited_name * min(repeats_per_chunk, count - offset)


def _stream_hash_if_long(runs: Sequence[tuple[str, int]]) -> str:
    """Compute ``hash_if_long`` in chunks for a run-length encoded list that may be too large to build in memory."""
    digest, length = hashlib.sha256(), 0
    for chunk in _iter_list_chunks(runs):
        digest.update(chunk)
        length += len(chunk)
    return (
        digest.hexdigest()
        if length >= DIGEST_LENGTH
        else b"".join(_iter_list_chunks(runs)).decode()
    )
