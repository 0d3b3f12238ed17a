"""Reference SQL definitions of job results, in the DuckDB dialect.

Each ``.sql`` file is stored next to its job and contains one query over the input tables and the
definitions listed in its ``-- uses:`` directive. A ``{{name}}`` placeholder inlines a full definition so it can
be applied to other tables with the same names. The SQL is only used to validate the jobs, which never run it.
"""

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(statement: str) -> Iterable[str]:
    """Yield the names of a statement's transitive dependencies, each after its own dependencies."""
    for line in statement.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
                yield from _resolve_dependencies(_load_statements()[name])
                yield name


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _load_statements()


def prepend_dependencies(statement: str) -> str:
    """Make a statement self-contained by prepending its dependencies as CTEs and expanding placeholders."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    if ctes:
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_sql_definition(match[1]), statement
    )


def get_sql_definition(name: str) -> str:
    """Return the self-contained reference query for the named job."""
    return prepend_dependencies(_load_statements()[name])
