"""Column expressions for file names and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from casemill.functions.text import ColumnOrName, empty_as_null, fold_case

# Captures the five RFC 3986 URL components with their delimiters, so only an absent component is empty.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_URL_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")


def last_segment(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def file_prefix(file_name: ColumnOrName) -> Column:
    """Return the lowercased four-character prefix that identifies a release file's contents."""
    return lower(substring(file_name, 1, 4))


def base_name(file_name: ColumnOrName) -> Column:
    """Return the uppercased file name without its extension."""
    return fold_case(regexp_replace(file_name, r"\.[^.]*\z", ""))


def release_of(file_name: ColumnOrName) -> Column:
    """Extract the release from a file name, e.g. ``2014Q3`` from ``DEMO14Q3.txt``, defaulting to ``unknown``."""
    quarter = empty_as_null(regexp_extract(fold_case(file_name), "[0-9]{2}Q[1-4]", 0))
    return coalesce(concat(lit("20"), quarter), lit("unknown"))


def _parse_url(url: ColumnOrName) -> dict[str, Column]:
    return {
        component: regexp_extract(url, _URL_PATTERN, group)
        for group, component in enumerate(_URL_COMPONENTS, 1)
    }


def url_file_name(url: ColumnOrName) -> Column:
    """Return the last path segment of a URL, excluding the query and fragment, without percent-decoding it."""
    return last_segment(_parse_url(url)["path"])


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/?[^/]*\z", "")
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(concat(acc, segment))
        )

    # A final dot segment refers to a directory, so append a trailing slash.
    normalized = regexp_replace(
        regexp_replace(path, r"\A(\.\.?(/|\z))+", ""), r"(/\.\.?)\z", "$1/"
    )
    return aggregate(
        regexp_extract_all(normalized, lit("/[^/]*|[^/]+"), 0), lit(""), apply_segment
    )


def resolve_url(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base_url`` per RFC 3986, preserving the query and fragment."""
    base, ref = _parse_url(base_url), _parse_url(href)
    overrides_authority = (ref["scheme"] != "") | (ref["authority"] != "")
    inherits_path = ~overrides_authority & (ref["path"] == "")
    base_is_root = (base["authority"] != "") & (base["path"] == "")
    path_prefix = (
        when(overrides_authority | ref["path"].startswith("/"), "")
        .when(base_is_root, "/")
        .otherwise(regexp_replace(base["path"], r"[^/]+\z", ""))
    )
    return concat(
        coalesce(empty_as_null(ref["scheme"]), base["scheme"]),
        when(overrides_authority, ref["authority"]).otherwise(base["authority"]),
        when(inherits_path, base["path"]).otherwise(
            _remove_dot_segments(concat(path_prefix, ref["path"]))
        ),
        when(inherits_path & (ref["query"] == ""), base["query"]).otherwise(
            ref["query"]
        ),
        ref["fragment"],
    )
