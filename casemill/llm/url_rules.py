"""Allow or block URLs using the longest rule that matches their host and path."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    left,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
)

from casemill.llm.frames import lower_ascii, materialize_lookup
from casemill.operators.joins import null_safe_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Entries sort by precedence. "block" sorts after "allow", so it wins ties.
_ENTRY_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_ENTRY_DDL = "length int, host_length int, verdict string, rule string"

# Sentinel trie keys for a host's path subtree and the rules ending in a segment. No label or segment can equal them.
_PATHS, _ENDINGS = 0, 1


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def build_trie(entries: Iterable[tuple[str, str, tuple]]) -> dict:
    """Build a nested-dict trie from (host, path, entry) tuples, keyed by reversed host labels, then path segments."""
    root: dict = {}
    for host, path, entry in entries:
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *_reversed_host_labels(host),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        node[last_segment] = tuple(entry)
    return root


def _walk_trie(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and each descendant along ``keys``, stopping when the keys run out or one is missing."""
    keys = iter(keys)
    while node is not None:
        yield node
        node = node.get(next(keys, None))


def find_matching_entries(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield the entries for ``host`` and its parent domains whose path is a prefix of ``path``."""
    segments = path.split("/")
    for domain_node in _walk_trie(trie, _reversed_host_labels(host)):
        for node, segment in zip(
            _walk_trie(domain_node.get(_PATHS), segments), segments
        ):
            for length, entries_by_prefix in node.get(_ENDINGS, {}).items():
                if segment[:length] in entries_by_prefix:
                    yield entries_by_prefix[segment[:length]]


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = lower_ascii(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    verdict_error = raise_error(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    rule = concat(host, path)
    entry = struct(F.length(rule), F.length(host), verdict, rule).cast(
        f"struct<{_ENTRY_DDL}>"
    )
    active_rules = rules.filter(col("verdict").isNotNull())
    return active_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max(entry).alias("entry")
    )


def _match_by_trie(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    trie = addresses.sparkSession.sparkContext.broadcast(build_trie(entries.collect()))

    @arrow_udf(_ENTRY_DDL)
    def find_best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(find_matching_entries(trie.value, *pair), default=None)
                for pair in pairs
            ],
            _ENTRY_TYPE,
        )

    return addresses.withColumn("entry", find_best_match("host", "path"))


def _match_by_join(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    labels = split("host", r"\.")
    max_depth = entries.agg(F.max(size(labels))).first()[0] or 0
    depths = sequence(lit(0), least(size(labels), lit(max_depth)))
    domains = (
        addresses.select("host", "path").distinct().withColumn("depth", explode(depths))
    )
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -depth)"))
    entries = entries.toDF("domain", "beginning", "entry")
    prefix_lengths = entries.select(
        "domain", F.length("beginning").alias("length")
    ).distinct()
    prefixes = null_safe_join(domains, prefix_lengths, ["domain"]).withColumn(
        "beginning", left("path", "length")
    )
    matches = null_safe_join(prefixes, entries, ["domain", "beginning"])
    best_matches = matches.groupBy("host", "path").agg(F.max("entry").alias("entry"))
    return null_safe_join(addresses, best_matches, ["host", "path"], "left")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the best matching ``rule``, and the ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. A null or empty host or path is a wildcard, and rules with a null verdict are
    ignored. The longest rule takes precedence, with ties broken by longer host and then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. All input rows and columns are preserved, except that the four
    new columns replace any with the same names.

    Rule sets measured to be small are broadcast as a trie to avoid a shuffle. Larger ones fall back to a join.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    url = coalesce(col("url").cast("string"), lit(""))
    addresses = pages.select(
        struct("*").dropFields("host", "path", "rule", "verdict").alias("row"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    entries = materialize_lookup(_build_rule_entries(rules))
    matched = (_match_by_trie if entries.is_small else _match_by_join)(
        addresses, entries.rows
    )
    verdict = coalesce("entry.verdict", lit(default))
    return matched.select(
        "row.*", "host", "path", "entry.rule", verdict.alias("verdict")
    )
