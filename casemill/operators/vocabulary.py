"""Match free-text drug names against the product vocabulary.

Both searches use equi-joins on blocking keys and return exact results: each term is indexed by keys that
any matching name must also produce, and only the resulting candidate pairs are compared in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    contains,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    substr,
)

from casemill.functions.text import clean_name
from casemill.operators.harmonize import select_both_eras
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import first_per_key
from casemill.operators.lookups import read_products
from casemill.sources.tables import Tables

_WORD_CHARACTER = "[A-Z0-9]"


def count_drug_mentions(tables: Tables) -> DataFrame:
    """Return each cleaned drug ``name`` with its row count across both eras as ``mentions``."""
    names = select_both_eras(tables, "drug", "drugname").select(
        clean_name("drugname").alias("name")
    )
    return (
        names.groupBy("name")
        .agg(count("*").alias("mentions"))
        .filter(isnotnull("name"))
    )


def product_terms(tables: Tables) -> DataFrame:
    """Return each cleaned trade name and ingredient as a ``term``, with its alphabetically first ``ingredient``."""
    terms = read_products(tables["lookup_lines"]).select(
        explode(array(clean_name("trade_name"), clean_name("ingredient"))).alias(
            "term"
        ),
        clean_name("ingredient").alias("ingredient"),
    )
    return (
        terms.filter(isnotnull("term"))
        .groupBy("term")
        .agg(F.min("ingredient").alias("ingredient"))
    )


def _tokenize(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(text_col, lit(f"{_WORD_CHARACTER}+|[^ ]"), 0)
    )


def match_longest_term(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each ``name`` to the longest ``term`` it contains on word boundaries, dropping unmatched names.

    Every token of a matching term is also a token of the name, so each term is indexed by its rarest token.
    """
    term_tokens = terms.withColumn("token", explode(_tokenize("term")))
    with_counts = term_tokens.join(term_tokens.groupBy("token").count(), "token")
    term_index = first_per_key(
        with_counts, ["term"], ["count", length("token").desc(), "token"]
    ).drop("count")

    escaped_term = regexp_replace("term", r"(\p{Punct})", r"\\$1")
    pattern = concat(
        lit(f"(?<!{_WORD_CHARACTER})"), escaped_term, lit(f"(?!{_WORD_CHARACTER})")
    )
    probes = names.select("name", explode(_tokenize("name")).alias("token"))
    candidates = null_safe_join(probes, Lookup.store(term_index), ["token"])
    matches = candidates.filter(contains("name", "term") & regexp_like("name", pattern))
    return first_per_key(
        matches.drop("token"), ["name"], [length("term").desc(), "term"]
    )


def with_ingredient(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the ``ingredient`` of the term matching each ``name``, dropping unmatched rows.

    Each distinct name is matched once. ``df`` should be materialized.
    """
    matches = match_longest_term(df.select("name").distinct(), terms).dropna(
        subset="ingredient"
    )
    return null_safe_join(
        df, Lookup.store(matches.select("name", "ingredient")), ["name"]
    )


def _segment(text_col: str, shift: Column, num_segments: int) -> Column:
    """Extract the substring at segment ``part`` of a term of length ``term_length``, offset by ``shift``."""
    start, end = (
        floor((col("part") + step) * col("term_length") / num_segments).cast("int")
        for step in (0, 1)
    )
    return substr(text_col, start + shift + 1, end - start)


def terms_within_distance(
    names: DataFrame, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Join ``names`` to every ``term`` within ``max_distance`` edits and add the Levenshtein ``distance``.

    Each term is split into ``max_distance + 1`` segments, so at least one appears unchanged in a match, with
    its offset bounded by the edits on either side of it (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    part = col("part")
    name_length = length("name")
    parts = explode(sequence(lit(0), lit(max_distance)))
    term_index = terms.select(
        "term", length("term").alias("term_length"), parts.alias("part")
    )
    term_index = term_index.withColumn(
        "segment", _segment("term", lit(0), num_segments)
    )

    length_diff = name_length - col("term_length")
    parts_after = max_distance - part
    shifts = sequence(
        greatest(-part, length_diff - parts_after),
        least(part, length_diff + parts_after),
    )
    probes = (
        names.withColumn(
            "term_length",
            explode(sequence(name_length - max_distance, name_length + max_distance)),
        )
        .withColumn("part", parts)
        .withColumn("shift", explode(shifts))
        .withColumn("segment", _segment("name", col("shift"), num_segments))
    )
    return (
        null_safe_join(probes, Lookup(term_index), ["segment", "term_length", "part"])
        .select(
            *names.columns,
            "term",
            levenshtein("name", "term", max_distance).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
