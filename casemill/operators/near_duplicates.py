"""Detect near-duplicate cases: exact match on sex and country, fuzzy match on age, event date, drugs and reactions."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    least,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from casemill.functions.dates import parse_full_date
from casemill.functions.numbers import parse_integer
from casemill.operators import blocking, similarity
from casemill.operators.components import build_star_edges
from casemill.operators.keyed import first_per_key
from casemill.sources.scratch import materialize

PROFILE_COLUMNS = ("sex", "reporter_country", "years", "day", "drugs", "reactions")

# Block on a drug and a reaction, unless both cases have more drug-reaction combinations than this.
_MAX_COMBINATIONS = 256


@dataclass(frozen=True)
class Tolerance:
    """Near-duplicate thresholds: maximum age and date differences, and minimum Jaccard similarity for each set."""

    years: int = 1
    days: int = 7
    similarity: Fraction = Fraction(1, 2)


def with_profile(cases: DataFrame) -> DataFrame:
    """Add ``years`` (the age as an integer) and ``day`` (the event date as days since the Unix epoch)."""
    return cases.withColumns(
        {
            "years": parse_integer("age", max_digits=9),
            "day": unix_date(parse_full_date("event_dt")),
        }
    )


def filter_complete_profiles(profiles: DataFrame) -> DataFrame:
    """Return the cases with an id, no nulls in :data:`PROFILE_COLUMNS`, and at least one drug and one reaction."""
    return profiles.dropna(subset=["caseid", *PROFILE_COLUMNS]).filter(
        (size("drugs") > 0) & (size("reactions") > 0)
    )


def generate_blocking_keys(
    sorted_profiles: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Generate (``caseid``, ``key``) rows such that near duplicates share at least one blocking key.

    ``sorted_profiles`` comes from :func:`~casemill.operators.similarity.sort_members_by_frequency`. Each key hashes
    sex, country, an age bucket, a date bucket, one of the rarest drugs and one of the rarest reactions.
    """
    threshold = tolerance.similarity
    num_combinations = size("drugs").cast("bigint") * size("reactions")
    can_match_small_case = num_combinations <= int(_MAX_COMBINATIONS / threshold**2)
    reactions = concat(
        when(
            can_match_small_case, similarity.prefix("reactions.member", threshold)
        ).otherwise(array()),
        when(num_combinations > _MAX_COMBINATIONS, array(lit(""))).otherwise(array()),
    )
    key_parts = {
        "age_cell": similarity.neighbor_buckets(col("years"), tolerance.years),
        "date_cell": similarity.neighbor_buckets(col("day"), tolerance.days),
        "reaction": reactions,
        "drug": similarity.prefix("drugs.member", threshold),
    }
    keys = sorted_profiles.withColumns(key_parts).select(
        "caseid", "sex", "reporter_country", *key_parts
    )
    for part in key_parts:
        keys = keys.withColumn(part, explode(part))
    return keys.select(
        "caseid", xxhash64("sex", "reporter_country", *key_parts).alias("key")
    )


def _generate_profile_blocking_keys(
    profiles: DataFrame, tolerance: Tolerance
) -> DataFrame:
    return generate_blocking_keys(
        similarity.sort_members_by_frequency(
            profiles.select("caseid", *PROFILE_COLUMNS), "drugs", "reactions"
        ),
        tolerance,
    )


def _filter_near_duplicates(
    candidates: DataFrame, profiles: DataFrame, tolerance: Tolerance
) -> DataFrame:
    pairs = blocking.join_pair_attributes(candidates, profiles, PROFILE_COLUMNS)
    demographics_match = (
        (col("sex_a") == col("sex_b"))
        & (col("reporter_country_a") == col("reporter_country_b"))
        & (F.abs(col("years_a") - col("years_b")) <= tolerance.years)
    )
    scored = pairs.filter(demographics_match).select(
        "caseid_a",
        "caseid_b",
        F.abs(col("day_a") - col("day_b")).alias("days_apart"),
        similarity.jaccard("drugs_a", "drugs_b").alias("drug_similarity"),
        similarity.jaccard("reactions_a", "reactions_b").alias("reaction_similarity"),
    )
    is_similar = least("drug_similarity", "reaction_similarity") >= float(
        tolerance.similarity
    )
    return scored.filter((col("days_apart") <= tolerance.days) & is_similar)


def find_near_duplicate_pairs(profiles: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return all near-duplicate pairs with their date difference and similarity scores.

    ``profiles`` should be the materialized output of :func:`filter_complete_profiles`.
    """
    return _filter_near_duplicates(
        blocking.generate_candidate_pairs(
            _generate_profile_blocking_keys(profiles, tolerance)
        ),
        profiles,
        tolerance,
    )


def build_near_duplicate_edges(
    profiles: DataFrame, tolerance: Tolerance, scouts: int = blocking.PIVOTS_PER_BLOCK
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as :func:`find_near_duplicate_pairs`.

    This avoids enumerating every pair. Cases with identical profiles are linked to one representative, and only
    the representatives are compared.
    """
    profiles = profiles.withColumn(
        "profile", sha2(to_json(struct(*PROFILE_COLUMNS)), 256)
    )
    representatives = materialize(
        first_per_key(profiles, ["profile"], ["caseid"]).select(
            "caseid", *PROFILE_COLUMNS
        )
    )
    filter_matches = partial(
        _filter_near_duplicates, profiles=representatives, tolerance=tolerance
    )
    cross_profile_edges = blocking.find_spanning_edges(
        _generate_profile_blocking_keys(representatives, tolerance),
        filter_matches,
        scouts,
    )
    return build_star_edges(profiles, "caseid", "profile").union(cross_profile_edges)
