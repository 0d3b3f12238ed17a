"""Probabilistic record linkage: score pairs of unique cases, including incomplete ones, with a fitted model."""

import math
import operator
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    equal_null,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from casemill.operators import blocking, similarity
from casemill.operators.components import build_star_edges
from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.match_model import INITIAL_RATES, fit_match_model
from casemill.operators.near_duplicates import (
    Tolerance,
    generate_blocking_keys,
    with_profile,
)
from casemill.plans.deduplication.profiles import load_cases
from casemill.schemas import DEMOGRAPHICS
from casemill.sources.scratch import materialize, materialize_all
from casemill.sources.tables import InputTables, create_small_df
from casemill.sources.warehouse import Warehouse

NAME_SETS = ("drugs", "reactions")
FIELDS = (*DEMOGRAPHICS, *NAME_SETS)

# Prior for candidate generation: agreement qualifies a pair if it would yield a match at this duplicate rate.
_MAX_DUPLICATE_SHARE = 0.1

# Cases with at least this many distinctive names are compared at this name similarity, regardless of other fields.
_MIN_NAMES = 5
_NAME_SIMILARITY = Fraction(3, 4)

# Names are correlated: drugs co-occur in regimens and reactions in syndromes. The surprisal of each
# shared name after the rarest is therefore scaled by this factor.
_ADDITIONAL_NAME_WEIGHT = 0.5

# Broadcast the ids of exact duplicates up to this size to avoid shuffling all profiles.
_COPY_ID_BYTES = 64 << 20


def _materialize_named_cases(tables: InputTables) -> DataFrame:
    """Materialize the cases that have a ``caseid`` and at least one drug or reaction."""
    cases = with_profile(load_cases(tables, *NAME_SETS))
    cases = cases.filter(isnotnull("caseid") & (size("drugs") + size("reactions") > 0))
    return materialize(cases.select("caseid", "day", "years", *FIELDS))


def _build_frequency_profiles(cases: DataFrame) -> DataFrame:
    """Annotate each name with its frequency, and add each demographic value's frequency as ``<field>_cases``."""
    profiles = similarity.sort_members_by_frequency(cases, *NAME_SETS)
    counts = (
        cases.dropna(subset=field).groupBy(field).count() for field in DEMOGRAPHICS
    )
    for field, field_counts in zip(DEMOGRAPHICS, materialize_all(*counts)):
        frequencies = Lookup(
            field_counts.toDF(field, f"{field}_cases"), similarity.MAX_COUNTS_BYTES
        )
        profiles = null_safe_join(profiles, frequencies, [field], "left")
    return profiles


def _names_surprisal(names: Column, case_count: int) -> Column:
    surprisals = transform(names, lambda name: -log(name["cases"] / case_count))
    max_surprisal = coalesce(array_max(surprisals), lit(0.0))
    return max_surprisal + _ADDITIONAL_NAME_WEIGHT * aggregate(
        surprisals, -max_surprisal, lambda acc, x: acc + x
    )


def _with_agreement_weights(profiles: DataFrame, case_count: int) -> DataFrame:
    """Add ``<field>_worth``: the match weight of exact agreement on the field, under the initial rates."""

    def agreement_weight(field: str) -> Column:
        log_agreement_rate = math.log(INITIAL_RATES[field]["same"])
        if field in NAME_SETS:
            return (
                _names_surprisal(col(field), case_count)
                + size(field) * log_agreement_rate
            )
        return coalesce(
            -log(col(f"{field}_cases") / case_count) + log_agreement_rate, lit(0.0)
        )

    return materialize(
        profiles.withColumns(
            {f"{field}_worth": agreement_weight(field) for field in FIELDS}
        )
    )


def _can_reach_threshold(excluded: set[str], min_weight: float) -> Column:
    """Check whether agreement on all but the ``excluded`` fields reaches ``min_weight``."""
    return (
        sum(col(f"{field}_worth") for field in FIELDS if field not in excluded)
        >= min_weight
    )


def _agreement_keys(min_weight: float, tolerance: Tolerance) -> Column:
    """Build a case's blocking keys, each hashing a subset of fields that could produce a match on its own.

    A key may exclude any demographics, or one name set. Keys made redundant by a less restrictive key are omitted.
    If the remaining fields fall below ``min_weight`` without a name set, one of its rarest names replaces the set.
    """

    def hash_fields_except(excluded: set[str]) -> Column:
        return xxhash64(
            lit(" ".join(sorted(excluded))),
            *(field for field in FIELDS if field not in excluded),
        )

    def build_minimal_key(excluded: set[str]) -> Column:
        minimality_checks = (
            ~_can_reach_threshold(excluded | {field}, min_weight)
            for field in DEMOGRAPHICS
            if field not in excluded
        )
        return when(
            reduce(
                operator.and_,
                minimality_checks,
                _can_reach_threshold(excluded, min_weight),
            ),
            hash_fields_except(excluded),
        )

    def build_keys_without_name_set(field: str) -> Column:
        rarest_names = similarity.prefix(f"{field}.member", tolerance.similarity)
        base_key = hash_fields_except({field})
        per_name_keys = zip_with(
            rarest_names,
            array_repeat(base_key, size(rarest_names)),
            lambda a, b: xxhash64(a, b),
        )
        keys = when(_can_reach_threshold({field}, min_weight), array(base_key)).when(
            _can_reach_threshold(set(), min_weight), per_name_keys
        )
        return keys.otherwise(array())

    exclusion_sets = (
        set(excluded)
        for count in range(len(DEMOGRAPHICS))
        for excluded in combinations(DEMOGRAPHICS, count + 1)
    )
    return concat(
        array_compact(array(*map(build_minimal_key, exclusion_sets))),
        *map(build_keys_without_name_set, NAME_SETS),
    )


def _all_names(suffix: str = "") -> Column:
    """Combine a case's drugs and reactions into one array, sorted by ascending frequency."""

    def tag_with_field(field: str) -> Column:
        return transform(
            f"{field}{suffix}", lambda name: name.withField("field", lit(field))
        )

    return sort_array(concat(*map(tag_with_field, NAME_SETS)))


def _generate_candidate_pairs(
    profiles: DataFrame, min_weight: float, tolerance: Tolerance
) -> DataFrame:
    """Return candidate pairs joined to both profiles, using the same criteria for any case or block size.

    Candidates are exact duplicates, cases that share an agreement key, cases with highly similar names that could
    produce a match on their own, and near duplicates within ``tolerance``, where a field missing on both sides
    counts as equal.
    """
    has_enough_names = size("drugs") + size("reactions") >= _MIN_NAMES
    profiles = profiles.withColumn(
        "has_telling_names",
        has_enough_names & _can_reach_threshold(set(DEMOGRAPHICS), min_weight),
    )
    digests = profiles.select(
        "caseid", unhex(sha2(to_json(struct(*FIELDS)), 256)).alias("profile")
    )
    exact_pairs = materialize(
        build_star_edges(digests, "caseid", "profile").filter(col("a") != col("b"))
    )
    duplicate_ids = Lookup(exact_pairs.select(col("b").alias("caseid")), _COPY_ID_BYTES)
    distinct_profiles = null_safe_join(profiles, duplicate_ids, ["caseid"], "anti")
    distinct_profiles = (
        distinct_profiles if duplicate_ids.is_small else materialize(distinct_profiles)
    )

    name_profiles = distinct_profiles.filter("has_telling_names").select(
        "caseid", _all_names().alias("names")
    )
    similarity_keys = generate_blocking_keys(
        distinct_profiles.filter(isnotnull("day")), tolerance
    )
    similarity_keys = similarity_keys.union(
        similarity.prefix_keys(name_profiles, "names", _NAME_SIMILARITY, _MIN_NAMES)
    )
    agreement_pairs = blocking.generate_candidate_pairs(
        distinct_profiles.withColumn(
            "key", explode(_agreement_keys(min_weight, tolerance))
        )
    )
    pairs = union_by_name(
        [
            agreement_pairs.union(exact_pairs).withColumn("agree", lit(True)),
            blocking.generate_candidate_pairs(similarity_keys),
        ]
    )
    pairs = pairs.groupBy("caseid_a", "caseid_b").agg(bool_or("agree").alias("agree"))

    name_similarity = similarity.jaccard(_all_names("_a"), _all_names("_b"))
    has_similar_names = (
        col("has_telling_names_a")
        & col("has_telling_names_b")
        & (name_similarity >= float(_NAME_SIMILARITY))
    )
    tolerance_checks = [
        *(
            equal_null(f"{field}_a", f"{field}_b")
            for field in ("sex", "reporter_country")
        ),
        *(
            similarity.jaccard(f"{field}_a", f"{field}_b")
            >= float(tolerance.similarity)
            for field in NAME_SETS
        ),
        equal_null("years_a", "years_b")
        | (F.abs(col("years_a") - col("years_b")) <= tolerance.years),
        F.abs(col("day_a") - col("day_b")) <= tolerance.days,
    ]
    pairs_with_profiles = blocking.join_pair_attributes(
        pairs, profiles, profiles.columns[1:]
    )
    return pairs_with_profiles.filter(
        col("agree") | has_similar_names | reduce(operator.and_, tolerance_checks)
    )


def _compare_value(
    field: str, case_count: int, near_rule: tuple[str, int] | None = None
) -> dict[str, Column]:
    is_equal = col(f"{field}_a") == col(f"{field}_b")
    frequency = greatest(*(f"{field}_cases_{side}" for side in "ab")) / case_count
    outcome, chance_probability = when(is_equal, "same"), when(is_equal, frequency)
    if near_rule:
        numeric_column, max_diff = near_rule
        is_near = (
            F.abs(col(f"{numeric_column}_a") - col(f"{numeric_column}_b")) <= max_diff
        )
        outcome, chance_probability = outcome.when(
            is_near, "near"
        ), chance_probability.when(is_near, 2 * max_diff * frequency)
    outcome = outcome.when(~is_equal, "different")
    counts = {
        f"{field}_{name}": outcome.eqNullSafe(name).cast("int")
        for name in INITIAL_RATES[field]
    }
    return {**counts, f"{field}_surprise": -log(least(chance_probability, lit(1.0)))}


def _compare_names(field: str, case_count: int) -> dict[str, Column]:
    shared_names = array_intersect(f"{field}_a", f"{field}_b")
    size_a = size(f"{field}_a")
    size_b = size(f"{field}_b")
    return {
        f"{field}_same": size(shared_names),
        f"{field}_different": when(
            least(size_a, size_b) > 0, size_a + size_b - 2 * size(shared_names)
        ).otherwise(0),
        f"{field}_surprise": _names_surprisal(shared_names, case_count),
    }


def probabilistic_case_linkage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: Tolerance = Tolerance(),
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each candidate pair of unique cases with a match probability and per-field weights.

    Weights are log likelihood ratios, and ``is_match`` is true when the probability is at least ``min_probability``.
    Exact matching does not merge identical cases that have a missing field. Such cases are paired with the first in
    their group, and only that one is compared with other cases. The fitted rates are written to ``linkage_model``.
    """
    if not 0 < min_probability <= 1:
        raise ValueError("min_probability must be above 0 and at most 1")
    cases = _materialize_named_cases(InputTables(spark, data_dir))
    profiles = _build_frequency_profiles(cases)
    case_count = cases.count()
    near_rules = {
        "event_dt": ("day", tolerance.days),
        "age": ("years", tolerance.years),
    }
    comparisons = {}
    for field in DEMOGRAPHICS:
        comparisons |= _compare_value(field, case_count, near_rules.get(field))
    for field in NAME_SETS:
        comparisons |= _compare_names(field, case_count)
    min_weight = math.log(
        max(case_count, 1) / 2 / _MAX_DUPLICATE_SHARE * min(min_probability / 0.5, 1)
    )
    pairs = _generate_candidate_pairs(
        _with_agreement_weights(profiles, case_count), min_weight, tolerance
    )
    pairs = materialize(
        pairs.withColumns(comparisons).select("caseid_a", "caseid_b", *comparisons)
    )

    model = fit_match_model(pairs, case_count)
    rates = [(*outcome, rate) for outcome, rate in model.rates.items()]
    rates_df = create_small_df(
        spark, rates, "field string, outcome string, rate double"
    )
    Warehouse(spark, out_dir).replace_table("linkage_model", rates_df)

    weights = {f"{field}_weight": model.field_weight(field) for field in FIELDS}
    return (
        pairs.withColumns(weights)
        .select(
            "caseid_a",
            "caseid_b",
            *weights,
            sum(map(col, weights)).alias("match_weight"),
        )
        .withColumn("probability", model.probability(col("match_weight")))
        .withColumn("is_match", col("probability") >= min_probability)
    )
