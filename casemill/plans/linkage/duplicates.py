"""Rule-based detection of likely duplicates among the unique cases."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    size,
)

from casemill.functions.text import clean_name, tokens
from casemill.operators import blocking, similarity
from casemill.operators.components import label_groups, build_star_edges
from casemill.operators.harmonize import select_era_rows, union_by_name
from casemill.operators.near_duplicates import (
    PROFILE_COLUMNS,
    Tolerance,
    filter_complete_profiles,
    build_near_duplicate_edges,
    find_near_duplicate_pairs,
    with_profile,
)
from casemill.operators.precedence import CASE_KEYS, precedence_struct
from casemill.plans.deduplication.profiles import load_cases
from casemill.schemas import CURRENT, DEMOGRAPHICS, LEGACY
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables


def near_duplicate_pairs(
    spark: SparkSession, data_dir: str, *, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return all pairs of unique cases whose age, event date, drugs and reactions match within ``tolerance``."""
    profiles = filter_complete_profiles(
        with_profile(load_cases(InputTables(spark, data_dir), "drugs", "reactions"))
    )
    return find_near_duplicate_pairs(
        materialize(profiles.select("caseid", *PROFILE_COLUMNS)), tolerance
    )


def group_near_duplicates(unique_cases: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Compute :func:`near_duplicate_groups` from unique cases with ``drugs`` and ``reactions`` columns."""
    cases = materialize(with_profile(unique_cases).select(*CASE_KEYS, *PROFILE_COLUMNS))
    edges = build_near_duplicate_edges(filter_complete_profiles(cases), tolerance)
    groups = label_groups(
        cases, "caseid", edges, F.max(precedence_struct())["caseid"], "kept_caseid"
    )
    return groups.select("caseid", "kept_caseid", "group_size")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Group near duplicates transitively and map each unique case to the top-ranked case in its group."""
    return group_near_duplicates(
        load_cases(InputTables(spark, data_dir), "drugs", "reactions"), tolerance
    )


def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases linked, directly or transitively, by a shared sender or authority case number."""
    tables = InputTables(spark, data_dir)
    id_columns = ("caseid", "mfr_sndr", "mfr_num")
    era_reports = (
        select_era_rows(tables, "demo", CURRENT, *id_columns, "auth_num"),
        select_era_rows(tables, "demo", LEGACY, *id_columns),
    )
    reports = union_by_name(era_reports).filter(isnotnull("caseid"))

    # The length prefix marks where the sender name ends and prevents collisions with authority keys.
    sender = clean_name("mfr_sndr")
    sender_key = concat(length(sender), lit(":"), sender, clean_name("mfr_num"))
    authority_key = concat(lit(":"), clean_name("auth_num"))
    link_keys = reports.select(
        "caseid", explode(array(sender_key, authority_key)).alias("number")
    )
    cases = reports.select("caseid").distinct()
    return label_groups(
        cases,
        "caseid",
        build_star_edges(link_keys, "caseid", "number"),
        F.min("caseid"),
        "group_id",
    )


def similar_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Fraction = Fraction(4, 5),
    min_features: int = 8
) -> DataFrame:
    """Return pairs of unique cases with at least ``min_features`` each and Jaccard similarity >= ``threshold``."""
    features = tokens("drugs", "reactions", **{field: field for field in DEMOGRAPHICS})
    cases = load_cases(InputTables(spark, data_dir), "drugs", "reactions").filter(
        isnotnull("caseid")
    )
    cases = materialize(
        cases.select("caseid", features.alias("features")).filter(
            size("features") >= min_features
        )
    )
    sorted_features = similarity.sort_members_by_frequency(cases, "features")
    blocking_keys = similarity.prefix_keys(
        sorted_features, "features.member", threshold, min_features
    )
    pairs = blocking.join_pair_attributes(
        blocking.generate_candidate_pairs(blocking_keys), cases, ["features"]
    )
    scored_pairs = pairs.select(
        "caseid_a",
        "caseid_b",
        similarity.jaccard("features_a", "features_b").alias("similarity"),
    )
    return scored_pairs.filter(col("similarity") >= float(threshold))
