"""Compare blocking, similarity joins and connected components with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import array, col, collect_list, concat, lit

from casemill.operators import blocking, similarity
from casemill.operators.blocking import generate_candidate_pairs
from casemill.operators.components import connected_components
from casemill.operators.near_duplicates import (
    Tolerance,
    build_near_duplicate_edges,
    find_near_duplicate_pairs,
)
from casemill.operators.vocabulary import terms_within_distance
from casemill.session import session_settings
from casemill.sources.scratch import materialize
from casemill.sources.tables import create_small_df
from tests import brute_force
from tests.compare import assert_rows
from tests.test_scale import count_shuffled_rows


def jaccard(a, b) -> Fraction:
    return Fraction(len(set(a) & set(b)), len(set(a) | set(b)))


def make_name_variation(rng: random.Random, size: int, noise_ratio: float) -> list[str]:
    """Return the first ``size`` synthetic names, with up to ``noise_ratio`` of them dropped and random names added."""
    retained = rng.sample(range(size), size - rng.randint(0, int(size * noise_ratio)))
    return [
        f"n{n}"
        for n in {
            *retained,
            *rng.sample(range(150), rng.randint(0, int(size * noise_ratio) + 1)),
        }
    ]


def materialize_profiles(spark, cases: list[tuple]):
    demographics_schema = (
        "caseid string, sex string, reporter_country string, years bigint, day int"
    )
    return materialize(
        create_small_df(
            spark,
            cases,
            f"{demographics_schema}, drugs array<string>, reactions array<string>",
        )
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 1000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(3)
    chain_edges = list(pairwise(f"c{n:03d}" for n in range(120)))
    star_edges = [("s50", f"s{n:02d}") for n in range(100)]
    random_edges = [
        tuple(f"t{n}" for n in rng.sample(range(150), 2)) for _ in range(80)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:5]
    labels_df = connected_components(
        create_small_df(spark, edges, "a string, b string"), edges_per_task
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == brute_force.groups(edges)
    assert all(nodes.count(component) == 1 for component, nodes in components)


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(4, 5), 8), (Fraction(2, 3), 2)]
)
def test_prefix_filter_has_no_false_negatives_across_set_sizes(
    spark, threshold, min_size
):
    rng = random.Random(4)
    name_sets = [
        make_name_variation(rng, size, 0.2)
        for size in (3, 9, 10, 18, 21, 24, 55, 62, 75)
        for _ in range(25)
    ]
    cases = {
        f"{n:03d}": members
        for n, members in enumerate(name_sets)
        if len(members) >= min_size
    }
    sorted_members_df = similarity.sort_members_by_frequency(
        create_small_df(spark, cases.items(), "caseid string, names array<string>"),
        "names",
    )
    keys_df = similarity.prefix_keys(
        sorted_members_df, "names.member", threshold, min_size
    )
    candidate_pairs = set(map(tuple, generate_candidate_pairs(keys_df).collect()))
    matching_pairs = {
        (a, b)
        for a, b in combinations(cases, 2)
        if jaccard(cases[a], cases[b]) >= threshold
    }
    assert len(matching_pairs) > 100 and matching_pairs <= candidate_pairs


def test_skewed_blocking_key_yields_each_pair_once(spark):
    case_ids = [f"{n:02d}" for n in range(30)]
    rows = [(case_id, 1) for case_id in case_ids] + [("00", 2), ("01", 2), ("99", 3)]
    keys_df = create_small_df(spark, rows, "caseid string, key int")
    assert_rows(
        generate_candidate_pairs(keys_df, tile_rows=4), combinations(case_ids, 2)
    )


@pytest.mark.parametrize(
    "tolerance", [Tolerance(), Tolerance(years=0, days=20, similarity=Fraction(3, 5))]
)
def test_near_duplicate_pairs_match_brute_force_for_short_and_long_lists(
    spark, tolerance
):
    rng = random.Random(5)
    cases = [
        (f"{size:02d}-{n:02d}", "F", "AV", rng.randint(40, 43), rng.randint(-15, 15))
        + (make_name_variation(rng, size, 0.4), make_name_variation(rng, size, 0.4))
        for size in (1, 3, 14, 18, 30, 36)
        for n in range(40)
    ]
    expected = [
        (
            a[0],
            b[0],
            abs(a[4] - b[4]),
            float(jaccard(a[5], b[5])),
            float(jaccard(a[6], b[6])),
        )
        for a, b in combinations(cases, 2)
        if abs(a[3] - b[3]) <= tolerance.years and abs(a[4] - b[4]) <= tolerance.days
        if min(jaccard(a[5], b[5]), jaccard(a[6], b[6])) >= tolerance.similarity
    ]
    assert len(expected) > 20
    profiles_df = materialize_profiles(spark, cases)
    assert_rows(find_near_duplicate_pairs(profiles_df, tolerance), expected)
    edges = build_near_duplicate_edges(profiles_df, tolerance, scouts=1).collect()
    assert brute_force.groups(edges) == brute_force.groups(
        pair[:2] for pair in expected
    )


def test_large_near_duplicate_cluster_is_connected_with_few_edges(spark):
    cases = [
        (str(n), "F", "AV", 40 + n % 2, n % 5, ["A", "B", f"own {n}"], ["R"])
        for n in range(3000)
    ]
    edges_df = materialize(
        build_near_duplicate_edges(
            materialize_profiles(spark, cases), Tolerance(), scouts=8
        )
    )
    assert edges_df.count() < 30 * len(cases)
    assert_rows(
        connected_components(edges_df).groupBy("component").count().select("count"),
        [(len(cases),)],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_all_terms_within_edit_distance(spark, max_distance):
    rng = random.Random(6)
    names, terms = (
        {"".join(rng.choices("ABÉ😀", k=rng.randint(1, 9))) for _ in range(250)}
        for _ in range(2)
    )
    matches_df = terms_within_distance(
        create_small_df(spark, zip(names), "name string"),
        create_small_df(spark, zip(terms), "term string"),
        max_distance,
    )
    distances = (
        (name, term, edit_distance(name, term)) for name in names for term in terms
    )
    assert_rows(matches_df, [row for row in distances if row[2] <= max_distance])


def test_sort_members_by_frequency_shuffles_one_row_per_case(spark):
    drugs = array(*(concat(lit(f"D{i}-"), col("id") % (50 + i)) for i in range(8)))
    cases_df = materialize(
        spark.range(2000).select(col("id").alias("caseid"), drugs.alias("drugs"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            count_shuffled_rows(similarity.sort_members_by_frequency(cases_df, "drugs"))
            == 2000
        )


@pytest.mark.parametrize("limit", [1, 8, 1000])
def test_candidate_pairs_are_independent_of_window_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(blocking, "ROWS_PER_WINDOW", limit)
    keys = [(case_id, 0 if case_id < 30 else case_id * 2 // 3) for case_id in range(90)]
    expected = [
        (a, b) for (a, key_a), (b, key_b) in combinations(keys, 2) if key_a == key_b
    ]
    assert_rows(
        generate_candidate_pairs(
            create_small_df(spark, keys, "caseid bigint, key bigint"), tile_rows=7
        ),
        expected,
    )
