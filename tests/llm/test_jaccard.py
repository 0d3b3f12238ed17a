"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.jaccard import join, verify
from casemill.llm.jaccard.join import (
    keep_one_per_group,
    cluster_similar_documents,
    find_similar_pairs,
)
from casemill.llm.jaccard.segments import MIN_SIMILARITY_PERCENT, JaccardSimilarity
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    mutate_text,
    make_docs_df,
    prose,
    without_broadcasts,
)


def shingle_set(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def all_links(docs: list, similarity: JaccardSimilarity) -> list[tuple[int, int]]:
    shingle_sets = enumerate(
        shingle_set(text, similarity.shingle_words) for _, text in docs
    )
    overlapping_pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a & b
    )
    return [
        (i, j)
        for i, j, intersection, union in overlapping_pairs
        if 100 * intersection >= similarity.percent * union
    ]


def brute_force(docs: list, similarity: JaccardSimilarity) -> list[tuple]:
    clusters = [{index} for index in range(len(docs))]
    for a, b in all_links(docs, similarity):
        if b not in clusters[a]:
            for index in (merged := clusters[a] | clusters[b]):
                clusters[index] = merged
    min_ids = [
        min({docs[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set(text, similarity.shingle_words)), min_id)
        for (doc_id, text), min_id in zip(docs, min_ids)
    ]


def make_near_duplicate_docs(seed: int) -> list:
    """Generate texts of varying length, with chained edits and truncations on both sides of any similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 5, 8, 12, 20, 35, 60, 110, 200, 450):
        variants = [prose((seed, size), size)]
        for i in range(25):
            text = mutate_text(
                rng.choice(variants), (seed, size, i), rng.randint(0, 1 + size // 35)
            )
            variants.append(
                " ".join(text.split()[rng.choice([0, 0, 1, size // 10, size // 6]) :])
            )
        texts += variants
    return list(enumerate(dict.fromkeys(texts), start=100))


@settings(deadline=None)
@given(
    st.integers(MIN_SIMILARITY_PERCENT, 100),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(),
)
def test_pairs_at_max_distance_satisfy_pigeonhole_bounds(
    percent, n_shared, split_fraction, seed
):
    similarity = JaccardSimilarity(1, percent)
    max_distance = n_shared * (100 - percent) // percent
    words = [f"{seed}.{i}" for i in range(n_shared + max_distance)]
    texts = sorted(
        (
            words[: n_shared + round(max_distance * split_fraction)],
            words[round(max_distance * split_fraction) :],
        ),
        key=len,
    )
    hashes, sizes = similarity.hashed_shingles(pa.array(map(" ".join, texts)))
    band_offset = int(np.diff(similarity.band(sizes))[0])
    assert band_offset in (0, 1) and similarity.reaches(sizes, band_offset)[1]

    small = similarity.segments(hashes, sizes, np.array([True, False]), 0)
    large = similarity.segments(hashes, sizes, np.array([False, True]), band_offset)
    exact_matches = small.subsets == large.subsets
    assert (
        exact_matches.sum()
        >= max(
            similarity.equal_segments(sizes, 0)[0],
            similarity.equal_segments(sizes, band_offset)[1],
        )
        > 0
    )
    deletion_matches = np.isin(small.subsets, large.deletions()) | np.isin(
        large.subsets, small.deletions()
    )
    assert (
        2 * exact_matches.sum() + deletion_matches.sum()
        > similarity.spare_allowance(sizes, band_offset)[1]
        >= 0
    )


@pytest.mark.parametrize(
    ("shingle_words", "percent"), [(4, 85), (5, 80), (1, 50), (2, 100)]
)
def test_similar_pairs_match_brute_force(spark, shingle_words, percent):
    docs = [*make_near_duplicate_docs(percent), (998, "a b a"), (999, "B a  b")]
    similarity = JaccardSimilarity(shingle_words, percent)
    expected = [(docs[a][0], docs[b][0]) for a, b in all_links(docs, similarity)]
    assert expected
    assert_rows(find_similar_pairs(make_docs_df(spark, docs), similarity), expected)


@pytest.mark.parametrize("plans", [nullcontext, without_broadcasts])
def test_clustering_with_hot_keys_split_into_blocks_and_tiles(
    spark, monkeypatch, plans
):
    monkeypatch.setattr(join, "CROWDED_LIST", 8)
    monkeypatch.setattr(verify, "SHINGLES_PER_BLOCK", 1500)
    monkeypatch.setattr(verify, "MEMBERS_PER_TILE", 10)
    monkeypatch.setattr(verify, "LEAST_TILE_SIDE", 5)
    base = prose("crowd", 120)
    skewed_docs = [
        (1000 + n, mutate_text(mutate_text(base, n % 2, 5), n, n % 6))
        for n in range(200)
    ]
    docs = [*EDGE_CASE_DOCS, *make_near_duplicate_docs(1), *skewed_docs]
    similarity = JaccardSimilarity(4, 85)
    with plans(spark):
        assert_rows(
            cluster_similar_documents(make_docs_df(spark, docs), similarity),
            brute_force(docs, similarity),
        )


def test_tiling_a_block_preserves_all_pairs(spark):
    docs = [(i, f"{prose('crowd', 40)} number{i}") for i in range(150)]
    assert_rows(
        find_similar_pairs(make_docs_df(spark, docs), JaccardSimilarity(4, 85)),
        combinations(range(150), 2),
    )


def test_dense_cluster_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def verified_links_spy(index, *args, **kwargs):
        candidate_counts.append(index.probes.join(index.postings, "list").count())
        return verify.verified_links(index, *args, **kwargs)

    monkeypatch.setattr(join, "verified_links", verified_links_spy)
    docs = [(i, f"{prose('crowd', 60)} number{i}") for i in range(2000)]
    assert_rows(
        cluster_similar_documents(make_docs_df(spark, docs), JaccardSimilarity(4, 85))
        .groupBy("component_id")
        .count(),
        [(0, 2000)],
    )
    assert sum(candidate_counts) < 20 * len(docs)


def test_sparse_cluster_avoids_pairwise_verification(spark):
    call_count = spark.sparkContext.accumulator(0)

    class CountingSimilarity(JaccardSimilarity):
        def links(self, *counts):
            call_count.add(1)
            return super().links(*counts)

    docs = [(i, mutate_text(prose("crowd", 150), i, 2 + i % 4)) for i in range(600)]
    docs.append((600, prose("crowd", 150)))
    assert_rows(
        cluster_similar_documents(make_docs_df(spark, docs), CountingSimilarity(4, 85)),
        brute_force(docs, JaccardSimilarity(4, 85)),
    )
    assert 0 < call_count.value < 20 * len(docs)


def test_finds_matches_for_probes_with_disjoint_shingles():
    texts = [" ".join(f"w{i}.{position}" for position in range(40)) for i in range(130)]
    probes = verify._ProbeSets(
        JaccardSimilarity(4, 85), False, pa.table({"node": range(130), "text": texts})
    )
    members = pa.record_batch(
        {
            "node": [500, 501, 3],
            "text": [f"{texts[77]} more", "nothing shared", texts[3]],
        }
    )
    assert list(probes.links(members)) == [(77, 500)]


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (8, prose(8, 90)),
        (8, prose(8, 90)),
        (9, mutate_text(prose(8, 90), 1, 1)),
        (None, prose(8, 90)),
    ]
    duplicates = {(7, prose("repeated", 40)), *docs[-2:]}
    assert_rows(
        keep_one_per_group(make_docs_df(spark, docs), JaccardSimilarity()),
        make_docs_df(spark, set(docs) - duplicates),
    )


def test_rejects_similarity_threshold_below_minimum():
    with pytest.raises(ValueError, match="percent"):
        JaccardSimilarity(5, MIN_SIMILARITY_PERCENT - 1)


def test_empty_input_and_blank_documents(spark):
    assert (
        cluster_similar_documents(
            make_docs_df(spark, []), JaccardSimilarity()
        ).collect()
        == []
    )
    assert_rows(
        cluster_similar_documents(
            make_docs_df(spark, [(1, None), (2, " ")]), JaccardSimilarity()
        ),
        [(1, 0, 1), (2, 0, 2)],
    )
