"""Jaccard similarity self-join: find similar document pairs, cluster them, and remove near-duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bitwise_not,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    least,
    max_by,
    struct,
    when,
    xxhash64,
)

from casemill.llm.frames import (
    DOC_KEY,
    to_keyed_documents,
    materialize_lookup,
    compute_lookup,
    stored,
    exclude_documents,
)
from casemill.llm.jaccard.index import InvertedIndex, build_index
from casemill.llm.jaccard.screen import compute_shingle_set_stats, find_candidate_texts
from casemill.llm.jaccard.segments import JaccardSimilarity
from casemill.llm.jaccard.verify import verified_links
from casemill.operators.components import connected_components
from casemill.operators.joins import null_safe_join, join_one_to_one
from casemill.operators.keyed import first_per_key

CROWDED_LIST = 32


def _prune_connected_pairs(
    index: InvertedIndex, hot_lists: DataFrame, edges: DataFrame
) -> InvertedIndex:
    """Move each hot posting list's largest connected component to a new list, probed only by nodes outside it."""
    components = materialize_lookup(connected_components(edges))
    component = col("component")
    hot_postings = null_safe_join(
        null_safe_join(index.postings, materialize_lookup(hot_lists), ["list"], "semi"),
        components,
        ["node"],
        "left",
    )
    sizes = hot_postings.groupBy("list", component).count()
    component_size = when(component.isNotNull(), col("count"))
    remaining_count = (F.sum("count") - F.max(component_size)).alias("outsiders")
    largest = materialize_lookup(
        sizes.groupBy("list").agg(
            max_by(component, component_size).alias("largest"), remaining_count
        )
    )

    postings, probes = (
        null_safe_join(
            null_safe_join(df, largest, ["list"], "left"), components, ["node"], "left"
        )
        for df in index
    )
    in_largest = component == col("largest")
    original_key = col("list")
    split_key = bitwise_not("list")
    probe_keys = when(
        in_largest | col("largest").isNull(), array(original_key)
    ).otherwise(array(original_key, split_key))
    has_candidates = when(in_largest, col("outsiders") > 0).otherwise(True)
    return InvertedIndex(
        postings.select(
            when(in_largest, split_key).otherwise(original_key).alias("list"), "node"
        ),
        probes.filter(has_candidates).withColumn("list", explode(probe_keys)),
    )


def _find_spanning_edges(
    index: InvertedIndex, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return enough edges to produce the same connected components as the full similarity graph.

    A cluster of near-duplicates has quadratically many edges, but few are needed to connect it. Probes of a hot
    posting list are therefore compared with only its hub first. Sets connected in that pass need not be compared with
    each other; all remaining candidates are verified in full.
    """
    hot_probes = index.probes.filter(col("length") > CROWDED_LIST)
    if hot_probes.isEmpty():
        return verified_links(index, nodes, similarity, spanning=True)
    hubs = hot_probes.select("list", col("hub").alias("node")).distinct()
    hub_edges = verified_links(
        InvertedIndex(hubs, hot_probes), nodes, similarity, spanning=True
    )
    pruned_index = _prune_connected_pairs(index, hubs.select("list"), hub_edges)
    return hub_edges.union(
        verified_links(pruned_index, nodes, similarity, spanning=True)
    )


def find_similar_pairs(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each pair of distinct, similar texts once, with ``doc_id_a`` <= ``doc_id_b``.

    Exact duplicates are represented by their smallest id. The output is quadratic in the size of a near-duplicate
    cluster; use :func:`cluster_similar_documents` if only the clusters are needed.
    """
    texts = to_keyed_documents(docs).drop("row")
    set_stats = compute_shingle_set_stats(texts, similarity)
    nodes = find_candidate_texts(texts, set_stats, similarity)
    doc_ids = join_one_to_one(
        nodes,
        set_stats.groupBy("digest").agg(F.min("doc_id").alias("doc_id")),
        ["digest"],
    )
    edges = verified_links(
        build_index(nodes, similarity), nodes, similarity, spanning=False
    )
    pairs = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            doc_ids.select(col("node").alias(side), col("doc_id").alias(f"id_{side}")),
            [side],
        )
    sorted_ids = array_sort(array("id_a", "id_b"))
    return pairs.select(
        sorted_ids[0].alias("doc_id_a"), sorted_ids[1].alias("doc_id_b")
    )


def _with_representatives(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's key, ``n_shingles``, and cluster representative's key (``leader``, null without shingles)."""
    texts = to_keyed_documents(docs).drop("row")
    set_stats = compute_shingle_set_stats(texts, similarity)

    def compute_component_labels() -> DataFrame:
        nodes = find_candidate_texts(texts, set_stats, similarity)
        edges = _find_spanning_edges(build_index(nodes, similarity), nodes, similarity)
        return join_one_to_one(nodes, connected_components(edges), ["node"]).select(
            "digest", "component"
        )

    labels = compute_lookup(docs.sparkSession, compute_component_labels)
    cluster_keys = ["component", "unlinked_text"]
    labelled = null_safe_join(
        set_stats.filter("n_shingles > 0"), labels, ["digest"], "left"
    )
    labelled = labelled.withColumn(
        "unlinked_text", when(col("component").isNull(), col("digest"))
    )
    representatives = labelled.groupBy(*cluster_keys).agg(
        F.min(struct(col("doc_id").isNull(), *DOC_KEY)).alias("leader")
    )
    clustered = null_safe_join(labelled, representatives, cluster_keys).unionByName(
        set_stats.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return clustered.select(*DOC_KEY, "n_shingles", "leader")


def cluster_similar_documents(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Exact duplicates share a cluster and are indexed once. A null text or one without words is a singleton cluster.
    Ids are only labels: different texts with the same id are different documents, and ``component_id`` is null only
    if every id in the cluster is null.
    """
    clustered = _with_representatives(docs, similarity)
    return clustered.select(
        "doc_id",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each cluster of :func:`cluster_similar_documents`.

    Rows are returned unchanged. Ties on the id are broken by the text hash, then by a hash of the whole row. Rows
    without words are always kept.
    """
    is_representative = equal_null("doc_id", "leader.doc_id") & (
        col("text_hash") == col("leader.text_hash")
    )
    grouped = (
        _with_representatives(docs, similarity)
        .filter("leader IS NOT NULL")
        .groupBy(*DOC_KEY, is_representative.alias("leads"))
    )
    duplicate_keys = stored(grouped.count().filter("NOT leads OR count > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = materialize_lookup(duplicate_keys.filter("leads").select(*DOC_KEY))
    if tied_keys.is_empty:
        return unique_docs
    tied_docs = null_safe_join(to_keyed_documents(docs), tied_keys, DOC_KEY, "semi")
    return unique_docs.union(
        first_per_key(tied_docs, DOC_KEY, [xxhash64(col("row").cast("string"))]).select(
            "row.*"
        )
    )
