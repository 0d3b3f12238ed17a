"""Connected components for grouping transitively linked nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from casemill.operators.joins import null_safe_join, join_one_to_one
from casemill.session import register_module_by_value
from casemill.sources.scratch import materialize

register_module_by_value(__name__)

EDGES_PER_TASK = 100_000


def build_star_edges(memberships: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges ``a``, ``b`` linking nodes that share a key to the smallest of them, avoiding all-pairs edges."""
    memberships = memberships.select(node_col, key_col).dropna()
    hubs = memberships.groupBy(key_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    shared_keys = hubs.filter(col("a") != col("last"))
    return null_safe_join(memberships, shared_keys, [key_col]).select(
        "a", col(node_col).alias("b")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _select_representatives(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, using a different ordering at each level.

    The first level orders by id, which collapses the output of :func:`build_star_edges` in one step. Later levels
    use a pseudo-random order, so paths shrink by a constant factor per level regardless of their node ids.
    """
    sort_keys = {
        endpoint: xxhash64(lit(level), endpoint) if level else lit(0)
        for endpoint in "ab"
    }
    a, b = (
        struct(sort_key.alias("draw"), col(endpoint).alias("id"))
        for endpoint, sort_key in sort_keys.items()
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("choice")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("choice")["id"].alias("leader"))
    )


def _contract_graph(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = (
            null_safe_join(edges, representatives.toDF(endpoint, "leader"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _deduplicate_edges(edges)


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    ).dictionary_encode()
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges ``a``, ``b`` with its ``component``, identified by one of its nodes.

    Uses distributed graph contraction with a logarithmic number of levels (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Each level is one ``min`` aggregation and two joins, so
    high-degree nodes add no extra cost. Once at most ``edges_per_task`` edges remain, a single task labels the rest.
    """
    edges, levels = _deduplicate_edges(edges), []
    while edges.count() > edges_per_task:
        levels.append(_select_representatives(edges, len(levels)))
        edges = _contract_graph(edges, levels[-1])

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, edges.toDF("node", "component").schema
        )
    )
    for representatives in reversed(levels):
        propagated = null_safe_join(
            representatives, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = materialize(
            propagated.select(
                "node", coalesce("component", "leader").alias("component")
            )
        )
    return labels


def label_groups(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    representative_agg: Column,
    label_col: str,
) -> DataFrame:
    """Add each node's component representative as ``label_col`` and its component size as ``group_size``.

    ``nodes`` must have one row per node. ``representative_agg`` is an aggregate expression that selects the
    representative from a component's rows. An isolated node is its own representative.
    """
    labels = connected_components(edges).toDF(node_col, "_component")
    members = join_one_to_one(nodes, labels, [node_col])
    groups = members.groupBy("_component").agg(
        representative_agg.alias(label_col), count("*").alias("group_size")
    )
    node_groups = null_safe_join(labels, groups, ["_component"]).drop("_component")
    singleton_defaults = {
        label_col: coalesce(label_col, node_col),
        "group_size": coalesce("group_size", lit(1)),
    }
    return join_one_to_one(nodes, node_groups, [node_col], "left").withColumns(
        singleton_defaults
    )
