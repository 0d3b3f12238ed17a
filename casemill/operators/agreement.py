"""Pairwise and B-cubed (Bagga and Baldwin, 1998) metrics for comparing a clustering with a reference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from casemill.operators.harmonize import union_by_name
from casemill.sources.scratch import materialize
from casemill.sources.tables import create_small_df


def _sum_pair_counts(size_col: str) -> Column:
    return F.sum(expr(f"{size_col} * ({size_col} - 1) DIV 2"))


def compute_pairwise_metrics(cases: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Compute pairwise and B-cubed precision and recall for each of ``methods``.

    ``cases`` has one row per case and ``method``, with its predicted cluster (``group``) and reference cluster
    (``yardstick``). Pair counts are derived from cluster and overlap sizes, so pairs are never enumerated.
    """
    overlaps = materialize(
        cases.groupBy("method", "group", "yardstick").agg(count("*").alias("overlap"))
    )

    def aggregate_cluster_stats(cluster_col: str) -> DataFrame:
        sums = F.sum("overlap").alias("size"), F.sum(F.pow("overlap", 2)).alias(
            "squares"
        )
        clusters = overlaps.groupBy("method", cluster_col).agg(*sums).groupBy("method")
        b_cubed_sum = F.sum(col("squares") / col("size"))
        return clusters.agg(
            count("*").alias(f"{cluster_col}s"),
            _sum_pair_counts("size").alias(f"{cluster_col}_pairs"),
            b_cubed_sum.alias(f"{cluster_col}_shares"),
        )

    overlap_totals = overlaps.groupBy("method").agg(
        F.sum("overlap").alias("cases"), _sum_pair_counts("overlap").alias("pairs")
    )
    all_methods = create_small_df(cases.sparkSession, zip(methods), "method string")
    partial_totals = union_by_name(
        [
            all_methods,
            overlap_totals,
            aggregate_cluster_stats("group"),
            aggregate_cluster_stats("yardstick"),
        ]
    ).fillna(0)
    totals = partial_totals.groupBy("method").agg(
        *(F.sum(name).alias(name) for name in partial_totals.columns[1:])
    )
    return totals.select(
        "method",
        "cases",
        col("groups").alias("case_groups"),
        col("group_pairs").alias("merged_pairs"),
        col("yardstick_pairs").alias("linked_pairs"),
        col("pairs").alias("common_pairs"),
        try_divide("pairs", "group_pairs").alias("pair_precision"),
        try_divide("pairs", "yardstick_pairs").alias("pair_recall"),
        try_divide("group_shares", "cases").alias("case_precision"),
        try_divide("yardstick_shares", "cases").alias("case_recall"),
    )
