"""Evaluation of case linkage methods against independent reference links."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from casemill.operators import dedup
from casemill.operators.agreement import compute_pairwise_metrics
from casemill.operators.components import connected_components
from casemill.operators.harmonize import union_by_name
from casemill.operators.joins import null_safe_join, join_one_to_one
from casemill.operators.near_duplicates import Tolerance
from casemill.plans.linkage.duplicates import linked_case_groups, group_near_duplicates
from casemill.session import run_concurrently
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables


def pairs_to_groups(pairs: DataFrame) -> DataFrame:
    """Group ``caseid_a``, ``caseid_b`` pairs into connected components for :func:`linkage_scorecard`."""
    return connected_components(
        pairs.select("caseid_a", "caseid_b").toDF("a", "b")
    ).toDF("caseid", "group_id")


def _assign_groups(cases: DataFrame, grouping: DataFrame) -> DataFrame:
    """Add ``group`` from the case's own label, falling back to its canonical case's label, then to ``kept_caseid``."""
    labels = grouping.select("caseid", col("group_id").cast("string"))
    cases = null_safe_join(cases, labels.toDF("caseid", "own"), ["caseid"], "left")
    cases = null_safe_join(
        cases, labels.toDF("kept_caseid", "inherited"), ["kept_caseid"], "left"
    )
    group_label = coalesce("own", "inherited")
    return cases.withColumn(
        "group", array(group_label, when(group_label.isNull(), col("kept_caseid")))
    )


def linkage_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: Tolerance = Tolerance(),
    groupings: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Compute precision and recall of exact and near-duplicate matching against links from shared case numbers.

    Sender and authority case numbers are independent evidence, not ground truth, so use the metrics to compare methods
    and tolerances. ``groupings`` adds methods by name, each with one ``caseid``, ``group_id`` row per listed case.
    Unlisted cases inherit the group of their canonical case, so it is enough to group the unique cases::

        matches = probabilistic_case_linkage(spark, data_dir).where("is_match")
        linkage_scorecard(spark, data_dir, groupings={"probabilistic": pairs_to_groups(matches)})
    """
    if {"exact", "near"} & set(groupings or ()):
        raise ValueError("exact and near are the names of the built-in methods")
    latest_reports, reference_groups = run_concurrently(
        spark,
        lambda: materialize(
            dedup.latest_reports(InputTables(spark, data_dir), "drugs", "reactions")
        ),
        lambda: linked_case_groups(spark, data_dir).select(
            "caseid", col("group_id").alias("yardstick")
        ),
    )
    canonical_ids = dedup.with_canonical_case(latest_reports).select(
        "caseid", "kept_caseid"
    )
    cases, near_groups = run_concurrently(
        spark,
        lambda: materialize(
            join_one_to_one(reference_groups, canonical_ids, ["caseid"])
        ),
        lambda: materialize(
            group_near_duplicates(dedup.dedup_by_fingerprint(latest_reports), tolerance)
        ),
    )
    methods = {
        "near": near_groups.withColumnRenamed("kept_caseid", "group_id"),
        **(groupings or {}),
    }
    assignments = {
        method: _assign_groups(cases, grouping) for method, grouping in methods.items()
    }
    assignments["exact"] = cases.withColumn("group", array("kept_caseid"))
    return compute_pairwise_metrics(
        union_by_name(
            df.withColumn("method", lit(name)) for name, df in assignments.items()
        ),
        [*assignments],
    )
