"""Clusters of reactions that tend to be reported together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    log,
    size,
    sort_array,
    struct,
    try_divide,
)

from casemill.operators import contingency
from casemill.operators.components import label_groups
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import first_per_key
from casemill.operators.skew import co_occurrences
from casemill.plans.deduplication.profiles import load_cases
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse


def _find_strongest_associations(
    cases: DataFrame, reactions: DataFrame, min_evidence: float, min_ratio: float
) -> DataFrame:
    """Return, for each reaction, the pair (``a``, ``b``) with the most significant excess co-occurrence."""
    case_pairs = co_occurrences(cases, a="reactions", b="reactions").filter(
        col("a") < col("b")
    )
    pairs = (
        case_pairs.groupBy("a", "b")
        .count()
        .filter(col("count") >= contingency.MIN_CASES)
    )
    for side in "ab":
        pairs = null_safe_join(pairs, reactions.toDF(side, f"cases_{side}"), [side])

    observed = col("count")
    num_cases_with_reactions = cases.agg(count_if(size("reactions") > 0)).scalar()
    pairs = pairs.withColumn(
        "expected",
        col("cases_a").cast("double") * col("cases_b") / num_cases_with_reactions,
    )
    expected = col("expected")
    pairs = pairs.withColumn(
        "evidence", observed * log(observed / expected) - (observed - expected)
    )
    edges = pairs.filter(
        (observed >= min_ratio * expected) & (col("evidence") >= min_evidence)
    )
    edges_by_reaction = edges.withColumn("reaction", explode(array("a", "b")))
    return first_per_key(
        edges_by_reaction, ["reaction"], [desc("evidence"), "a", "b"]
    ).select("a", "b")


def reaction_syndromes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_evidence: float = 10.0,
    min_ratio: float = 2.0,
) -> DataFrame:
    """Cluster reactions into syndromes and compute each syndrome's share of every unique case's reactions.

    Each reaction is linked to its strongest association among pairs with at least ``min_ratio`` times the expected
    case count and a Poisson log-likelihood ratio of at least ``min_evidence``. Each connected component is a syndrome,
    named after its most frequent reaction (first-neighbour clustering: Sarfraz, Sharma and Stiefelhagen, 2019). The
    data therefore determines the number of syndromes, and weak edges cannot chain them into one cluster. Membership
    is stored as ``syndromes``.

    Returns a row per case and ``syndrome`` with the case's ``reactions`` in it and their ``share`` of all its
    reactions. Unclustered reactions, and cases without reactions, have a null syndrome.
    """
    cases = materialize(
        load_cases(InputTables(spark, data_dir), "reactions").select(
            "caseid", "reactions"
        )
    )
    reactions = materialize(contingency.reaction_counts(cases))
    most_frequent = F.min(struct(-col("reaction_cases"), "reaction"))["reaction"]
    edges = _find_strongest_associations(cases, reactions, min_evidence, min_ratio)
    components = label_groups(reactions, "reaction", edges, most_frequent, "syndrome")
    members = components.filter(col("group_size") > 1).withColumnRenamed(
        "group_size", "syndrome_size"
    )
    syndromes = Warehouse(spark, out_dir).replace_table("syndromes", members)

    case_reactions = cases.select(
        "caseid",
        size("reactions").alias("of"),
        explode_outer("reactions").alias("reaction"),
    )
    return (
        null_safe_join(case_reactions, Lookup(syndromes), ["reaction"], "left")
        .groupBy("caseid", "syndrome", "syndrome_size")
        .agg(
            sort_array(collect_list("reaction")).alias("reactions"),
            try_divide(count("reaction"), F.max("of")).alias("share"),
        )
    )
