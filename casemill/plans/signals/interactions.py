"""Drug-drug interaction signals and frequent drug combinations."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from casemill.operators.contingency import MIN_CASES, materialize_eligible_cases
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.skew import co_occurrences, estimate_combination_tasks
from casemill.plans.deduplication.profiles import load_cases
from casemill.session import session_settings
from casemill.sources.scratch import materialize, materialize_all
from casemill.sources.tables import InputTables

# Bits available for flagging cases in a 64-bit mask.
_MASK_BITS = 62

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def _assign_largest_case_bits(cases: DataFrame, top_n: int) -> DataFrame:
    """Assign a unique ``bit`` to each of the ``top_n`` cases with the most combinations, and 0 to the rest."""
    num_combinations = F.pow(size("drugs"), 2) * size("reactions")
    largest_cases = (
        cases.orderBy(num_combinations.desc())
        .select("case")
        .take(min(top_n, _MASK_BITS))
    )
    bits = [
        when(col("case") == row.case, 1 << index)
        for index, row in enumerate(largest_cases)
    ]
    return cases.withColumn("bit", coalesce(*bits, lit(0)).cast("bigint"))


def _compute_interaction_rates(
    cases: DataFrame, cases_to_expand: DataFrame, min_cases: int
) -> DataFrame:
    """Compute reaction rates over the bit-flagged ``cases`` for the combinations found in ``cases_to_expand``."""

    def count_support(rows: DataFrame, *keys: str) -> DataFrame:
        counts = rows.groupBy(*keys).agg(
            count("*").alias("cases"), bit_or("bit").alias("mask")
        )
        return counts.filter(col("cases") >= min_cases)

    drug_support, drug_reaction_support = materialize_all(
        count_support(cases.withColumn("drug", explode("drugs")), "drug"),
        count_support(
            co_occurrences(cases, "bit", drug="drugs", reaction="reactions"),
            "drug",
            "reaction",
        ),
    )
    occurrences = co_occurrences(
        cases_to_expand, "case", drug="drugs", reaction="reactions"
    )
    eligible = materialize(
        null_safe_join(occurrences, Lookup(drug_reaction_support), ["drug", "reaction"])
        .groupBy("case", "reaction")
        .agg(collect_list(struct("drug", "cases", "mask")).alias("drugs"))
        .filter(size("drugs") > 1)
    )
    triples = (
        co_occurrences(eligible, "reaction", a="drugs", b="drugs")
        .filter(col("a.drug") < col("b.drug"))
        .groupBy(
            *(col(f"{side}.drug").alias(f"drug_{side}") for side in "ab"),
            *(col(f"{side}.cases").alias(f"reacting_{side}") for side in "ab"),
            bit_count(col("a.mask").bitwiseAND(col("b.mask"))).alias("longest"),
            "reaction",
        )
        .agg((count("*") + col("longest")).alias("cases"))
        .filter(col("cases") >= min_cases)
    )
    pairs = co_occurrences(cases_to_expand, drug_a="drugs", drug_b="drugs").filter(
        col("drug_a") < col("drug_b")
    )
    counts = null_safe_join(
        triples, pairs.groupBy("drug_a", "drug_b").count(), ["drug_a", "drug_b"]
    )
    for side in "ab":
        counts = null_safe_join(
            counts,
            drug_support.toDF(f"drug_{side}", f"cases_{side}", f"mask_{side}"),
            [f"drug_{side}"],
        )

    triple_cases = col("cases")
    pair_cases = col("count") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    rates = {"pair_cases": pair_cases, "rate_both": triple_cases / pair_cases}
    for side in "ab":
        rates[f"rate_{side}_only"] = try_divide(
            col(f"reacting_{side}") - triple_cases, col(f"cases_{side}") - pair_cases
        )
    return counts.withColumns(rates).select(
        "drug_a", "drug_b", "reaction", "cases", *rates
    )


def drug_interaction_signals(
    spark: SparkSession, data_dir: str, *, min_cases: int = MIN_CASES
) -> DataFrame:
    """For each drug pair and reaction, return the reaction rate in cases with both drugs and with each drug alone.

    Two lossless optimizations limit the combinatorial explosion on long drug lists. First, only drugs that
    individually co-occur with the reaction in at least ``min_cases`` cases are paired. Second, the
    ``min_cases - 1`` largest cases are never expanded into pairs, since any qualifying combination must also
    occur in another case. Their contribution to the counts is recovered from a per-drug bitmask.
    """
    cases = load_cases(InputTables(spark, data_dir), "drugs", "reactions")
    cases = _assign_largest_case_bits(
        materialize_eligible_cases(cases, case=monotonically_increasing_id()),
        min_cases - 1,
    )
    cases_to_expand = cases.filter((col("bit") == 0) & (size("drugs") > 1))

    # AQE coalesces small shuffle partitions, but never splits large ones for an aggregation.
    num_partitions = max(
        int(spark.conf.get(_PARTITIONS_SETTING)),
        estimate_combination_tasks(cases, "drugs", "reactions"),
        estimate_combination_tasks(cases_to_expand, "drugs", "drugs", "reactions"),
    )
    with session_settings(spark, {_PARTITIONS_SETTING: str(num_partitions)}):
        return materialize(
            _compute_interaction_rates(cases, cases_to_expand, min_cases)
        )


def frequent_drug_sets(
    spark: SparkSession, data_dir: str, *, min_cases: int = 10, one_case_in: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of two or more drugs with FP-Growth.

    An itemset must occur in at least ``min_cases`` cases and at least ``1 / one_case_in`` of the cases with a drug.
    """
    cases = load_cases(InputTables(spark, data_dir), "drugs")
    baskets = materialize(cases.select("drugs").filter(size("drugs") > 0))
    total_cases = baskets.count()
    min_count = max(min_cases, -(-total_cases // one_case_in))
    # Subtract 0.5 so that rounding cannot raise the threshold when the support is converted back to a count.
    min_support = (min_count - 0.5) / max(total_cases, min_count)
    itemsets = (
        FPGrowth(itemsCol="drugs", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("drugs"),
        size("items").alias("set_size"),
        col("freq").alias("cases"),
    )
