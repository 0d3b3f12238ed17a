"""Disproportionality analysis: observed versus expected reporting of drug-reaction pairs."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    substring,
    try_divide,
)

from casemill.functions.dates import parse_full_date, quarter_label
from casemill.functions.text import nested_literal
from casemill.operators import contingency, vocabulary
from casemill.operators.contingency import MIN_CASES
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.keyed import first_per_key
from casemill.operators.shrinkage import fit_gamma_prior
from casemill.plans.deduplication.profiles import load_cases
from casemill.session import run_concurrently
from casemill.sources.scratch import materialize, materialize_all
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse

PAIR_KEY = ["drug", "reaction"]

# Minimum proportional reporting ratio (PRR) for a pair to count as a signal.
SIGNAL_RATIO = 2


def _load_screened_cases(
    spark: SparkSession, data_dir: str, **extra_columns: Column
) -> DataFrame:
    return contingency.materialize_eligible_cases(
        load_cases(InputTables(spark, data_dir), "drugs", "reactions"), **extra_columns
    )


def drug_reaction_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_cases: int = MIN_CASES
) -> DataFrame:
    """Store each pair's 2x2 contingency table, PRR, and reporting odds ratio with its confidence interval."""
    signals = contingency.compute_reporting_ratios(
        _load_screened_cases(spark, data_dir), min_cases
    )
    return Warehouse(spark, out_dir).replace_table("drug_reaction_signals", signals)


def ingredient_reaction_signals(
    spark: SparkSession, data_dir: str, *, min_cases: int = MIN_CASES
) -> DataFrame:
    """Compute reporting ratios per active ingredient, combining brand names and spelling variants into one signal.

    Only includes cases with a reaction and a drug name that maps to an ingredient in the product list.
    """
    inputs = InputTables(spark, data_dir)
    cases = load_cases(inputs, "drugs", "reactions").select(
        "caseid", "drugs", "reactions"
    )
    cases, terms = materialize_all(cases, vocabulary.product_terms(inputs))
    mapped_drugs = vocabulary.with_ingredient(
        cases.select("caseid", explode("drugs").alias("name")), terms
    )
    ingredients = mapped_drugs.groupBy("caseid").agg(
        collect_set("ingredient").alias("drugs")
    )
    eligible_cases = contingency.materialize_eligible_cases(
        null_safe_join(cases.drop("drugs"), ingredients, ["caseid"])
    )
    return contingency.compute_reporting_ratios(
        eligible_cases, min_cases
    ).withColumnRenamed("drug", "ingredient")


def stratified_signals(
    spark: SparkSession, data_dir: str, *, min_cases: int = MIN_CASES
) -> DataFrame:
    """Compute each pair's expected count and Mantel-Haenszel odds ratio, stratified by sex and receipt year."""
    strata = {"sex": col("sex"), "year": substring("fda_dt", 1, 4)}
    cases = _load_screened_cases(spark, data_dir, **strata)
    stratum_sizes = cases.groupBy(*strata).agg(count("*").alias("all_cases"))
    pair_counts, drug_counts, reaction_counts = run_concurrently(
        spark,
        lambda: materialize(contingency.pair_counts(cases, *strata)),
        lambda: Lookup.store(contingency.drug_counts(cases, *strata)),
        lambda: Lookup.store(
            null_safe_join(
                contingency.reaction_counts(cases, *strata), stratum_sizes, list(strata)
            )
        ),
    )
    pairs = (
        pair_counts.groupBy(*PAIR_KEY)
        .agg(F.sum("cases").alias("total"))
        .filter(col("total") >= min_cases)
    )

    # Inner joins are safe: a stratum missing the drug or the reaction contributes zero to every sum.
    marginals = null_safe_join(
        null_safe_join(pairs, drug_counts, ["drug"]),
        reaction_counts,
        ["reaction", *strata],
    )
    contingency_tables = null_safe_join(
        marginals, pair_counts, [*PAIR_KEY, *strata], "left"
    ).fillna({"cases": 0})

    a, b, c, d = (
        cell.cast("double") for cell in contingency.contingency_cells().values()
    )
    stratum_size = col("all_cases")
    return contingency_tables.groupBy(*PAIR_KEY).agg(
        F.sum("cases").alias("cases"),
        F.sum(contingency.expected_cases()).alias("expected"),
        try_divide(F.sum(a * d / stratum_size), F.sum(b * c / stratum_size)).alias(
            "adjusted_ror"
        ),
    )


def first_signal_quarter(
    spark: SparkSession, data_dir: str, *, min_cases: int = MIN_CASES
) -> DataFrame:
    """Return the first quarter in which each pair's cumulative counts met the signal threshold, with those counts."""
    cases = _load_screened_cases(
        spark, data_dir, quarter=quarter_label(parse_full_date("fda_dt"))
    )
    cases = cases.filter(isnotnull("quarter"))

    def with_running_total(
        counts: DataFrame, count_column: str, *keys: str
    ) -> DataFrame:
        return counts.withColumn(
            count_column,
            F.sum(count_column).over(Window.partitionBy(*keys).orderBy("quarter")),
        )

    # Valid dates span 800 quarters, which bounds the size of this collect and of each window partition above.
    quarter_counts = dict(sorted(cases.groupBy("quarter").count().collect()))
    cumulative_cases = nested_literal(
        dict(zip(quarter_counts, accumulate(quarter_counts.values()))),
        "map<string, bigint>",
    )

    pairs = with_running_total(
        contingency.pair_counts(cases, "quarter"), "cases", *PAIR_KEY
    ).filter(col("cases") >= min_cases)
    drug_counts = with_running_total(
        contingency.drug_counts(cases, "quarter"), "drug_cases", "drug"
    )
    reaction_counts = with_running_total(
        contingency.reaction_counts(cases, "quarter"), "reaction_cases", "reaction"
    )
    contingency_tables = (
        null_safe_join(
            null_safe_join(pairs, drug_counts, ["drug", "quarter"]),
            reaction_counts,
            ["reaction", "quarter"],
        )
        .withColumn("all_cases", cumulative_cases[col("quarter")])
        .withColumns(contingency.contingency_cells())
    )
    # Decimals keep the comparison exact where products of counts would overflow 64 bits.
    a, b, c, d = (col(cell).cast("decimal(15, 0)") for cell in "abcd")
    signals = contingency_tables.filter(
        (c > 0) & (a * (c + d) >= SIGNAL_RATIO * c * (a + b))
    )
    return first_per_key(signals, PAIR_KEY, ["quarter"]).select(
        *PAIR_KEY, col("quarter").alias("signal_qtr"), *"abcd"
    )


def shrunk_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink observed-to-expected ratios toward a gamma prior fitted to all pairs, so rare pairs cannot dominate."""
    marginals = contingency.pair_counts_with_marginals(
        _load_screened_cases(spark, data_dir), min_cases=1
    )
    pairs = materialize(
        marginals.select(
            *PAIR_KEY,
            col("cases").alias("observed"),
            contingency.expected_cases().alias("expected")
        )
    )
    alpha, beta = map(lit, fit_gamma_prior(pairs))
    shrunk_ratio = (alpha + col("observed")) / (beta + col("expected"))
    return pairs.withColumns(
        {"alpha": alpha, "beta": beta, "shrunk_ratio": shrunk_ratio}
    )
