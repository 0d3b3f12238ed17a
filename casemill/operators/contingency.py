"""Count drugs, reactions and drug-reaction pairs over cases with ``drugs`` and ``reactions`` array columns.

Each count scans the cases again, so they should be materialized first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, exp, explode, least, size, sqrt, when

from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.skew import co_occurrences
from casemill.sources.scratch import materialize_all
from casemill.sources.scratch import materialize

# Minimum number of cases for a drug-reaction pair to count as evidence of an association.
MIN_CASES = 3

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def materialize_eligible_cases(cases: DataFrame, **extra_columns: Column) -> DataFrame:
    """Materialize ``drugs``, ``reactions`` and ``extra_columns`` for cases with at least one drug and one reaction."""
    cases = cases.filter((size("drugs") > 0) & (size("reactions") > 0))
    return materialize(
        cases.withColumns(extra_columns).select("drugs", "reactions", *extra_columns)
    )


def drug_counts(cases: DataFrame, *group_columns: str) -> DataFrame:
    """Count cases as ``drug_cases``, grouped by ``drug`` and ``group_columns``."""
    drugs = cases.withColumn("drug", explode("drugs"))
    return drugs.groupBy("drug", *group_columns).agg(count("*").alias("drug_cases"))


def reaction_counts(cases: DataFrame, *group_columns: str) -> DataFrame:
    """Count cases as ``reaction_cases``, grouped by ``reaction`` and ``group_columns``."""
    reactions = cases.withColumn("reaction", explode("reactions"))
    return reactions.groupBy("reaction", *group_columns).agg(
        count("*").alias("reaction_cases")
    )


def pair_counts(cases: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``cases``, grouped by ``drug``, ``reaction`` and ``group_columns``."""
    pairs = co_occurrences(cases, *group_columns, drug="drugs", reaction="reactions")
    return pairs.groupBy("drug", "reaction", *group_columns).agg(
        count("*").alias("cases")
    )


def pair_counts_with_marginals(cases: DataFrame, min_cases: int) -> DataFrame:
    """Return pairs in at least ``min_cases`` cases, with ``drug_cases``, ``reaction_cases`` and ``all_cases``."""
    pairs = pair_counts(cases).filter(col("cases") >= min_cases)
    drug_totals, reaction_totals = map(
        Lookup, materialize_all(drug_counts(cases), reaction_counts(cases))
    )
    pairs = null_safe_join(
        null_safe_join(pairs, drug_totals, ["drug"]), reaction_totals, ["reaction"]
    )
    return pairs.withColumn("all_cases", cases.agg(count("*")).scalar())


def contingency_cells() -> dict[str, Column]:
    """Derive the 2x2 contingency table from the marginals: both (a), drug only (b), reaction only (c), neither (d)."""
    pair_count = col("cases")
    drug_count = col("drug_cases")
    reaction_count = col("reaction_cases")
    return {
        "a": pair_count,
        "b": drug_count - pair_count,
        "c": reaction_count - pair_count,
        "d": col("all_cases") - drug_count - reaction_count + pair_count,
    }


def expected_cases() -> Column:
    """Return the expected case count of a drug-reaction pair under independence."""
    return col("drug_cases").cast("double") * col("reaction_cases") / col("all_cases")


def compute_reporting_ratios(cases: DataFrame, min_cases: int) -> DataFrame:
    """Compute each pair's :func:`contingency_cells`, proportional reporting ratio, and odds ratio with its 95% CI."""
    cells = pair_counts_with_marginals(cases, min_cases).withColumns(
        contingency_cells()
    )
    a, b, c, d = (col(cell).cast("double") for cell in "abcd")
    all_cells_positive = least(b, c, d) > 0
    odds_ratio = a * d / (b * c)
    ci_factor = exp(Z_95 * sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    return cells.select(
        "drug",
        "reaction",
        *"abcd",
        when(c > 0, (a / (a + b)) / (c / (c + d))).alias("prr"),
        when(all_cells_positive, odds_ratio).alias("ror"),
        when(all_cells_positive, odds_ratio / ci_factor).alias("ror_low"),
        when(all_cells_positive, odds_ratio * ci_factor).alias("ror_high"),
    )
