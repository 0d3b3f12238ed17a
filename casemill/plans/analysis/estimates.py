"""Fast estimates over raw reports, using bounded-size summaries and no case deduplication."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    size,
    xxhash64,
)

from casemill.functions.numbers import age_in_years
from casemill.functions.text import clean_name
from casemill.operators import contingency
from casemill.operators.dedup import collect_report_names
from casemill.operators.harmonize import select_both_eras
from casemill.operators.joins import Lookup, null_safe_join
from casemill.operators.skew import co_occurrences
from casemill.schemas import RELEASE, REPORT_KEY
from casemill.session import run_concurrently
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8% using at most 16 KB per sketch.
SKETCH_PRECISION = 14

AGE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def cases_so_far(sketches: DataFrame) -> DataFrame:
    """Estimate cumulative distinct cases per drug using only the stored sketches."""
    merged_sketch = hll_union_agg("cases").over(
        Window.partitionBy("drug").orderBy(RELEASE)
    )
    return sketches.select(
        "drug",
        RELEASE,
        "mentions",
        hll_sketch_estimate(merged_sketch).alias("cases_so_far"),
    )


def approx_cases_per_drug(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per drug and release, and estimate cumulative distinct cases from them."""
    sketches = (
        InputTables(spark, data_dir)["drug"]
        .select(clean_name("drugname").alias("drug"), RELEASE, "caseid")
        .filter(isnotnull("drug") & isnotnull("caseid"))
        .groupBy("drug", RELEASE)
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg(xxhash64("caseid"), SKETCH_PRECISION).alias("cases"),
        )
    )
    return cases_so_far(
        Warehouse(spark, out_dir).replace_table("drug_case_sketches", sketches)
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of patient age over the reports of each reaction."""
    tables = InputTables(spark, data_dir)
    ages = (
        select_both_eras(tables, "demo", "age", "age_cod")
        .groupBy(*REPORT_KEY)
        .agg(F.max(age_in_years()).alias("years"))
    )
    reactions = select_both_eras(tables, "reac", "pt").select(
        *REPORT_KEY, clean_name("pt").alias("reaction")
    )
    estimates = percentile_approx(
        "years", list(AGE_PERCENTILES.values()), QUANTILE_ACCURACY
    )
    percentiles = [
        estimates[index].alias(name) for index, name in enumerate(AGE_PERCENTILES)
    ]
    reactions_with_age = null_safe_join(
        reactions.dropna().distinct(), ages.dropna(), REPORT_KEY
    )
    return reactions_with_age.groupBy("reaction").agg(
        count("*").alias("reports"), *percentiles
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, *, one_in: int = 10_000
) -> DataFrame:
    """Find drug-reaction pairs that account for at least ``1 / one_in`` of all pairs in the raw reports.

    A pair is no more frequent than its drug or its reaction, and at most ``one_in`` of either can reach the support
    threshold. Only their pairs are counted, so aggregation state is bounded for any input and the counts are exact.
    """
    reports = contingency.materialize_eligible_cases(
        collect_report_names(InputTables(spark, data_dir), ["drugs", "reactions"])
    )
    total_pairs = (
        reports.agg(F.sum(size("drugs").cast("bigint") * size("reactions"))).first()[0]
        or 0
    )
    min_support = -(-total_pairs // one_in)
    drugs, reactions = run_concurrently(
        spark,
        lambda: Lookup.store(
            contingency.drug_counts(reports).filter(col("drug_cases") >= min_support)
        ),
        lambda: Lookup.store(
            contingency.reaction_counts(reports).filter(
                col("reaction_cases") >= min_support
            )
        ),
    )
    pairs = co_occurrences(reports, drug="drugs", reaction="reactions")
    candidates = null_safe_join(
        null_safe_join(pairs, drugs, ["drug"], "semi"), reactions, ["reaction"], "semi"
    )
    return (
        candidates.groupBy("drug", "reaction")
        .agg(count("*").alias("reports"))
        .filter(col("reports") >= min_support)
    )
