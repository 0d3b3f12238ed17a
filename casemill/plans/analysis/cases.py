"""Counts of unique cases by drug, ingredient, month and demographics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    month,
    substring,
    year,
)

from casemill.functions.dates import parse_full_date, month_start
from casemill.operators import contingency, vocabulary
from casemill.operators.joins import null_safe_join
from casemill.operators.keyed import top_per_key
from casemill.plans.deduplication.profiles import load_cases
from casemill.sources.scratch import materialize, materialize_all
from casemill.sources.tables import InputTables

BASELINE_MONTHS = 12


def top_reactions_per_drug(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the most reported reactions for each primary suspect drug, with their share of the drug's cases."""
    cases = load_cases(InputTables(spark, data_dir), "primary_suspects", "reactions")
    cases = materialize(
        cases.select(col("primary_suspects").alias("drugs"), "reactions")
    )
    top_reactions = top_per_key(
        contingency.pair_counts(cases),
        ["drug"],
        [desc("cases"), "reaction"],
        top,
        "place",
    )
    share = col("cases") / col("drug_cases")
    with_totals = null_safe_join(
        top_reactions, contingency.drug_counts(cases), ["drug"]
    )
    return with_totals.select(
        "drug", "place", "reaction", "cases", share.alias("share")
    )


def outcomes_by_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique cases, deaths, life-threatening outcomes and hospitalizations per suspect drug ingredient."""
    tables = InputTables(spark, data_dir)
    outcome_codes = {"deaths": "DE", "life_threatening": "LT", "hospitalized": "HO"}
    suspects = load_cases(tables, "suspect_drugs", "outcomes").select(
        "caseid",
        explode("suspect_drugs").alias("name"),
        *(
            array_contains("outcomes", code).alias(outcome)
            for outcome, code in outcome_codes.items()
        ),
    )
    suspects, terms = materialize_all(suspects, vocabulary.product_terms(tables))
    return (
        vocabulary.with_ingredient(suspects, terms)
        .select("caseid", "ingredient", *outcome_codes)
        .distinct()
        .groupBy("ingredient")
        .agg(
            count("*").alias("cases"),
            *(count_if(outcome).alias(outcome) for outcome in outcome_codes),
        )
        .withColumn("death_share", col("deaths") / col("cases"))
    )


def reporting_spikes(
    spark: SparkSession, data_dir: str, *, min_cases: int = 5, factor: int = 3
) -> DataFrame:
    """Count unique cases per drug and receipt month, flagging counts above ``factor`` times the prior 12-month mean."""
    cases = load_cases(InputTables(spark, data_dir), "drugs")
    dated = cases.withColumn(
        "month_start", month_start(parse_full_date("fda_dt"))
    ).filter(isnotnull("month_start"))
    monthly_counts = contingency.drug_counts(dated, "month_start")
    month_number = year("month_start") * 12 + month("month_start")
    baseline_window = (
        Window.partitionBy("drug")
        .orderBy(month_number)
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    current = col("cases")
    prior = col("prior_cases")
    return (
        monthly_counts.withColumnRenamed("drug_cases", "cases")
        .withColumn(
            "prior_cases", coalesce(F.sum(current).over(baseline_window), lit(0))
        )
        .withColumn(
            "is_spike",
            (current >= min_cases)
            & (prior > 0)
            & (current * BASELINE_MONTHS > prior * factor),
        )
    )


def case_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique cases and deaths by receipt year, country and sex, including all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions: 4 for year, 2 for country, 1 for sex.
    """
    dimensions = ("receipt_year", "reporter_country", "sex")
    base_counts = (
        load_cases(InputTables(spark, data_dir), "outcomes")
        .withColumn("receipt_year", substring("fda_dt", 1, 4))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("cases"),
            count_if(array_contains("outcomes", "DE")).alias("deaths"),
        )
    )
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )
    return cube.select("rolled_up", *dimensions, "cases", "deaths")
