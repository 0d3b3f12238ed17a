"""Linear models that predict outcome and age from a case's drugs, reactions and demographics."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    Evaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    size,
    spark_partition_id,
    substring,
    xxhash64,
)

from casemill.functions.numbers import age_in_years, parse_integer
from casemill.functions.text import tokens
from casemill.operators import dedup
from casemill.operators.harmonize import select_both_eras
from casemill.operators.joins import Lookup, null_safe_join, join_one_to_one
from casemill.operators.keyed import number_presorted_rows
from casemill.operators.ridge import (
    EstimatorFactory,
    choose_penalty,
    fit_ridge,
    indicator_vector,
)
from casemill.plans.deduplication.profiles import load_cases
from casemill.schemas import REPORT_KEY
from casemill.sources.scratch import materialize
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse

# Death, life-threatening event, hospitalization.
SEVERE_OUTCOMES = ("DE", "LT", "HO")
MAX_AGE = 120

# Feature hashing keeps the model size independent of the vocabulary size.
HASHED_FEATURES = 1 << 16

# Ridge penalties shrink the coefficients of rare drugs toward zero. The prediction jobs tune over these values;
# Spark divides the age penalties by the standard deviation of the ages.
SEVERITY_PENALTIES = (1.0, 10.0, 100.0)
AGE_PENALTIES = (10.0, 100.0, 1000.0)
DEATH_ODDS_PENALTY = 1.0

_logistic = partial(LogisticRegression, family="binomial")


def _is_holdout() -> Column:
    """Flag about 20% of cases as the holdout set for model evaluation."""
    return substring("caseid", -1, 1).isin("0", "5")


def _fit_token_model(
    estimator_factory: EstimatorFactory,
    training: DataFrame,
    evaluator: Evaluator,
    penalties: tuple,
) -> PipelineModel:
    """Fit a model predicting ``label`` from ``tokens``, tuning the penalty on a 25% validation split."""
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    hashed = hashing_tf.transform(training)
    penalty = choose_penalty(
        estimator_factory,
        hashed,
        pmod(xxhash64("caseid"), 4) == 0,
        evaluator,
        penalties,
    )
    return PipelineModel([hashing_tf, fit_ridge(estimator_factory, hashed, penalty)])


def predict_severe_outcome(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each unique case's probability of death, a life-threatening event or hospitalization, for triage.

    The model is saved as ``severity_model``, then reloaded to score the cases.
    """
    feature_tokens = tokens(
        "drugs",
        "reactions",
        sex="sex",
        country="reporter_country",
        decade=floor(parse_integer("age", max_digits=3) / 10),
        drug_count=ceil(log2(size("drugs") + 1)),
    )
    cases = materialize(
        load_cases(InputTables(spark, data_dir), "drugs", "reactions", "outcomes")
        .filter(isnotnull("caseid"))
        .select(
            "caseid",
            _is_holdout().alias("held_out"),
            arrays_overlap("outcomes", lit(list(SEVERE_OUTCOMES))).alias("severe"),
            feature_tokens.alias("tokens"),
        )
    )
    training = cases.filter(~col("held_out")).withColumn(
        "label", col("severe").cast("double")
    )
    if training.isEmpty():
        return cases.select(
            "caseid", "held_out", "severe", lit(0.5).alias("probability")
        )

    log_loss = MulticlassClassificationEvaluator(metricName="logLoss")
    model = _fit_token_model(_logistic, training, log_loss, SEVERITY_PENALTIES)
    saved_model = PipelineModel.load(
        Warehouse(spark, out_dir).replace_with("severity_model", model.save)
    )
    probability = vector_to_array(col("probability"))[1]
    return saved_model.transform(cases).select(
        "caseid", "held_out", "severe", probability.alias("probability")
    )


def estimate_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unique case's age from its drugs, reactions, sex and country, and return it with any known age."""
    tables = InputTables(spark, data_dir)
    ages = select_both_eras(tables, "demo", "age", "age_cod").select(
        *REPORT_KEY, age_in_years().alias("years")
    )
    ages = ages.filter(isnotnull("report_id") & (col("years") <= MAX_AGE))
    known_ages = ages.groupBy(*REPORT_KEY).agg(F.max("years").alias("known_age"))

    cases = load_cases(tables, "drugs", "reactions").filter(isnotnull("caseid"))
    cases = null_safe_join(
        cases.withColumn("report_id", dedup.era_report_id()),
        known_ages,
        REPORT_KEY,
        "left",
    )
    feature_tokens = tokens("drugs", "reactions", sex="sex", country="reporter_country")
    cases = materialize(
        cases.select(
            "caseid",
            _is_holdout().alias("held_out"),
            "known_age",
            feature_tokens.alias("tokens"),
        )
    )

    training = cases.filter(~col("held_out") & isnotnull("known_age")).withColumn(
        "label", col("known_age")
    )
    if training.isEmpty():
        return cases.drop("tokens").withColumn("estimated_age", lit(MAX_AGE / 2))
    model = _fit_token_model(
        LinearRegression, training, RegressionEvaluator(metricName="mae"), AGE_PENALTIES
    )
    predictions = model.transform(cases)
    clamped_age = least(greatest("prediction", lit(0.0)), lit(float(MAX_AGE)))
    return predictions.select(
        "caseid", "held_out", "known_age", clamped_age.alias("estimated_age")
    )


def adjusted_death_odds(
    spark: SparkSession, data_dir: str, *, min_cases: int = 10
) -> DataFrame:
    """Estimate each drug's effect on the log-odds of death in one ridge model, adjusting for co-reported drugs.

    Drug names stay in an index table. The optimizer only sees a numeric feature index for each drug.
    """
    is_fatal = array_contains("outcomes", "DE").cast("double").alias("label")
    cases = load_cases(InputTables(spark, data_dir), "drugs", "outcomes")
    cases = materialize(cases.select("caseid", "drugs", is_fatal))
    case_drugs = cases.select("caseid", "label", explode_outer("drugs").alias("drug"))
    frequent_drugs = (
        case_drugs.dropna(subset="drug")
        .groupBy("drug")
        .agg(count("*").alias("cases"), count_if(col("label") > 0).alias("deaths"))
        .filter(col("cases") >= min_cases)
    )
    drugs = materialize(
        number_presorted_rows(frequent_drugs, [], spark_partition_id(), "number")
    )
    if not (num_features := drugs.count()):
        return drugs.drop("number").withColumns(
            {"coefficient": lit(0.0), "intercept": lit(0.0)}
        )

    indexed_drugs = null_safe_join(
        case_drugs, Lookup(drugs.select("drug", "number")), ["drug"], "left"
    )
    indexed_cases = materialize(
        indexed_drugs.groupBy("caseid", "label").agg(
            collect_list(col("number") - 1).alias("indexes")
        )
    )
    training = indexed_cases.withColumn(
        "features", indicator_vector(col("indexes"), num_features)
    )
    model = fit_ridge(_logistic, training, DEATH_ODDS_PENALTY)
    coefficients = pa.table(
        {
            "number": np.arange(1, num_features + 1),
            "coefficient": model.coefficients.toArray(),
        }
    )
    drug_effects = join_one_to_one(
        drugs, spark.createDataFrame(coefficients), ["number"]
    ).drop("number")
    return drug_effects.withColumn("intercept", lit(model.intercept))
