"""Fit MLlib linear models to convergence with a ridge (L2) penalty on the summed loss."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from casemill.session import run_concurrently

# Convergence tolerance on the relative loss improvement. The iteration limit only guards against non-convergence.
TOLERANCE = 1e-6
ITERATION_LIMIT = 10_000

# Each task returns a full gradient per iteration, so it needs about this many cases to justify the overhead.
MIN_CASES_PER_TASK = 10_000

# Builds an estimator from keyword arguments.
EstimatorFactory = Callable[..., Estimator]


def indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse MLlib vector with a 1 at each of the distinct ``indices``, without a Python UDF."""
    ones = array_repeat(lit(1.0), F.size(indices))
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": sort_array(indices),
        "values": ones,
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def fit_ridge(learner: EstimatorFactory, cases: DataFrame, penalty: float) -> Model:
    """Fit a model with an L2 ``penalty`` on the unstandardized coefficients.

    ``cases`` must be materialized and non-empty. Raises ``RuntimeError`` if the fit does not converge.
    """
    num_cases = cases.count()
    estimator = learner(
        regParam=penalty / num_cases,
        standardization=False,
        tol=TOLERANCE,
        maxIter=ITERATION_LIMIT,
    )
    model = estimator.fit(cases.coalesce(num_cases // MIN_CASES_PER_TASK + 1))
    if model.summary.totalIterations >= ITERATION_LIMIT:
        raise RuntimeError(
            f"the model did not converge in {ITERATION_LIMIT} iterations"
        )
    return model


def choose_penalty(
    learner: EstimatorFactory,
    cases: DataFrame,
    is_validation: Column,
    evaluator: Evaluator,
    penalties: Sequence[float],
) -> float:
    """Return the penalty with the lowest validation loss according to ``evaluator``.

    ``is_validation`` splits ``cases`` into training and validation sets. If either is empty, return the largest penalty.
    """
    training = cases.filter(~is_validation)
    validation = cases.filter(is_validation)
    if training.isEmpty() or validation.isEmpty():
        return max(penalties)
    models = run_concurrently(
        cases.sparkSession,
        *(partial(fit_ridge, learner, training, penalty) for penalty in penalties),
    )
    return min(
        zip(
            (evaluator.evaluate(model.transform(validation)) for model in models),
            penalties,
        )
    )[1]
