"""Fit the gamma prior of the gamma-Poisson model for observed versus expected counts.

The data contains only observed pairs, so the counts follow a zero-truncated negative binomial distribution
(DuMouchel and Pregibon, "Empirical Bayes screening for multi-item associations", 2001).
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, floor, log

PARAMETER_RANGE = (0.01, 100.0)

# Pairs with counts within about 2% of each other are binned and represented by their means. This is accurate to
# second order, keeps small counts exact, and makes the histogram grow only logarithmically with the counts.
BINS_PER_LOG_UNIT = 50

_GRID_POINTS = 9
_REFINEMENTS = 8


def _argmax(objective: Callable[[float], float]) -> float:
    """Find the point in :data:`PARAMETER_RANGE` that maximizes ``objective``, by coarse-to-fine log grid search."""
    low, high = PARAMETER_RANGE
    for _ in range(_REFINEMENTS):
        grid = np.geomspace(low, high, _GRID_POINTS)
        best_index = int(np.argmax([objective(point) for point in grid]))
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, _GRID_POINTS - 1)]
    return float(grid[best_index])


def fit_gamma_prior(pairs: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood shape and rate given the ``observed`` and ``expected`` counts.

    Spark aggregates the pairs into a histogram in one pass, and the parameter search runs on that histogram.
    """
    count_columns = ("observed", "expected")
    bins = pairs.groupBy(
        *(floor(log(column) * BINS_PER_LOG_UNIT) for column in count_columns)
    )
    histogram = bins.agg(
        F.count("*"), *(avg(column) for column in count_columns)
    ).toArrow()
    if not histogram.num_rows:
        return 1.0, 1.0
    weights, observed, expected = (
        column.to_numpy() for column in histogram.columns[2:]
    )
    unique_counts, inverse_indices = np.unique(observed, return_inverse=True)
    count_weights = np.bincount(inverse_indices, weights)

    def sum_rate_terms(shape: float, rate: float) -> float:
        log_prob_zero = -shape * np.log1p(expected / rate)
        return np.sum(
            weights
            * (
                log_prob_zero
                - observed * np.log1p(rate / expected)
                - np.log(-np.expm1(log_prob_zero))
            )
        )

    def fit_rate(shape: float) -> float:
        return _argmax(lambda rate: sum_rate_terms(shape, rate))

    def profile_log_likelihood(shape: float) -> float:
        log_rising_factorials = [
            math.lgamma(shape + count) - math.lgamma(shape) for count in unique_counts
        ]
        return np.sum(count_weights * log_rising_factorials) + sum_rate_terms(
            shape, fit_rate(shape)
        )

    shape = _argmax(profile_log_likelihood)
    return shape, fit_rate(shape)
