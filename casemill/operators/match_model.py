"""Unsupervised estimation of match weights for probabilistic record linkage between cases.

This is the Fellegi-Sunter model with frequency-specific weights, in the hit-miss form that Norén, Orre, Bate
and Edwards (2007) use for adverse event reports. A duplicate's value is an exact match, a near match or a
mismatch. A match is weighted by its rate among duplicates (m-probability) over its probability among unrelated
cases (u-probability), so a rare drug is strong evidence and the most common country is weak evidence. Missing
values contribute no weight.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from casemill.functions.text import nested_literal

# Comparison outcomes per field, with their initial rates among duplicates (m-probabilities).
INITIAL_RATES = {
    "event_dt": {"same": 0.7, "near": 0.2, "different": 0.1},
    "age": {"same": 0.7, "near": 0.2, "different": 0.1},
    "sex": {"same": 0.9, "different": 0.1},
    "reporter_country": {"same": 0.9, "different": 0.1},
    "drugs": {"same": 0.8, "different": 0.2},
    "reactions": {"same": 0.8, "different": 0.2},
}
OUTCOMES = [
    (field, outcome) for field, rates in INITIAL_RATES.items() for outcome in rates
]

# Pseudo-count, in pairs, given to the initial rates. This smoothing keeps every rate above zero.
_PRIOR_PAIRS = 5
_TOLERANCE = 0.001

# Safeguard only: a fit that has not converged by this limit raises an error.
ITERATION_LIMIT = 1000


@dataclass(frozen=True)
class MatchModel:
    """Scores pairs from each field's ``<field>_<outcome>`` counts and ``<field>_surprise`` column.

    ``<field>_surprise`` is the surprisal: the negative log probability of the same agreement between unrelated cases.
    """

    rates: dict[tuple[str, str], float]
    prior_log_odds: float

    def _parameters(self) -> Column:
        # An array literal is not inlined in the generated code, so that code is compiled once for all iterations.
        return nested_literal(
            [*(math.log(self.rates[key]) for key in OUTCOMES), self.prior_log_odds],
            "array<double>",
        )

    def field_weight(self, field: str) -> Column:
        """Return one field's log likelihood ratio in favor of the pair being a duplicate."""
        parameters = self._parameters()
        terms = [
            col(f"{field}_{outcome}") * parameters[OUTCOMES.index((field, outcome))]
            for outcome in INITIAL_RATES[field]
        ]
        return sum(terms, col(f"{field}_surprise"))

    def weight(self) -> Column:
        return sum(map(self.field_weight, INITIAL_RATES))

    def probability(self, weight: Column) -> Column:
        return 1 / (1 + exp(-(weight + self._parameters()[len(OUTCOMES)])))


def fit_match_model(pairs: DataFrame, cases: int) -> MatchModel:
    """Fit the rates by expectation maximization, with one aggregation of the materialized ``pairs`` per iteration.

    ``cases`` is the total case count and ``pairs`` holds the candidate pairs; all other pairs are assumed non-matches.
    """

    def compute_prior_log_odds(num_duplicates: float) -> float:
        return math.log(
            (num_duplicates + 1) / (max(math.comb(cases, 2) - num_duplicates, 0) + 1)
        )

    model = MatchModel(
        {key: INITIAL_RATES[key[0]][key[1]] for key in OUTCOMES},
        compute_prior_log_odds(cases / 100),
    )
    probability = col("probability")
    aggregates = [
        F.sum(probability),
        *(
            F.sum(probability * col(f"{field}_{outcome}"))
            for field, outcome in OUTCOMES
        ),
    ]
    for _ in range(ITERATION_LIMIT):
        scored = pairs.withColumn("probability", model.probability(model.weight()))
        num_duplicates, *expected_counts = (
            total or 0.0 for total in scored.agg(*aggregates).first()
        )
        counts = {
            key: count + _PRIOR_PAIRS * INITIAL_RATES[key[0]][key[1]]
            for key, count in zip(OUTCOMES, expected_counts)
        }
        totals = {
            field: sum(counts[field, outcome] for outcome in rates)
            for field, rates in INITIAL_RATES.items()
        }
        rates = {
            (field, outcome): count / totals[field]
            for (field, outcome), count in counts.items()
        }
        converged = (
            max(abs(rates[key] - model.rates[key]) for key in OUTCOMES) < _TOLERANCE
        )
        model = MatchModel(rates, compute_prior_log_odds(num_duplicates))
        if converged:
            return model
    raise RuntimeError(
        f"the match rates did not converge in {ITERATION_LIMIT} iterations"
    )
