"""Model tests: holdout label leakage, degenerate inputs, convergence, and recovery of known synthetic structure."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from casemill.operators import match_model, ridge
from casemill.plans.linkage.probabilistic import probabilistic_case_linkage
from casemill.plans.models.regression import (
    adjusted_death_odds,
    estimate_missing_ages,
    predict_severe_outcome,
)
from casemill.plans.models.syndromes import reaction_syndromes
from casemill.plans.signals.disproportionality import shrunk_signal_scores
from casemill.sources.warehouse import Warehouse
from tests.compare import assert_rows

HOLDOUT_SQL = "right(caseid, 1) IN ('0', '5') AS held_out"


def cases_to_tables(cases: dict[str, dict]) -> dict[str, list[dict]]:
    """Build table rows from synthetic single-report cases with ``drugs``, ``reactions`` and ``outcomes`` lists."""
    demo = [
        {"caseid": caseid, "primaryid": f"{caseid}1", **fields}
        for caseid, fields in cases.items()
    ]
    child_tables = {
        "drug": ("drugs", "drugname"),
        "reac": ("reactions", "pt"),
        "outc": ("outcomes", "outc_cod"),
    }
    return {"demo": demo} | {
        table: [
            report | {column: value}
            for report in demo
            for value in report.get(list_field, [])
        ]
        for table, (list_field, column) in child_tables.items()
    }


@pytest.mark.parametrize(
    ("job", "label", "values"),
    [
        (predict_severe_outcome, "outcomes", [["DE"], []]),
        (estimate_missing_ages, "age", ["20", "70"]),
    ],
)
def test_holdout_labels_do_not_leak_into_training(spark, data_with, job, label, values):
    def predictions(flipped: int):
        cases = {
            str(n): {
                "drugs": [f"D{n % 2}"],
                "age_cod": "YR",
                label: values[(n + (flipped and n % 5 == 0)) % 2],
            }
            for n in range(100)
        }
        result_df = job(spark, data_with(**cases_to_tables(cases)))
        return result_df.select("caseid", result_df.columns[-1])

    assert_rows(predictions(flipped=0), predictions(flipped=1))


@pytest.mark.parametrize(
    "job", [predict_severe_outcome, estimate_missing_ages, adjusted_death_odds]
)
@pytest.mark.parametrize("step", [1, 5], ids=["one label", "all held out"])
def test_models_handle_constant_labels_and_empty_training_set(
    spark, data_with, job, step
):
    cases = {
        str(n * step): {"drugs": ["A"], "age": "40", "age_cod": "YR"} for n in range(20)
    }
    rows = job(spark, data_with(**cases_to_tables(cases))).collect()
    assert rows and all(row[-1] is not None and not math.isnan(row[-1]) for row in rows)


@pytest.mark.parametrize(
    ("job", "precision"),
    [(predict_severe_outcome, 0.002), (estimate_missing_ages, 0.1)],
)
def test_predictions_are_stable_under_tighter_tolerance(
    spark, sample_dir, monkeypatch, job, precision
):
    def predictions() -> np.ndarray:
        return np.array(
            [row[-1] for row in job(spark, sample_dir).sort("caseid").collect()]
        )

    baseline = predictions()
    monkeypatch.setattr(ridge, "TOLERANCE", ridge.TOLERANCE / 1000)
    assert np.abs(predictions() - baseline).max() < precision


@pytest.mark.parametrize(
    ("job", "module"),
    [(adjusted_death_odds, ridge), (probabilistic_case_linkage, match_model)],
)
def test_fit_raises_on_non_convergence(spark, odd_dir, monkeypatch, job, module):
    monkeypatch.setattr(module, "ITERATION_LIMIT", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        job(spark, odd_dir)


def test_linkage_finds_injected_duplicates_with_missing_fields(
    spark, data_with, out_dir
):
    rng = random.Random(7)

    def sample_names(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{int(300 ** rng.random())}" for _ in range(count)]

    def make_event_date(offset_days: int) -> str:
        return f"{date(2012, 1, 1) + timedelta(offset_days):%Y%m%d}"

    cases = {
        f"A{n}": {
            "event_dt": make_event_date(n % 900),
            "age": str(rng.randint(1, 90)),
            "sex": rng.choice("FM"),
        }
        | {
            "reporter_country": rng.choice("AAABC"),
            "drugs": sample_names("D", 3),
            "reactions": sample_names("R", 3),
        }
        for n in range(3000)
    }
    for n in range(300):
        original = cases[f"A{n}"]
        perturbations = [
            {"age": None},
            {"event_dt": None},
            {"sex": None},
            {"event_dt": make_event_date(n + 3)},
        ]
        cases[f"B{n}"] = (
            original | [*perturbations, {"drugs": [*original["drugs"], "EXTRA"]}][n % 5]
        )

    pairs = probabilistic_case_linkage(
        spark, data_with(**cases_to_tables(cases)), out_dir
    ).collect()
    matches = {(pair.caseid_a, pair.caseid_b) for pair in pairs if pair.is_match}
    true_positives = len(matches & {(f"A{n}", f"B{n}") for n in range(300)})
    assert true_positives >= 0.97 * 300 and true_positives >= 0.97 * len(matches)

    rates = {
        (field, outcome): rate
        for field, outcome, rate in Warehouse(spark, out_dir)["linkage_model"].collect()
    }
    assert rates["event_dt", "near"] == pytest.approx(0.25, abs=0.03)
    assert rates["age", "same"] > 0.97


def test_linkage_matches_duplicates_with_two_discrepancies_and_limits_pairs_in_large_blocks(
    spark, data_with
):
    defaults = {
        "event_dt": "20120105",
        "age": "50",
        "sex": "F",
        "reporter_country": "A",
    }
    days = (f"{date(2010, 1, 1) + timedelta(n):%Y%m%d}" for n in range(1000))
    cases = {
        f"C{day}": defaults
        | {"event_dt": day, "drugs": ["D", "E"], "reactions": ["R", "S"]}
        for day in days
    }
    for n in range(100):
        original = defaults | {
            field: [f"{field}{n}-{k}" for k in range(4)]
            for field in ("drugs", "reactions")
        }
        perturbations = [
            {},
            {"event_dt": None},
            {"reporter_country": None},
            {"drugs": [*original["drugs"], "D"]},
        ]
        perturbations = [
            *({"age": None} | change for change in perturbations),
            {"sex": None, "event_dt": "20120106"},
        ]
        cases |= {f"A{n}": original, f"B{n}": original | perturbations[n % 5]}

    pairs = probabilistic_case_linkage(
        spark, data_with(**cases_to_tables(cases))
    ).collect()
    assert {pair[:2] for pair in pairs if pair.is_match} == {
        (f"A{n}", f"B{n}") for n in range(100)
    }
    assert len(pairs) <= 100 + 7 * 1000


def test_linkage_scores_each_pair_once_on_edge_case_rows(spark, odd_dir):
    pairs = probabilistic_case_linkage(spark, odd_dir).collect()
    distinct_pairs = {(pair.caseid_a, pair.caseid_b) for pair in pairs}
    assert len(distinct_pairs) == len(pairs) > 0
    assert all(
        pair.caseid_a < pair.caseid_b and 0 <= pair.probability <= 1 for pair in pairs
    )


def test_recovers_synthetic_syndromes(spark, data_with, out_dir):
    rng = random.Random(8)
    expected = [
        [f"S{syndrome}-{member}" for member in range(3)] for syndrome in range(12)
    ]
    cases = {
        str(n): {
            "reactions": rng.sample(rng.choice(expected), 2)
            + [f"NOISE{rng.randrange(5)}"]
        }
        for n in range(1500)
    }
    assignments_df = reaction_syndromes(
        spark, data_with(**cases_to_tables(cases)), out_dir
    )
    members = Warehouse(spark, out_dir)["syndromes"].collect()
    actual = {
        frozenset(row.reaction for row in members if row.syndrome == member.syndrome)
        for member in members
    }
    assert actual == set(map(frozenset, expected))
    assert_rows(
        assignments_df.groupBy("syndrome_size", "share").count(),
        [(3, 2 / 3, 1500), (None, 1 / 3, 1500)],
    )
