"""Tests for scoring a caller-supplied grouping of cases."""

from casemill.plans.linkage.scorecard import pairs_to_groups, linkage_scorecard
from casemill.sources.tables import create_small_df
from tests.compare import assert_rows


def test_grouping_of_unique_cases_propagates_to_their_duplicates(spark, data_with):
    # Synthetic cases: 1 and 2 are exact duplicates and share an authority number (auth_num) with 3.
    shared_fields = {
        "event_dt": "2012",
        "age": "9",
        "sex": "F",
        "reporter_country": "AV",
    }
    cases = {"1": shared_fields, "2": shared_fields, "3": {}, "4": {}}
    data_dir = data_with(
        demo=[
            {"primaryid": n, "caseid": n, "auth_num": "A" if n < "4" else None, **case}
            for n, case in cases.items()
        ],
        drug=[{"primaryid": caseid, "drugname": "Alvorin"} for caseid in cases],
        reac=[{"primaryid": caseid, "pt": "Rash"} for caseid in cases],
    )
    pairs_df = create_small_df(
        spark, [("2", "3"), ("3", "4")], "caseid_a string, caseid_b string"
    )
    exact_metrics = (4, 3, 1, 3, 1, 1.0, 1 / 3, 1.0, (2 / 3 + 2 / 3 + 1 / 3 + 1) / 4)
    assert_rows(
        linkage_scorecard(
            spark, data_dir, groupings={"eager": pairs_to_groups(pairs_df)}
        ),
        [
            ("exact", *exact_metrics),
            ("near", *exact_metrics),
            ("eager", 4, 1, 6, 3, 3, 0.5, 1.0, (3 * 3 / 4 + 1 / 4) / 4, 1.0),
        ],
    )
