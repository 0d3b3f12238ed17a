"""Tests for period merging and overlap detection, using sets of dates as a brute-force reference."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from casemill.operators.periods import (
    BUCKET_DAYS,
    find_overlapping_periods,
    merge_periods,
)
from casemill.sources.tables import create_small_df
from tests.compare import assert_rows


def days(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


@pytest.mark.parametrize("tile_side", [1, 256])
def test_finds_each_overlap_day_once_for_adjacent_nested_and_cross_bucket_periods(
    spark, tile_side
):
    rng = random.Random(9)
    bounds = [
        date(1970, 1, 1) + timedelta(bucket * BUCKET_DAYS + offset)
        for bucket in (-2, 0, 1)
        for offset in (-1, 0, 1)
    ]
    periods = [
        (key, rng.choice("ABC"), *sorted(rng.choices(bounds, k=2)))
        for key in [None, *range(60)] * 7
    ]
    covered_days = {(key, item): set() for key, *_ in periods for item in "ABC"}
    for key, item, start, end in periods:
        covered_days[key, item].update(days(start, end))

    merged_df = merge_periods(
        create_small_df(spark, periods, "key int, item string, start date, end date"),
        ["key", "item"],
    )
    overlaps = find_overlapping_periods(merged_df, ["key"], "item", tile_side).collect()
    assert_rows(
        [
            (key, a, b, day)
            for key, a, b, start, end in overlaps
            for day in days(start, end)
        ],
        [
            (key, a, b, day)
            for key in [None, *range(60)]
            for a, b in combinations("ABC", 2)
            for day in covered_days[key, a] & covered_days[key, b]
        ],
    )
