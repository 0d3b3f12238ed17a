"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

from casemill.definitions import get_sql_definition
from casemill.plans.analysis.estimates import (
    AGE_PERCENTILES,
    approx_age_quantiles,
    approx_cases_per_drug,
)
from tests.compare import query

CUMULATIVE_CASES_SQL = """
WITH named AS (
    SELECT upper(trim(drugname, ' ')) AS name, release_qtr, caseid FROM drug WHERE name <> '' AND caseid IS NOT NULL
)
SELECT name, release_qtr, count(*),
       (SELECT count(DISTINCT caseid) FROM named e WHERE e.name = n.name AND e.release_qtr <= n.release_qtr)
FROM named n GROUP BY name, release_qtr
"""


def assert_case_estimates_are_close(spark, data_dir: str) -> None:
    approx_rows = sorted(approx_cases_per_drug(spark, data_dir).collect())
    exact_rows = sorted(query(data_dir, CUMULATIVE_CASES_SQL))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(approx[3] - exact[3]) <= max(0.05 * exact[3], 2)
        for approx, exact in zip(approx_rows, exact_rows)
    )


def assert_age_quantiles_are_close(spark, data_dir: str) -> None:
    ages_sql = f"SELECT era, report_id, max(age_years) AS age FROM ({get_sql_definition('typed_demographics')}) GROUP BY ALL"
    join_sql = f"({ages_sql}) JOIN ({get_sql_definition('report_reactions')}) USING (era, report_id) WHERE age IS NOT NULL"
    ages_by_reaction = dict(
        query(
            data_dir,
            f"SELECT reaction, list_sort(list(age)) FROM {join_sql} GROUP BY ALL",
        )
    )
    approx_rows = approx_age_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in approx_rows) == sorted(
        (reaction, len(ages)) for reaction, ages in ages_by_reaction.items()
    )
    for row in approx_rows:
        assert list(row[2:]) == sorted(row[2:])
        for column, quantile in AGE_PERCENTILES.items():
            min_rank = (
                bisect_left(ages_by_reaction[row.reaction], row[column] - 1e-9) + 1
            )
            max_rank = bisect_right(ages_by_reaction[row.reaction], row[column] + 1e-9)
            tolerance = 0.01 * row.reports + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.reports
                <= max_rank + tolerance
            )


def test_cumulative_case_counts(spark, data_dir):
    assert_case_estimates_are_close(spark, data_dir)


def test_age_quantiles(spark, data_dir):
    assert_age_quantiles_are_close(spark, data_dir)


def test_estimates_are_within_tolerance_when_groups_exceed_sketch_size(
    spark, data_with
):
    rows = [
        {
            "primaryid": str(n),
            "caseid": str(n * 7 % 50_000),
            "release_qtr": f"201{n // 20_000}Q1",
        }
        | {"drugname": "A", "pt": "B", "age": str(n * n % 30_011), "age_cod": "DY"}
        for n in range(80_000)
    ]
    data_dir = data_with(demo=rows, drug=rows, reac=rows)
    assert_case_estimates_are_close(spark, data_dir)
    assert_age_quantiles_are_close(spark, data_dir)
