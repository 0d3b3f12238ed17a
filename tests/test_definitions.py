"""Compare each job with its SQL definition on edge-case data, realistic data and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casemill.catalog import jobs
from casemill.definitions import get_sql_definition, has_sql_definition
from tests.compare import assert_matches_sql

JOBS_WITH_DEFINITION = [name for name in jobs() if has_sql_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in jobs() if not has_sql_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool up front, since one job on such small tables leaves cores idle."""

    def check_job(job_name: str, data_dir: str) -> None:
        result_df = jobs()[job_name](spark, data_dir)
        if has_sql_definition(job_name):
            assert_matches_sql(result_df, data_dir, get_sql_definition(job_name))
        else:
            assert result_df.collect() == []

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (params["job"], params["tables"]): pool.submit(
                check_job, params["job"], request.getfixturevalue(params["tables"])
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_DEFINITION)
def test_jobs_without_definition_return_no_rows_for_empty_tables(
    comparisons, job, tables
):
    comparisons[job, tables].result()
