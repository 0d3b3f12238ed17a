"""Test the jobs that can be expressed in SQL against their SQL definitions."""

import duckdb
import pytest

from casemill.definitions import get_sql_definition
from casemill.llm import queries
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "job",
    [queries.url_verdicts, queries.benchmark_overlap, queries.near_duplicate_documents],
)
def test_job_matches_sql_definition(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.execute(get_sql_definition(job.__name__))
        actual = job(spark, sample_dir)
        assert actual.columns == [column[0] for column in expected.description]
        assert_rows(actual, expected.fetchall())
