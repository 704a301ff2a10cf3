"""Tests that queries match their SQL equivalent, where one exists, and are exposed through the CLI."""

import pytest

from skyledger.__main__ import build_parser
from skyledger.jobs import equivalent_sql, get_module_jobs
from skyledger.llm import queries
from tests.support import assert_matches_sql

JOBS = get_module_jobs(queries)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if equivalent_sql(job)]
)
def test_result_matches_equivalent_sql(spark, sample, name):
    assert_matches_sql(
        JOBS[name](spark, sample).toArrow(), equivalent_sql(JOBS[name]), sample
    )


def test_every_query_has_a_cli_command():
    parser = build_parser(JOBS)
    assert [parser.parse_args([name, "--data", "corpus"]).job for name in JOBS] == list(
        JOBS.values()
    )
    assert len(JOBS) == 10
