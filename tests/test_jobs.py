"""Tests that every job matches its equivalent SQL, handles empty input and is documented."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from skyledger.jobs import discover_jobs, equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs()

# Expected row counts for jobs that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "builtin_airline_names": 17,
    "calendar_flight_coverage": 730,
    "clean_flight_count": 1,
    "flight_column_profile": 109,
    "full_refresh_raw_to_warehouse": 8,
    "landing_zone_profile": 4,
    "warehouse_bulk_load": 46,
    "warehouse_load_validation": 4,
}


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs, and return ``df``."""
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    return df


@pytest.fixture(scope="module")
def checked_plans(spark):
    """Check the plan of every write and checkpoint, since a job's result often just scans its stored output."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    with mock.patch.multiple(
        df_class,
        write=property(lambda df: write(assert_scalable_plan(df))),
        checkpoint=lambda df: checkpoint(assert_scalable_plan(df)),
    ):
        yield


@pytest.fixture(scope="module")
def runs(request, spark, checked_plans):
    """Yield futures for the selected jobs. Small jobs mostly wait, so they are submitted up front to a thread pool."""

    def run_job(name: str, data_dir: str):
        return assert_scalable_plan(JOBS[name](spark, data_dir)).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = sorted((params["tables"], params["name"]) for params in selected_params)
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(run_job, name, request.getfixturevalue(tables))
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if equivalent_sql(job)]
)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_job_matches_equivalent_sql(request, runs, tables, name):
    assert_matches_sql(
        runs[tables, name].result(),
        equivalent_sql(JOBS[name]),
        request.getfixturevalue(tables),
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["empty"])
def test_job_handles_empty_input(runs, tables, name):
    assert len(runs[tables, name].result()) == FIXED_ROW_COUNTS.get(name, 0)


def test_every_job_is_documented_and_has_option_defaults():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        options = list(inspect.signature(job).parameters.values())[2:]
        assert f"[`{name}`]" in job_docs
        assert inspect.getdoc(job).splitlines()[0].replace("``", "`") in job_docs
        assert all(option.default is not option.empty for option in options)
