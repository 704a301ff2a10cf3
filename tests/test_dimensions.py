"""Tests for the SCD Type 2 airline dimension and the date dimension."""

import pytest
from pyspark.sql.functions import col

from skyledger.operators import scd2
from skyledger.operators.airlines import build_airline_staging
from skyledger.operators.calendar import date_dimension, date_series, number_series
from skyledger.operators.execution import materialize
from skyledger.plans.dimensions.airlines import (
    airline_dimension_initial_load,
    airline_dimension_scd2_merge,
)
from skyledger.schemas import AIRLINE_DIMENSION
from tests.support import (
    add_files,
    add_rows,
    assert_same_rows,
    day,
    flight,
    to_sorted_tuples,
)

JANUARY = day("2023-01-01")
FEBRUARY = day("2023-02-01")
MARCH = day("2023-03-01")
VERSION_SCHEMA = "code string, name string, effective_start_date date, effective_end_date date, is_current boolean"


def merged(spark, snapshots: dict, null_safe: bool = True):
    """Merge each dated code-to-name snapshot, in order, into an initially empty SCD2 dimension."""
    dimension_df = spark.createDataFrame([], VERSION_SCHEMA)
    for date, names_by_code in snapshots.items():
        staging_df = spark.createDataFrame(
            list(names_by_code.items()), "code string, name string"
        )
        dimension_df = materialize(
            scd2.scd2_apply(dimension_df, staging_df, "code", ["name"], date, null_safe)
        )
    return dimension_df


def test_scd2_merge_expires_changed_versions_and_retains_missing_keys(spark):
    inputs = {
        JANUARY: {"same": "a", "renamed": "b", "gone": "c"},
        FEBRUARY: {"same": "a", "renamed": "B", "new": "d"},
    }
    assert to_sorted_tuples(merged(spark, inputs)) == [
        ("gone", "c", JANUARY, None, True),
        ("new", "d", FEBRUARY, None, True),
        ("renamed", "B", FEBRUARY, None, True),
        ("renamed", "b", JANUARY, FEBRUARY, False),
        ("same", "a", JANUARY, None, True),
    ]


@pytest.mark.parametrize(
    ("null_safe", "current"),
    [
        (True, [(None, "a"), ("key", "b")]),
        (False, [(None, "a"), (None, "a"), ("key", None)]),
    ],
)
def test_scd2_merge_compares_nulls_only_when_null_safe(spark, null_safe, current):
    snapshots = {JANUARY: {None: "a", "key": None}, FEBRUARY: {None: "a", "key": "b"}}
    assert (
        to_sorted_tuples(
            merged(spark, snapshots, null_safe)
            .filter("is_current")
            .select("code", "name")
        )
        == current
    )


def test_scd2_history_matches_incremental_merges(spark):
    snapshots = {
        JANUARY: {"back": "a", "gap": "c"},
        FEBRUARY: {"back": None},
        MARCH: {"back": "a", "gap": "c"},
    }
    rows = [
        (code, name, date)
        for date, names_by_code in snapshots.items()
        for code, name in names_by_code.items()
    ]
    snapshots_df = spark.createDataFrame(rows, "code string, name string, seen date")
    expected = merged(spark, snapshots)
    assert_same_rows(
        scd2.scd2_history(snapshots_df, "code", ["name"], "seen").select(
            *expected.columns
        ),
        expected,
    )


def test_scd2_violations_include_overlaps_and_missing_current_versions(spark):
    rows = [
        ("sound", "a", JANUARY, FEBRUARY, False),
        ("sound", "b", FEBRUARY, None, True),
        ("overlap", "a", JANUARY, MARCH, False),
        ("overlap", "b", FEBRUARY, None, True),
        ("closed", "a", JANUARY, MARCH, False),
    ]
    violations_df = scd2.scd2_violations(
        spark.createDataFrame(rows, VERSION_SCHEMA), "code"
    )
    assert to_sorted_tuples(violations_df) == [("closed", 0, 0), ("overlap", 1, 1)]


def test_airline_staging_falls_back_to_builtin_names(spark):
    monthly_df = spark.createDataFrame(
        [("HA",), ("HA",), (None,)], "airline_code string"
    )
    assert to_sorted_tuples(build_airline_staging(monthly_df, JANUARY)) == [
        (None, "Unknown Airline", None, None, False, JANUARY),
        ("HA", "Hawaiian Airlines", None, None, True, JANUARY),
    ]


def test_dimension_load_recovers_from_partial_write_and_is_idempotent(
    spark, inbox, out
):
    def make_snapshot(date, name) -> list[dict]:
        return [{"snapshot_date": date, "airline_code": "XA", "airline_name": name}]

    data_dir = add_rows(
        inbox, flights=[flight()], airline_snapshots=make_snapshot(JANUARY, "Old")
    )
    assert (
        airline_dimension_initial_load(spark, data_dir, out, run_date=FEBRUARY).schema
        == AIRLINE_DIMENSION
    )
    add_rows(inbox, airline_snapshots=make_snapshot(MARCH, "New"))
    # Simulate a truncated file left behind by an interrupted merge.
    add_files(out, {"airline_dimension/00000001/part-0.parquet": b"PAR1"})
    for job in (
        airline_dimension_scd2_merge,
        airline_dimension_scd2_merge,
        airline_dimension_initial_load,
    ):
        versions_df = job(spark, data_dir, out, run_date=MARCH).select(
            "airline_name", scd2.START, scd2.END
        )
        assert to_sorted_tuples(versions_df) == [
            ("New", MARCH, None),
            ("Old", FEBRUARY, MARCH),
        ]


def test_series_have_no_gaps(spark):
    assert to_sorted_tuples(number_series(spark)) == [(n,) for n in range(1, 101)]
    assert to_sorted_tuples(date_series(spark, day("2023-05-01"), 7)) == [
        (day(f"2023-05-0{n}"),) for n in range(1, 8)
    ]


def test_date_dimension_covers_two_years_with_iso_weekdays(spark):
    calendar_df = date_dimension(spark)
    assert calendar_df.count() == 730
    assert to_sorted_tuples(
        calendar_df.filter(col("full_date") == day("2021-01-03"))
    ) == [(day("2021-01-03"), 2021, 1, "Jan", 7, "Sun", 1, True, "Winter", "2021-01")]
