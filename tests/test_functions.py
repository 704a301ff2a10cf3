"""Edge case tests for column expressions."""

import pytest
from pyspark.sql.functions import struct

from skyledger.functions import clock, dates, file_names, labels, measures
from skyledger.functions.geo import great_circle_km
from tests.support import day


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input of the given types to its expected value."""

    def assert_cases(function, column_types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{index} {data_type}"
            for index, data_type in enumerate(column_types.split())
        )
        input_df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        actual = [
            value for (value,) in input_df.select(function(*input_df.columns)).collect()
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_hhmm_to_clock_zero_pads_without_validating(check):
    check(
        clock.hhmm_to_clock,
        "int",
        {5: "00:05", 905: "09:05", 2400: "24:00", 975: "09:75", None: None},
    )


def test_hhmm_to_minutes_wraps_2400_only_in_safe_variant(check):
    check(clock.hhmm_to_minutes, "int", {5: 5, 905: 545, 2400: 1440, None: None})
    check(clock.hhmm_to_minutes_safe, "int", {5: 5, 905: 545, 2400: 0, None: None})


def test_valid_minutes_returns_null_for_invalid_times(check):
    check(
        clock.valid_minutes, "int", {0: 0, 2400: 1440, 960: None, 2401: None, -5: None}
    )


def test_timeline_minute_round_trips_date_and_time(check):
    def round_trip(date, time):
        minute = clock.to_timeline_minute(date, time)
        return struct(
            clock.timeline_minute_to_date(minute),
            clock.hour_of_day(minute),
            clock.minute_of_day(minute),
        )

    cases = {
        (day("2021-03-14"), 230): (day("2021-03-14"), 2, 150),
        (day("2021-12-31"), 2400): (day("2022-01-01"), 0, 0),
        (day("1969-12-31"), 2359): (day("1969-12-31"), 23, 1439),
    }
    check(round_trip, "date int", cases)


def test_delay_category_uses_inclusive_ranges_with_gaps(check):
    cases = {
        -1.0: "Early",
        0.0: "On Time",
        14.0: "On Time",
        14.5: None,
        15.0: "Minor Delay",
        44.0: "Minor Delay",
    }
    cases |= {
        44.5: None,
        45.0: "Major Delay",
        120.0: "Major Delay",
        120.5: "Severe Delay",
        None: None,
    }
    check(labels.delay_category, "double", cases)


def test_airline_name_requires_exact_code_match(check):
    check(
        labels.airline_name,
        "string",
        {"9E": "Endeavor Air", "aa": "Unknown Airline", None: "Unknown Airline"},
    )


def test_labels_skip_null_components(check):
    check(
        labels.route_key,
        "string string",
        {("ORD", "DLH"): "ORD-DLH", (None, "DLH"): "DLH", (None, None): ""},
    )
    check(dates.year_month_label, "int int", {(2021, 1): "2021-1", (None, None): ""})


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(check):
    check(
        measures.percentage,
        "int int",
        {(16, 24): 66.67, (1, 32): 3.13, (1, 0): None, (None, 5): None},
    )


def test_great_circle_distance_edge_cases(check):
    cases = {
        (0.0, 0.0, 0.0, 90.0): 10007.5434,
        (10.0, 20.0, -10.0, -160.0): pytest.approx(20015.0868, abs=0.001),
        (0.0, 179.5, 0.0, -179.5): 111.19493,
        (41.9786, -87.9048, 41.9786, -87.9048): 0.0,
        (None, 0.0, 0.0, 0.0): None,
    }
    check(great_circle_km, "double double double double", cases)


def test_is_delivery_requires_exact_file_name_pattern(check):
    valid = ["1987_present_2021_7.csv", "a_1987_present_2021_13.csv"]
    invalid = [
        f"1987_present_{suffix}"
        for suffix in ("2021_7.CSV", "2021_7.csv\n", "2021_٧.csv", "21_7.csv")
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda name: file_names.is_delivery(name, "csv"), "string", cases)


def test_target_table_resolves_only_parquet_files_in_known_directories(check):
    paths = [
        "gold_airline.parquet",
        "gold_airline/_SUCCESS",
        "gold_airline_old/a.parquet",
        "x/gold_airline/a.parquet",
    ]
    cases = {"gold_airline/2020/a.parquet": "monthly_airline_api"} | dict.fromkeys(
        paths
    )
    check(file_names.target_table, "string", cases)
