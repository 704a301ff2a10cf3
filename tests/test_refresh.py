"""End-to-end tests for the pipeline from raw files to the warehouse."""

import json

import pytest

from skyledger.jobs import discover_jobs, equivalent_sql
from skyledger.operators.quality import DataCheckError
from skyledger.plans.dimensions.airlines import airline_dimension_scd2_merge
from skyledger.plans.warehouse import incremental, refresh
from skyledger.plans.warehouse.incremental import (
    incremental_raw_to_warehouse,
    load_new_deliveries,
)
from skyledger.plans.warehouse.refresh import (
    REPORTED_TABLES,
    full_refresh_raw_to_warehouse,
    refresh_then_airline_merge,
)
from skyledger.schemas import GOLD_TARGETS
from skyledger.sources import catalog
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.pipes import refresh_then_auto_ingest
from tests import by_hand
from tests.support import (
    add_files,
    add_rows,
    assert_same_rows,
    csv_file,
    csv_line,
    data_files,
    day,
    file_lines,
    flight,
    group_rows,
    parquet_bytes,
    run_sql,
    read_sample_rows,
    staged_file_row,
    stopped_at,
    total,
    to_sorted_tuples,
)

SINGLE_JOBS = {
    "silver": "silver_flights_build",
    "monthly_airline_api": "gold_monthly_airline_kpi",
    "annual_route_performance": "gold_annual_route_performance",
    "airport_departure_kpi": "gold_airport_departure_kpi",
    "delay_cause_table": "gold_delay_cause_breakdown",
    "airline_dimension": "airline_dimension_initial_load",
}


def run_job_sql(job_name: str, data_dir: str):
    return run_sql(equivalent_sql(discover_jobs()[job_name]), data_dir)


def expected_profile(data_dir: str, output_dir) -> list[tuple]:
    """Compute the expected table profiles by running each standalone job's SQL on independently parsed Bronze rows."""
    bronze = by_hand.build_bronze_rows(data_dir)
    tables_dir = add_rows(
        output_dir,
        flights=bronze,
        airports=run_job_sql("airport_reference_load", data_dir).to_pylist(),
        airline_snapshots=read_sample_rows(data_dir, "airline_snapshots"),
    )
    profile = [
        ("bronze", len(bronze), 109, total(bronze, "distance")),
        ("date_dimension", 730, 10, None),
    ]
    for table_name, job_name in SINGLE_JOBS.items():
        table = run_job_sql(job_name, tables_dir)
        control_column = REPORTED_TABLES[table_name]
        profile.append(
            (
                table_name,
                table.num_rows,
                table.num_columns,
                control_column and total(table.to_pylist(), control_column),
            )
        )
    return profile


def test_full_refresh_matches_standalone_jobs_and_feeds_downstream_jobs(
    spark, sample, inbox, out
):
    assert_same_rows(
        full_refresh_raw_to_warehouse(spark, sample, out),
        expected_profile(sample, inbox),
    )
    for job_name in (
        "gold_airport_departure_kpi",
        "route_distance_audit",
        "stream_monthly_airline_kpi",
    ):
        assert_same_rows(
            discover_jobs()[job_name](spark, str(out)), run_job_sql(job_name, inbox)
        )


def test_interrupted_full_refresh_recovers_on_rerun(spark, awkward, inbox, out):
    with stopped_at(catalog, "load_by_name", call=3):
        full_refresh_raw_to_warehouse(spark, awkward, out)
    assert_same_rows(
        full_refresh_raw_to_warehouse(spark, awkward, out),
        expected_profile(awkward, inbox),
    )


def add_flight_file(data_dir, file_name: str, row_count: int) -> str:
    return add_rows(
        data_dir,
        flight_lines=file_lines(file_name, *[csv_line()] * row_count),
        airport_files=[],
        airline_snapshots=[],
    )


def test_full_refresh_drops_rows_from_removed_source_files(spark, tmp_path, out):
    for file_name, row_count in {
        "1987_present_2021_3.csv": 3,
        "1987_present_2021_4.csv": 2,
    }.items():
        full_refresh_raw_to_warehouse(
            spark,
            add_flight_file(tmp_path / file_name, file_name, row_count),
            out,
            namespace="refreshed",
        )
    routes = spark.sql(
        "SELECT route, number_of_flights FROM refreshed.annual_route_performance"
    )
    assert_same_rows(routes, [("AAA-BBB", 2)])


def test_row_count_mismatch_fails_refresh_and_blocks_incremental_load(
    spark, inbox, out, monkeypatch
):
    build_silver = refresh.build_silver
    monkeypatch.setattr(
        refresh, "build_silver", lambda *tables: build_silver(*tables).limit(1)
    )
    with pytest.raises(DataCheckError, match="3 rows of bronze became 1 in silver"):
        full_refresh_raw_to_warehouse(
            spark, add_flight_file(inbox, "1987_present_2021_3.csv", 3), out
        )
    with pytest.raises(DataCheckError, match="has not finished"):
        load_new_deliveries(spark, str(inbox), out)


def test_refresh_auto_ingest_and_merge_run_in_sequence_on_shared_output(
    spark, inbox, out
):
    staged_route = staged_file_row(
        "gold_route_kpi/a.parquet",
        parquet_bytes(flight_year=[2021], number_of_flights=[10]),
    )
    lines = file_lines("1987_present_2021_3.csv", *[csv_line()] * 3)
    new_flights = [flight(iata_code_reporting_airline="HA")]
    data_dir = add_rows(
        inbox,
        flight_lines=lines,
        airport_files=[],
        staged_files=[staged_route],
        flights=new_flights,
    )
    for _ in range(2):
        totals = refresh_then_auto_ingest(spark, data_dir, out, namespace="continued")
        assert ("annual_route_performance", 2021, 1, 1, 2, 13.0) in to_sorted_tuples(
            totals
        )
        airline_dimension_scd2_merge(
            spark, data_dir, out, day("2023-02-01"), namespace="continued"
        )
        assert to_sorted_tuples(
            spark.sql(
                "SELECT airline_name, effective_start_date FROM continued.airline_dimension"
            )
        ) == [
            ("Hawaiian Airlines", day("2023-02-01")),
            ("Unknown Airline", day("2023-01-01")),
        ]


def test_scd2_merge_after_refresh_preserves_history_and_is_idempotent(
    spark, inbox, out
):
    initial_load_date = day("2022-01-01")
    merge_date = day("2023-01-01")
    data_dir = add_rows(
        inbox,
        flight_lines=file_lines(
            "1987_present_2021_3.csv",
            csv_line(),
            csv_line(iata_code_reporting_airline=""),
        ),
        airport_files=[],
        flights=[flight(), flight(iata_code_reporting_airline=None)],
        airline_snapshots=[
            {"snapshot_date": date, "airline_code": "XA", "airline_name": name}
            for date, name in {
                day("2021-12-01"): "Old",
                initial_load_date: "New",
            }.items()
        ],
    )
    for _ in range(2):
        versions = refresh_then_airline_merge(spark, data_dir, out)
        assert to_sorted_tuples(
            versions.select(
                "airline_name", "effective_start_date", "effective_end_date"
            )
        ) == [
            ("New", merge_date, None),
            ("Old", initial_load_date, merge_date),
            ("Unknown Airline", initial_load_date, None),
            ("Unknown Airline", merge_date, None),
        ]


def test_two_incremental_runs_with_retry_match_full_refresh(spark, sample, inbox, out):
    with stopped_at(incremental, "move_partitions", call=4):
        incremental_raw_to_warehouse(spark, sample, out)
    totals = group_rows(
        incremental_raw_to_warehouse(spark, sample, out).toArrow().to_pylist(),
        "run_number",
        "table_name",
    )
    expected_counts = {
        name: row_count for name, row_count, _, _ in expected_profile(sample, inbox)
    }
    final_counts = {
        name: total(rows, "row_count")
        for (run, name), rows in totals.items()
        if run == 2
    }
    assert len(final_counts) == 6 and final_counts.items() < expected_counts.items()
    assert (
        0
        < total(totals[1, "bronze"], "row_count")
        == total(totals[1, "silver"], "row_count")
        < expected_counts["bronze"]
    )
    for target in GOLD_TARGETS:
        assert_same_rows(
            Warehouse(spark, str(out)).published(target),
            run_job_sql(SINGLE_JOBS[target.table], inbox),
        )


def test_incremental_load_after_full_refresh_adds_new_data_without_rewriting_unaffected_files(
    spark, inbox, out
):
    files = {
        "flight_lines/1987_present_2021_3.csv": csv_file(
            csv_line(), csv_line(flightdate="2020-12-31")
        ),
        "airport_files/none.json": b"[]",
    }
    full_refresh_raw_to_warehouse(spark, add_files(inbox, files), out)
    bronze_files = data_files(out / "bronze")
    gold_2020_files = data_files(out / "gold/gold_airline/flight_year=2020")
    files = {
        "flight_lines/_more_1987_present_2021_3.csv": csv_file(csv_line(), csv_line()),
        "airport_files/one.json": json.dumps(
            [{"code": "K1", "country": "US", "iata": "AAA"}]
        ).encode(),
    }
    totals = to_sorted_tuples(load_new_deliveries(spark, add_files(inbox, files), out))
    assert {
        ("bronze", 2021, 3, 1500.0),
        ("monthly_airline_api", 2021, 1, 1500.0),
    } < set(totals)
    assert {
        ("airport_departure_kpi", 2020, 1, 1.0),
        ("airport_departure_kpi", 2021, 1, 3.0),
    } < set(totals)
    assert bronze_files.items() < data_files(out / "bronze").items()
    assert (
        gold_2020_files == data_files(out / "gold/gold_airline/flight_year=2020") != {}
    )

    files_before_rerun = data_files(out)
    assert to_sorted_tuples(load_new_deliveries(spark, str(inbox), out)) == totals
    assert data_files(out) == files_before_rerun
