"""Test that streaming results are independent of arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.jobs import equivalent_sql
from skyledger.operators.silver import build_silver
from skyledger.plans.lake.tables import silver_flights_build
from skyledger.schemas import FLIGHT_KEY, FLIGHTS, SILVER_COLUMNS
from skyledger.sources import partitioned
from skyledger.sources.layers import DEFAULT_OPEN_FILES, OPEN_FILES_SETTING
from skyledger.sources.tables import BATCH_SIZE_SETTING
from skyledger.streaming import layers
from skyledger.streaming.aggregates import (
    stream_aircraft_duty_sessions,
    stream_aircraft_last_position,
    stream_airport_delay_alerts,
    stream_monthly_airline_kpi,
)
from skyledger.streaming.layers import (
    stream_bronze_ingest,
    stream_flight_deduplication,
    stream_silver_enrichment,
)
from tests.support import (
    add_files,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    csv_file,
    csv_line,
    file_lines,
    flight,
    group_rows,
    run_sql,
    read_sample_rows,
    stopped_at,
    read_stored_rows,
    to_sorted_tuples,
)

STREAMS = {
    stream_bronze_ingest: "flight_lines",
    stream_silver_enrichment: "flights",
    stream_flight_deduplication: "flights",
    stream_monthly_airline_kpi: "flights",
    stream_airport_delay_alerts: "flights",
    stream_aircraft_last_position: "flights",
    stream_aircraft_duty_sessions: "flights",
}


def remove_last_commit(output_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("*_progress/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS)
def test_results_match_sql_after_incremental_batches_restart_and_replay(
    spark, awkward, inbox, out, configure, job
):
    configure(BATCH_SIZE_SETTING, "1")
    table = STREAMS[job]
    rows = read_sample_rows(awkward, STREAMS[job])
    data = add_rows(
        inbox, airports=read_sample_rows(awkward, "airports"), **{table: rows[0::3]}
    )
    add_rows(inbox, **{table: rows[1::3]})
    job(spark, data, out)
    remove_last_commit(out)
    add_rows(inbox, **{table: rows[2::3]})
    assert_matches_sql(job(spark, data, out).toArrow(), equivalent_sql(job), awkward)


@pytest.mark.parametrize("step", ["touch", "move_partitions"])
def test_interrupted_upsert_does_not_double_count(spark, inbox, out, step):
    stream_monthly_airline_kpi(
        spark, add_rows(inbox, flights=[flight(), flight(flightdate=None)]), out
    )
    data = add_rows(inbox, flights=[flight(flightdate=None)])
    with stopped_at(partitioned, step):
        stream_monthly_airline_kpi(spark, data, out)
    kpis = stream_monthly_airline_kpi(spark, data, out)
    assert to_sorted_tuples(kpis.select("flight_year", "total_flights")) == [
        (None, 2),
        (2021, 1),
    ]


def test_running_stream_ingests_new_files_until_stopped(spark, inbox, out):
    data = add_rows(inbox, flights=[flight()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_monthly_airline_kpi, spark, data, out, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_rows(inbox, flights=[flight(), flight()])
            # The first call may return based on a directory listing that started before the new file existed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result().select("total_flights")) == [(3,)]


def test_csv_files_are_ingested_from_plain_directory(spark, inbox, out):
    for prefix in "ab":
        data = add_files(
            inbox,
            {
                f"flight_lines/{prefix}1987_present_2021_3.csv": csv_file(
                    csv_line(), "", " "
                )
            },
        )
        totals = stream_bronze_ingest(spark, data, out)
    assert to_sorted_tuples(totals) == [(2021, 3, 2, 4, 2, 1000.0)]
    assert set(spark.read.parquet(str(out / "bronze")).columns) == {
        *FLIGHTS.names,
        "file_name",
    }


def test_hidden_csv_files_are_ingested_exactly_once(spark, inbox, out):
    names = [
        f"{prefix}1987_present_2021_3.csv" for prefix in ("a", "_", ". 5%+é", "b:")
    ]
    for batch in (names[:1], names[1:3], names[3:]):
        data = add_files(
            inbox, {f"flight_lines/{name}": csv_file(csv_line()) for name in batch}
        )
        stream_bronze_ingest(spark, data, out)
    assert to_sorted_tuples(
        spark.read.parquet(str(out / "bronze")).select("file_name")
    ) == [(name,) for name in sorted(names)]


def test_silver_stream_consumes_bronze_stream_output(spark, inbox, out):
    for month in (3, 4):
        data = add_rows(
            inbox, flight_lines=file_lines(f"1987_present_2021_{month}.csv", csv_line())
        )
        stream_bronze_ingest(spark, data, out)
        silver = stream_silver_enrichment(spark, add_rows(out, airports=[]), out)
    assert to_sorted_tuples(silver.select("month", "flights")) == [(3, 1), (4, 1)]


def test_streamed_silver_has_all_columns_and_is_partitioned(spark, inbox, out):
    stream_silver_enrichment(
        spark, add_rows(inbox, flights=[flight()], airports=[]), out
    )
    assert set(spark.read.parquet(str(out / "silver")).columns) == set(SILVER_COLUMNS)
    assert (out / "silver/year=2021/month=3").is_dir()


@pytest.mark.parametrize(
    ("deliveries", "is_sorted"), [(3, False), (DEFAULT_OPEN_FILES + 3, True)]
)
def test_streamed_silver_is_sorted_only_above_open_file_limit(
    spark, inbox, out, monkeypatch, deliveries, is_sorted
):
    fail_on_last_row = (
        "assert_true(tail_number != 'LAST', 'stopped on purpose') IS NULL"
    )
    rows = [flight(year=1990 + offset) for offset in range(deliveries)] * 2
    data = add_rows(
        inbox, flights=[*rows[:-1], rows[-1] | {"tail_number": "LAST"}], airports=[]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(
            layers,
            "build_silver",
            lambda *tables: build_silver(*tables).filter(fail_on_last_row),
        )
        stream_silver_enrichment(spark, data, out)
    # A task that sorts must read all of its input before it creates any partition directory.
    assert len(list(out.glob("silver/year=*"))) == (0 if is_sorted else deliveries)
    totals = stream_silver_enrichment(spark, data, out)
    assert totals.sparkSession is spark
    assert to_sorted_tuples(totals.select("flights")) == [(2,)] * deliveries


@pytest.mark.parametrize("open_files", ["2", "100"])
def test_streamed_silver_keeps_edge_cases_and_duplicates_at_any_open_file_limit(
    spark, awkward, out, configure, open_files
):
    configure(OPEN_FILES_SETTING, open_files)
    stream_silver_enrichment(spark, awkward, out)
    stored_df = spark.read.parquet(str(out / "silver")).select(*SILVER_COLUMNS)
    assert_same_rows(stored_df, run_sql(equivalent_sql(silver_flights_build), awkward))


def test_running_silver_stream_can_be_stopped_from_caller_session(spark, inbox, out):
    data = add_rows(inbox, flights=[flight()], airports=[])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_silver_enrichment, spark, data, out, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_tuples(future.result().select("flights")) == [(1,)]


def test_deduplication_drops_duplicates_arriving_years_later(spark, inbox, out):
    rows = [flight(), flight(flightdate=None), flight(origin=None)]
    stream_flight_deduplication(spark, add_rows(inbox, flights=rows * 2), out)
    data = add_rows(
        inbox, flights=[row | {"year": 2024} for row in [*rows, flight(origin="aaa")]]
    )
    with stopped_at(partitioned.PartitionedTable, "append"):
        stream_flight_deduplication(spark, data, out)
    stream_flight_deduplication(spark, data, out)
    deduplicated_rows = read_stored_rows(out / "passed_flights")
    assert len(group_rows(deduplicated_rows, *FLIGHT_KEY)) == 4
    assert sorted(row["year"] for row in deduplicated_rows) == [2021, 2021, 2021, 2024]
    assert list(deduplicated_rows[0]) == [*FLIGHTS.names, "flight_period"]


def test_late_data_for_on_time_flights_retracts_alerts(spark, inbox, out):
    alerts = stream_airport_delay_alerts(
        spark, add_rows(inbox, flights=[flight(depdel15=1.0)] * 2), out
    )
    assert to_sorted_tuples(alerts.select("window_hour")) == [(7,), (8,), (9,)]
    alerts = stream_airport_delay_alerts(
        spark, add_rows(inbox, flights=[flight(crsdeptime=1059)] * 2), out
    )
    assert to_sorted_tuples(alerts.select("window_hour")) == [(7,)]


def test_late_data_merges_two_duty_sessions(spark, inbox, out):
    data = add_rows(inbox, flights=[flight(crsdeptime=100), flight(crsdeptime=900)])
    assert stream_aircraft_duty_sessions(spark, data, out).count() == 2
    sessions = stream_aircraft_duty_sessions(
        spark, add_rows(inbox, flights=[flight(crsdeptime=101)]), out
    )
    assert to_sorted_tuples(
        sessions.select("start_minute", "span_minutes", "legs")
    ) == [(60, 480, 3)]
