"""Tests for jobs that maintain lake tables: output, idempotency and failure recovery."""

import pytest

from skyledger.jobs import equivalent_sql
from skyledger.operators.airports import COORDINATE_COLUMNS, LOCATION_COLUMNS
from skyledger.operators.execution import BROADCAST_LIMIT_KEY
from skyledger.operators.quality import DataCheckError
from skyledger.plans.gold.incremental import (
    gold_route_incremental_refresh,
    refresh_routes,
)
from skyledger.plans.gold.tables import (
    clean_flight_count,
    gold_airport_departure_kpi,
    gold_annual_route_performance,
)
from skyledger.plans.ingest.airports import airport_reference_upsert
from skyledger.plans.lake.corrections import flight_corrections_upsert
from skyledger.plans.lake.geography import airport_edition_restatement
from skyledger.plans.lake.tables import (
    deduplicate_flights,
    flights_year_extract,
    month_partition_reload,
    silver_flights_build,
)
from skyledger.schemas import (
    AIRPORT_TARGET,
    FLIGHT_KEY,
    FLIGHT_MONTH_KEY,
    FLIGHTS,
    ROUTE_TARGET,
)
from skyledger.sources import partitioned
from skyledger.sources.lake import Lake
from skyledger.sources.layers import OPEN_FILES_SETTING
from skyledger.sources.ledger import CommitLog
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import read_silver, read_table
from tests.support import (
    add_files,
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    day,
    flight,
    group_rows,
    run_sql,
    read_sample_rows,
    stopped_at,
    read_stored_rows,
    total,
    to_sorted_tuples,
)


def test_year_extract_writes_full_rows_for_requested_year(spark, awkward, out):
    flights_year_extract(spark, awkward, out, year=2022)
    expected = [
        row for row in read_sample_rows(awkward, "flights") if row["year"] == 2022
    ]
    assert_same_rows(read_stored_rows(out / "flights_2022"), expected)


def test_deduplication_keeps_one_full_row_from_latest_delivery(spark, data, out):
    result = deduplicate_flights(spark, data, out)
    rows_by_key = group_rows(read_sample_rows(data, "flights"), *FLIGHT_KEY)
    stored = read_stored_rows(out / "unique_flights")
    assert len(stored) == len(rows_by_key)
    for key, (retained_row,) in group_rows(stored, *FLIGHT_KEY).items():
        assert (
            retained_row
            in max(group_rows(rows_by_key[key], "year", "month").items())[1]
        )
        retained_row["copies"] = len(rows_by_key[key])
    assert_same_rows(result, [[row[name] for name in result.columns] for row in stored])


def test_deduplication_result_is_unchanged_when_duplicates_exceed_broadcast_limit(
    spark, awkward, configure
):
    expected = to_sorted_tuples(deduplicate_flights(spark, awkward))
    configure(BROADCAST_LIMIT_KEY, "0")
    assert to_sorted_tuples(deduplicate_flights(spark, awkward)) == expected


def test_month_reload_does_not_rewrite_other_partitions(spark, inbox, out):
    data_dir = add_rows(
        inbox,
        flights=[
            flight(),
            flight(),
            flight(month=4),
            flight(month=4),
            flight(month=4, dest=None),
        ],
    )
    with stopped_at(partitioned, "move_partitions"):
        month_partition_reload(spark, data_dir, out)
    march_files = data_files(out / "flights/year=2021/month=3")
    for _ in range(2):
        assert to_sorted_tuples(
            month_partition_reload(spark, data_dir, out).select("month", "rows_after")
        ) == [(3, 2), (4, 2)]
    assert data_files(out / "flights/year=2021/month=3") == march_files


def test_interrupted_partition_swap_is_completed_on_next_read(spark, out):
    df = spark.createDataFrame(
        [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)], "key string, value int, part int"
    )
    table = PartitionedTable(spark, str(out), df.schema, ["part"])
    table.upsert(df, ["key"])
    with stopped_at(partitioned, "move_partitions"):
        table.upsert(spark.createDataFrame([("a", 2, 1)], df.schema), ["key"])
    assert not (out / "part=1").exists()
    assert to_sorted_tuples(table.read()) == [("a", 2, 1), ("b", 1, 1), ("c", 1, 2)]


def nulls_first_sort_key(row: dict, *columns: str) -> list:
    return [(row[column] is not None, row[column] or 0) for column in columns]


@pytest.mark.parametrize(
    "stop",
    [
        (CommitLog, "append"),
        (PartitionedTable, "replace_partitions"),
        (partitioned, "touch"),
    ],
)
def test_incremental_corrections_with_retry_match_single_run(
    spark, awkward, inbox, out, stop
):
    rows = read_sample_rows(awkward, "flights")
    flight_corrections_upsert(
        spark, add_rows(inbox, flights=group_rows(rows, "year")[2021,]), out
    )
    data_dir = add_rows(inbox, flights=group_rows(rows, "year")[2022,])
    with stopped_at(*stop):
        flight_corrections_upsert(spark, data_dir, out)
    counts = flight_corrections_upsert(spark, data_dir, out)

    assert_matches_sql(
        counts.toArrow(), equivalent_sql(flight_corrections_upsert), awkward
    )
    sort_columns = ("year", "month", "cancelled", "depdelay", "arrdelay")
    rows_by_key = group_rows(rows, *FLIGHT_KEY)
    latest_rows = [
        max(rows_by_key[key], key=lambda row: nulls_first_sort_key(row, *sort_columns))
        for key in rows_by_key
        if None not in key
    ]
    merged, rejected = (
        spark.read.parquet(str(out / name))
        for name in ("merged_flights", "rejected_flights")
    )
    assert set(merged.columns) >= set(FLIGHTS.names)
    assert_same_rows(
        merged.select(*FLIGHT_KEY, *sort_columns),
        [[row[name] for name in FLIGHT_KEY + sort_columns] for row in latest_rows],
    )
    assert_same_rows(
        rejected.select(*FLIGHTS.names),
        [row for key in rows_by_key if None in key for row in rows_by_key[key]],
    )


def test_late_arriving_older_delivery_does_not_overwrite_corrections(spark, inbox, out):
    flight_corrections_upsert(
        spark, add_rows(inbox, flights=[flight(month=5, arrdelay=1.0)]), out
    )
    late_rows = [
        flight(month=3, arrdelay=9.0),
        flight(month=3, arrdelay=2.0, dest="CCC"),
    ]
    counts = flight_corrections_upsert(spark, add_rows(inbox, flights=late_rows), out)
    assert to_sorted_tuples(counts) == [
        (2021, 3, 2, 0, 2, 0, 0, 2),
        (2021, 5, 1, 0, 0, 1, 0, 2),
    ]
    assert sorted(
        row["arrdelay"] for row in read_stored_rows(out / "merged_flights")
    ) == [1.0, 2.0]


def test_route_refresh_reruns_after_failure_match_full_rebuild(spark, awkward, out):
    with stopped_at(PartitionedTable, "replace_partitions", call=2):
        gold_route_incremental_refresh(spark, awkward, out)
    for _ in range(2):
        gold_route_incremental_refresh(spark, awkward, out)
        routes = spark.read.parquet(str(out / "routes")).select(
            *ROUTE_TARGET.schema.names
        )
        assert_matches_sql(
            routes.toArrow(), equivalent_sql(gold_annual_route_performance), awkward
        )


def test_route_refresh_rewrites_only_affected_year_partitions(spark, inbox, out):
    data_dir = add_rows(inbox, flights=[flight(), flight(flightdate=day("2020-12-31"))])
    refresh_routes(read_silver(spark, data_dir), str(out))
    unaffected_files = data_files(out / "routes/flight_year=2020")
    add_rows(inbox, flights=[flight(month=4)])
    routes = refresh_routes(read_silver(spark, data_dir), str(out))
    assert to_sorted_tuples(routes.select("flight_year", "number_of_flights")) == [
        (2020, 1),
        (2021, 2),
    ]
    assert data_files(out / "routes/flight_year=2020") == unaffected_files


@pytest.mark.parametrize(
    "job", [gold_route_incremental_refresh, flight_corrections_upsert]
)
def test_loading_new_files_for_existing_months_matches_full_rebuild(
    spark, awkward, inbox, out, job
):
    rows = read_sample_rows(awkward, "flights")
    job(spark, add_rows(inbox, flights=rows[::2]), out)
    data_dir = add_rows(inbox, flights=rows[1::2])
    with stopped_at(partitioned, "move_partitions"):
        job(spark, data_dir, out)
    assert_matches_sql(
        job(spark, data_dir, out).toArrow(), equivalent_sql(job), awkward
    )


def test_redelivery_replaces_previously_loaded_rows(spark, tmp_path, out):
    original_dir = add_rows(
        tmp_path / "first",
        flights=[flight(flightdate=day("2020-12-31")), flight(origin=None)],
    )
    redelivery_dir = add_rows(
        tmp_path / "again", flights=[flight(), flight(dest="CCC")]
    )
    for data_dir in (original_dir, redelivery_dir):
        routes = refresh_routes(read_silver(spark, data_dir), str(out))
        flight_corrections_upsert(spark, data_dir, out)
    assert to_sorted_tuples(routes.select("flight_year", "route")) == [
        (2021, "AAA-BBB"),
        (2021, "AAA-CCC"),
    ]
    assert sorted(row["dest"] for row in read_stored_rows(out / "merged_flights")) == [
        "BBB",
        "CCC",
    ]
    assert not data_files(out / "rejected_flights")


def test_materialized_silver_is_used_only_when_complete_and_up_to_date(
    spark, inbox, out, caplog
):
    data_dir = add_rows(inbox, flights=[flight()], airports=[])
    silver_flights_build(spark, data_dir, data_dir)
    assert "/silver/" in read_silver(spark, data_dir).inputFiles()[0]
    add_rows(inbox, flights=[flight(), flight()])
    assert clean_flight_count(spark, data_dir).first().total_flights == 3
    assert "out of date" in caplog.text
    # Simulate an interrupted write with a synthetic truncated Parquet file.
    with pytest.raises(DataCheckError, match="partly written"):
        read_silver(
            spark, add_files(out, {"silver/year=2021/month=3/part-0.parquet": b"PAR1"})
        )


def test_commit_log_compaction_preserves_rows_and_reduces_file_count(spark, out):
    log = CommitLog(spark, str(out), spark.range(1).schema)
    for step in range(4):
        log.append(spark.range(step, step + 1, numPartitions=1))
        log.compact(max_folders=2)
    assert to_sorted_tuples(log.read()) == [(0,), (1,), (2,), (3,)]
    assert len(log.read().inputFiles()) == 2


def test_airport_edition_restatement_matches_full_rebuild(spark, sample, inbox, out):
    def query_expected_rows(job, data_dir) -> list[dict]:
        return run_sql(equivalent_sql(job), data_dir).to_pylist()

    merged_dir = add_rows(
        inbox,
        flights=read_sample_rows(sample, "flights"),
        airports=query_expected_rows(airport_reference_upsert, sample),
    )
    silver = query_expected_rows(silver_flights_build, merged_dir)
    gold = query_expected_rows(gold_airport_departure_kpi, merged_dir)
    old_by_route = {
        (row["origin"], row["dest"]): row
        for row in query_expected_rows(silver_flights_build, sample)
    }
    gold_by_location = [
        group_rows(rows, *AIRPORT_TARGET.key, *LOCATION_COLUMNS)
        for rows in (query_expected_rows(gold_airport_departure_kpi, sample), gold)
    ]
    expected = []
    for month, rows in group_rows(silver, *FLIGHT_MONTH_KEY).items():
        new_coords = [[row[name] for name in COORDINATE_COLUMNS] for row in rows]
        old_coords = [
            [
                old_by_route[row["origin"], row["dest"]][name]
                for name in COORDINATE_COLUMNS
            ]
            for row in rows
        ]
        geocoded_counts = (
            sum(None not in point for point in points)
            for points in (old_coords, new_coords)
        )
        changed_airports = {
            key[2]
            for key in gold_by_location[0].keys() ^ gold_by_location[1].keys()
            if key[:2] == month
        }
        metrics = (
            total(rows, "haversine_distance_km"),
            sum(key[:2] == month for key in gold_by_location[1]),
            len(changed_airports),
        )
        expected.append(
            (
                *month,
                len(rows),
                sum(a != b for a, b in zip(old_coords, new_coords, strict=True)),
                *geocoded_counts,
                *metrics,
            )
        )

    with stopped_at(partitioned, "move_partitions"):
        airport_edition_restatement(spark, sample, out)
    assert_same_rows(airport_edition_restatement(spark, sample, out), expected)
    assert_same_rows(Lake(spark, str(out)).silver.read(), silver)
    assert_same_rows(Lake(spark, str(out)).gold(AIRPORT_TARGET).read(), gold)
    files_before_rerun = data_files(out / "silver") | data_files(out / "gold")
    assert (
        airport_edition_restatement(spark, sample, out)
        .filter("relocated_flights + changed_gold_rows > 0")
        .isEmpty()
    )
    assert data_files(out / "silver") | data_files(out / "gold") == files_before_rerun


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {OPEN_FILES_SETTING: "2"},
        {BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ],
    ids=["as usual", "more deliveries than open files", "no broadcast"],
)
def test_restatement_keeps_incomplete_and_duplicate_rows_and_skips_unaffected_partitions(
    spark, inbox, out, configure, settings
):
    for name, value in {"spark.sql.files.minPartitionNum": "1", **settings}.items():
        configure(name, value)
    edge_cases = [
        {},
        {},
        {"origin": None, "dest": "AAA"},
        {"dest": None},
        {"origin": ""},
        {"flightdate": None},
    ]
    flights = [
        flight(month=month, **overrides)
        for overrides in edge_cases
        for month in (1, 2, 3, None)
    ]
    flights.append(flight(month=4, origin="BBB"))
    # Synthetic airport records.
    relocated_airport, unchanged_airport = (
        {"code": code, "iata": code, "country": "US", "lat": 1.0, "lon": 2.0}
        for code in ("AAA", "BBB")
    )
    silver_flights_build(
        spark,
        add_rows(
            inbox / "old",
            flights=flights,
            airports=[relocated_airport, unchanged_airport],
        ),
        out,
    )
    unaffected_files = data_files(out / "silver/year=2021/month=4")

    updated_dir = add_rows(
        inbox / "new",
        flights=flights,
        airports=[relocated_airport | {"lat": 5.0}, unchanged_airport],
    )
    lake = Lake(spark, str(out))
    lake.restate_geography(read_table(spark, updated_dir, "airports"))
    assert_same_rows(
        lake.silver.read(), run_sql(equivalent_sql(silver_flights_build), updated_dir)
    )
    assert (
        unaffected_files
        and data_files(out / "silver/year=2021/month=4") == unaffected_files
    )
