"""Test generic operators against brute-force results, and cover the Silver and Gold operator options."""

import math
import random

import pytest
from pyspark.sql.functions import desc

from skyledger.operators import keys
from skyledger.operators.features import add_delay_bucket
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.sequences import join_as_of, compute_occupancy
from skyledger.operators.silver import build_silver
from skyledger.plans.gold.tables import clean_flight_count
from skyledger.sources.catalog import register_view
from skyledger.sources.layers import read_layer, write_partitioned
from skyledger.sources.tables import read_table
from tests.support import add_rows, flight, to_sorted_tuples


def test_duplicates_are_numbered_without_gaps_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(keys, "NUMBERS_PER_CHUNK", 7)
    df = spark.createDataFrame(
        [(None, 2)] * 20 + [(None, 1)] * 9 + [("single", 1)], "key string, wave int"
    )
    numbered = keys.number_duplicates(df, ["key"], ["wave"])
    assert to_sorted_tuples(numbered) == [
        *((None, 1 + (n > 9), n, 29) for n in range(1, 30)),
        ("single", 1, 1, 1),
    ]


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    df = spark.range(200).selectExpr("id % 5 AS key", "id")
    input_dfs = (df, df.orderBy(desc("id")).repartition(3))
    first, second = (
        to_sorted_tuples(keys.deduplicate(input_df, ["key"], []))
        for input_df in input_dfs
    )
    assert first == second
    assert len(first) == 5


def test_occupancy_is_carried_across_blocks(spark):
    rng = random.Random(5)
    starts = [(rng.choice(["a", None]), rng.randrange(-50, 200)) for _ in range(60)]
    intervals = [
        (key, start, start + rng.choice([1, 10, 500])) for key, start in starts
    ]
    events = [
        event
        for key, start, end in intervals
        for event in ((key, start, 1, 0), (key, end, 0, 1))
    ]
    events_df = spark.createDataFrame(
        events, "key string, time int, comes int, goes int"
    )
    expected = {
        (
            key,
            time,
            sum(
                interval_key == key and start <= time < end
                for interval_key, start, end in intervals
            ),
        )
        for key, time, *_ in events
    }
    occupancy = compute_occupancy(
        events_df, ["key"], "time", "comes", "goes", block_width=10
    )
    assert to_sorted_tuples(
        occupancy.select("key", "time", "present")
    ) == to_sorted_tuples(expected)


def test_as_of_join_matches_latest_state_at_or_before_fact_time(spark):
    states = spark.createDataFrame(
        [("a", 2, "x"), ("a", 4, None), (None, 0, "z")],
        "key string, since int, v string",
    )
    expected = [
        (None, 3, None),
        ("a", None, None),
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 3, "x"),
        ("a", 4, None),
    ]
    facts = spark.createDataFrame([row[:2] for row in expected], "key string, time int")
    assert (
        to_sorted_tuples(join_as_of(facts, states, "key", "time", "since")) == expected
    )


def haversine_km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return round(2 * 6371 * math.asin(min(1, math.sqrt(haversine))), 5)


@pytest.mark.parametrize("count", [2, 400])
def test_nearest_neighbours_match_brute_force_search(spark, count):
    rng = random.Random(11)
    edge_cases = [
        (-60.0, 20.0),
        (89.9, 10.0),
        (89.9, -171.0),
        (5.0, 179.99),
        (5.0, -179.99),
        *[(40.0, -100.0)] * 9,
    ]
    random_coords = [
        (rng.gauss(40, stddev), rng.gauss(-100, stddev))
        for stddev in (0.001, 0.1, 10)
        for _ in range(130)
    ]
    coords_by_id = dict(enumerate([*edge_cases, *random_coords][:count]))
    expected = []
    for point_id, coords in coords_by_id.items():
        neighbours = sorted(
            (haversine_km(coords, coords_by_id[other_id]), other_id)
            for other_id in coords_by_id
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, km)
            for rank, (km, other_id) in enumerate(neighbours[:3], start=1)
        ]
    points = spark.createDataFrame(
        [(point_id, *coords) for point_id, coords in coords_by_id.items()],
        "id int, lat double, lon double",
    )
    assert to_sorted_tuples(nearest_neighbours(points, points, 3)) == expected


def test_silver_supports_deduplication_and_custom_quality_rules(spark, inbox):
    data_dir = add_rows(
        inbox,
        flights=[flight(month=3, taxiout=5.0), flight(month=4, taxiout=90.0)],
        airports=[],
    )
    tables = (read_table(spark, data_dir, name) for name in ("flights", "airports"))
    silver = build_silver(
        *tables, rules={"dep_delay_flag": "taxiout < 60"}, unique=True
    )
    assert to_sorted_tuples(silver.select("month", "dep_delay_flag", "flightnull")) == [
        (4, 0, 1)
    ]


def test_delay_bucket_identifies_early_arrivals_from_signed_delay(spark, inbox):
    flights = read_table(
        spark,
        add_rows(inbox, flights=[flight(arrdelay=-9.0, arrdelayminutes=0.0)]),
        "flights",
    )
    assert add_delay_bucket(flights).first().arrival_delay_category_bucket == "On Time"
    assert (
        add_delay_bucket(flights, "arrdelay").first().arrival_delay_category_bucket
        == "Early"
    )


def test_silver_is_queryable_as_temp_view(spark, awkward):
    counts = clean_flight_count(spark, awkward, view="my_silver").first()
    clean_flights = spark.sql(
        "SELECT * FROM my_silver WHERE NOT is_cancelled AND NOT is_arrival_delayed"
    )
    assert (
        register_view(clean_flights.select("origin"), "my_clean", cache=True).count()
        == counts.clean_flights
    )
    assert spark.catalog.isCached("my_clean")
    spark.catalog.dropTempView("my_clean")


def test_layer_overwrite_replaces_partitions_and_schema(spark, out):
    write_partitioned(
        spark.sql("SELECT 'old' AS note, 2020 AS year, 1 AS month"),
        str(out),
        file_format="orc",
    )
    write_partitioned(
        spark.sql("SELECT 7 AS gate, 2021 AS year, 2 AS month"),
        str(out),
        file_format="orc",
    )
    stored = read_layer(spark, str(out), file_format="orc")
    assert [row.asDict() for row in stored.collect()] == [
        {"gate": 7, "year": 2021, "month": 2}
    ]
