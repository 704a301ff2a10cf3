"""Test query plan properties that matter at scale: pruning, map-side reduction and broadcast size limits."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from skyledger.jobs import discover_jobs, equivalent_sql
from skyledger.operators import execution, gold, keys
from skyledger.operators.execution import (
    BROADCAST_LIMIT_KEY,
    broadcast_if_small,
    materialize,
    sort_task_count,
)
from skyledger.operators.features import filter_year
from skyledger.operators.keys import deduplicate, deduplicate_sorted
from skyledger.operators.silver import build_silver
from skyledger.schemas import SILVER_COLUMNS
from skyledger.session import CHECKPOINT_SETTING, shared_folder
from skyledger.sources.flight_csv import parse_bronze_rows, data_lines, read_data_lines
from skyledger.sources.layers import (
    OPEN_FILES_SETTING,
    cluster_if_needed,
    without_write_sort,
    write_partitioned,
)
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import read_silver, read_table
from tests.support import (
    add_files,
    add_rows,
    assert_matches_sql,
    csv_file,
    csv_line,
    data_files,
    day,
    flight,
    get_physical_plan,
    read_stored_rows,
    to_sorted_tuples,
)


def get_plan_operators(df) -> list[str]:
    """Return the operator names in the physical plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_gold_prunes_columns_and_pushes_down_filters(spark, sample):
    plan = get_physical_plan(gold.delay_cause_breakdown(read_silver(spark, sample)))
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 8
    assert "GreaterThan(arrdelayminutes,0.0)" in plan


def test_year_filter_prunes_partitions(spark, awkward, out):
    stored_df = write_partitioned(
        read_table(spark, awkward, "flights").select("origin", "year", "month"),
        str(out),
    )
    assert re.search(
        r"PartitionFilters: .*\(year#\d+ = 2021\)",
        get_physical_plan(filter_year(stored_df, 2021)),
    )


def test_silver_build_from_lines_has_no_shuffle_or_python_udf(spark, sample):
    bronze = parse_bronze_rows(data_lines(read_table(spark, sample, "flight_lines")))
    operators = get_plan_operators(
        build_silver(bronze, read_table(spark, sample, "airports"))
    )
    assert set(operators) == {
        "Scan",
        "Filter",
        "Project",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }


def test_bronze_csv_ingest_does_not_shuffle_or_pass_lines_to_python_udf(spark, inbox):
    bronze = parse_bronze_rows(
        read_data_lines(
            spark, add_files(inbox, {"1987_present_2021_3.csv": csv_file(csv_line())})
        )
    )
    assert set(get_plan_operators(bronze)) == {
        "Scan",
        "Filter",
        "Project",
        "ArrowEvalPython",
    }
    (udf_call,) = re.findall(r"_is_header\(.*", get_physical_plan(bronze))
    assert "file" in udf_call and not re.search("value#|line#", udf_call)


def test_read_partitions_of_scans_only_affected_partitions(spark, out):
    df = spark.range(3).selectExpr("id", "nullif(id, 0) AS part")
    table = PartitionedTable(spark, str(out), df.schema, ["part"])
    table.append(df)
    stored_df = table.read_partitions_of(df.filter("id = 0"))
    assert stored_df.collect() == [(0, None)]
    assert re.search(r"PartitionFilters: \[.*part#", get_physical_plan(stored_df))


def test_duplicate_flights_are_dropped_before_shuffle(spark, sample):
    operators = get_plan_operators(deduplicate(read_table(spark, sample, "flights")))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("flight_corrections_upsert", "merged_flights"),
        ("stream_flight_deduplication", "passed_flights"),
    ],
)
def test_full_flight_rows_are_shuffled_and_sorted_once_per_write(
    spark, inbox, out, monkeypatch, name, table
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_plan_operators(df)) or original_write(df)),
    )
    for month in (3, 4):
        rows = [
            flight(month=month),
            flight(month=month, flightdate=day(f"2021-0{month}-02")),
        ]
        discover_jobs()[name](spark, add_rows(inbox, flights=rows * 2), out)
    shuffles_and_sorts = [
        [op for op in plan if op in ("Exchange", "Sort")]
        for plan in plans
        if "WindowGroupLimit" in plan
    ]
    assert shuffles_and_sorts == [["Exchange", "Sort"]] * 2
    assert len(read_stored_rows(out / table)) == 3


def test_restated_silver_is_written_without_shuffle_or_sort(
    spark, inbox, out, monkeypatch
):
    df_class, written_dfs = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    # The airport is synthetic test data.
    edition = '[{"code": "A", "iata": "AAA", "country": "US", "lat": 1.0, "lon": 2.0}]'
    data = add_rows(
        inbox,
        flights=[flight()],
        airports=[],
        airport_files=[{"file_name": "a.json", "content": edition}],
    )
    discover_jobs()["airport_edition_restatement"](spark, data, out)
    _, restated_df = (df for df in written_dfs if df.columns == list(SILVER_COLUMNS))
    assert not {"Exchange", "Sort"} & set(get_plan_operators(restated_df))
    assert int(restated_df.sparkSession.conf.get(OPEN_FILES_SETTING)) > 0


def test_without_write_sort_preserves_settings_and_does_not_affect_other_writes(
    spark, out, configure
):
    def has_write_sort(df) -> bool:
        return (
            "Sort"
            in df.sparkSession.sql(
                "EXPLAIN INSERT INTO parts SELECT * FROM {df}", df=df
            )
            .first()
            .plan
        )

    source_df = spark.range(6).selectExpr("id", "id % 2 AS part")
    spark.sql(
        f"CREATE TABLE parts (id bigint, part bigint) USING parquet PARTITIONED BY (part) LOCATION '{out}'"
    )
    try:
        assert not has_write_sort(without_write_sort(source_df))
        assert has_write_sort(source_df)
    finally:
        spark.sql("DROP TABLE parts")
    settings = {
        OPEN_FILES_SETTING: "3",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "parquet.block.size": "65536",
    }
    for name, value in settings.items():
        configure(name, value)
    assert (
        settings.items()
        <= without_write_sort(source_df).sparkSession.conf.getAll.items()
    )
    assert not spark.catalog.listTables("global_temp", "skyledger_*")


def test_small_batch_appends_one_file_to_larger_table(spark, inbox, out, monkeypatch):
    monkeypatch.setattr(execution, "SORT_ROWS", 10)
    job = discover_jobs()["stream_flight_deduplication"]
    rows = [flight(flight_number_reporting_airline=str(number)) for number in range(40)]
    job(spark, add_rows(inbox, flights=rows), out)
    assert len(data_files(out / "passed_flights")) == 4
    job(
        spark,
        add_rows(inbox, flights=[row | {"dest": "CCC"} for row in rows[::5]]),
        out,
    )
    assert len(data_files(out / "passed_flights")) == 5
    assert len(read_stored_rows(out / "passed_flights")) == 48


@pytest.mark.parametrize("broadcast_bytes", ["0", "5000"])
def test_deduplicate_sorted_reduces_hot_keys_before_shuffle_and_matches_deduplicate(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure(BROADCAST_LIMIT_KEY, broadcast_bytes)
    monkeypatch.setattr(keys, "HOT_KEY_COPIES", 50)
    monkeypatch.setattr(execution, "SORT_ROWS", 100)
    df = spark.range(900).selectExpr(
        "IF(id < 300, id DIV 3, nullif(id % 2, 0)) AS key", "id % 7 AS wave", "id"
    )
    deduplicated_df = deduplicate_sorted(df, ["key"], [desc("wave")])
    operators = get_plan_operators(deduplicated_df)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert deduplicated_df.collect() == to_sorted_tuples(
        deduplicate(df, ["key"], [desc("wave")])
    )
    assert deduplicated_df.rdd.getNumPartitions() == 3


def test_sort_task_count_scales_with_row_count(spark):
    expected = {
        0: 1,
        50_000: 2,
        500_000: 4,
        10_000_000: 40,
        80_000_000: 200,
        1_000_000_000: 2000,
    }
    assert {
        row_count: sort_task_count(spark, row_count) for row_count in expected
    } == expected


@pytest.mark.parametrize(
    "name",
    """
    aircraft_operator_history aircraft_turnarounds airport_peak_departures airport_rolling_punctuality
    delay_propagation_chains duplicate_flight_keys flight_delay_streaks hub_connections late_delivery_report
    route_block_time_percentiles state_airport_rollup taxi_queue_effect
    """.split(),
)
def test_flights_are_partially_aggregated_before_first_shuffle(spark, sample, name):
    operators = get_plan_operators(discover_jobs()[name](spark, sample))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not [op for op in operators if "Join" in op]


def test_connections_scan_once_and_shuffle_one_row_per_scheduled_arrival_or_departure(
    spark, inbox, monkeypatch
):
    grouped_class = type(spark.range(0).groupBy())
    aggregated_dfs = []
    original_agg = grouped_class.agg
    monkeypatch.setattr(
        grouped_class,
        "agg",
        lambda *args: aggregated_dfs.append(original_agg(*args)) or aggregated_dfs[-1],
    )
    departures = (900, 901, 902)
    arrivals = (1100, 1101, 1102, 1103)
    rows = [
        flight(crsdeptime=dep_time, crsarrtime=arr_time)
        for dep_time in departures
        for arr_time in arrivals
    ]
    connections = discover_jobs()["hub_connections"](
        spark, add_rows(inbox, flights=rows * 2)
    )
    assert aggregated_dfs[0].count() == len(departures) + len(arrivals)
    assert get_plan_operators(connections).count("Scan") == 1


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_KEY, "5000")
    for length, is_broadcast in {10: True, 1000: False}.items():
        lookup = broadcast_if_small(
            spark.range(10).selectExpr("id", f"array(repeat('x', {length})) AS texts")
        )
        assert (
            "BroadcastHashJoin"
            in get_plan_operators(spark.range(100).join(lookup, "id"))
        ) == is_broadcast


@pytest.mark.parametrize(
    "name",
    ["silver_flights_build", "stream_silver_enrichment", "bronze_strict_validation"],
)
def test_results_are_unchanged_when_broadcast_limit_is_exceeded(
    spark, awkward, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_KEY, "0")
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, awkward).toArrow(), equivalent_sql(job), awkward)


@pytest.mark.parametrize(
    ("part", "tasks", "is_shuffled"),
    [("id DIV 1000", 4, False), ("id % 300", 4, True), ("id DIV 1000", 1, True)],
    ids=["in order", "scattered", "one task"],
)
def test_partitioned_write_shuffles_only_when_needed(spark, part, tasks, is_shuffled):
    df = spark.range(8000, numPartitions=tasks).selectExpr("id", f"{part} AS part")
    assert (
        "Exchange" in get_plan_operators(cluster_if_needed(df, ["part"]))
    ) == is_shuffled


def test_checkpoints_use_configured_directory(spark):
    materialize(spark.range(1))
    assert spark.conf.get(CHECKPOINT_SETTING) in spark.sparkContext.getCheckpointDir()


def test_cluster_session_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
