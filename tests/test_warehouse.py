"""Test bulk loading and auto-ingest of staged Gold files into the warehouse."""

import datetime as dt
import io

import pyarrow.parquet as pq

from skyledger.plans.warehouse.loads import (
    warehouse_bulk_load,
    warehouse_ingest_status,
    warehouse_load_validation,
    warehouse_route_upsert,
)
from skyledger.plans.warehouse.scorecard import warehouse_airline_scorecard
from skyledger.plans.warehouse.stage import stage_file_manifest, stage_schema_drift
from skyledger.schemas import (
    AIRLINE_TARGET,
    DELAY_CAUSE_TARGET,
    GOLD_TARGETS,
    ROUTE_TARGET,
)
from skyledger.sources import catalog
from skyledger.sources.ledger import CommitLog
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import Warehouse, validate_loads
from skyledger.streaming.pipes import (
    CONTROL_COLUMNS,
    warehouse_auto_ingest,
    warehouse_backfill_and_resume,
)
from tests.by_hand import read_staged_files, read_staged_rows
from tests.support import (
    add_files,
    add_rows,
    assert_same_rows,
    group_rows,
    parquet_bytes,
    read_sample_rows,
    staged_file_row,
    stopped_at,
    read_stored_rows,
    total,
    to_sorted_tuples,
)

CUT_OFF = dt.datetime(2022, 1, 1)


def staged_route_file(
    name: str, *flight_counts: int, arrived: str = "2021-06-01"
) -> dict:
    """Build a staged file with one row per flight count, all sharing the same route key."""
    content = parquet_bytes(
        flight_year=[2020] * len(flight_counts), number_of_flights=flight_counts
    )
    return staged_file_row(f"gold_route_kpi/{name}.parquet", content, arrived)


def test_bulk_load_matches_columns_by_name(spark, data):
    expected = []
    for target in GOLD_TARGETS:
        rows = read_staged_rows(data, target)
        for field in target.schema:
            values = [row[field.name] for row in rows if row[field.name] is not None]
            value_sum = (
                None
                if field.dataType.simpleString() == "string"
                else total(rows, field.name)
            )
            expected.append(
                (
                    target.table,
                    field.name,
                    len(rows),
                    len(values),
                    len(set(values)),
                    value_sum,
                )
            )
    assert_same_rows(warehouse_bulk_load(spark, data), expected)


def test_every_staged_file_has_a_status(spark, data):
    expected = {
        file["path"]: (None, "ignored", None)
        for file in read_sample_rows(data, "staged_files")
    }
    for file in read_staged_files(data):
        outcome = (
            ("failed", None) if file["rows"] is None else ("loaded", len(file["rows"]))
        )
        is_pending = file["arrived_at"].replace(tzinfo=None) >= CUT_OFF
        expected[file["path"]] = (
            file["target"].table,
            *(("pending", None) if is_pending else outcome),
        )
    assert_same_rows(
        warehouse_ingest_status(spark, data),
        [(path, *status) for path, status in expected.items()],
    )


def test_validation_counts_files_rows_and_duplicate_keys(spark, data):
    expected = []
    for target in GOLD_TARGETS:
        files, rows = [
            file for file in read_staged_files(data) if file["target"] == target
        ], read_staged_rows(data, target)
        unreadable = sum(file["rows"] is None for file in files)
        duplicates = len(rows) - len(group_rows(rows, *target.key))
        expected.append(
            (
                target.table,
                len(files),
                unreadable,
                len(rows),
                len(rows),
                True,
                duplicates,
            )
        )
    assert_same_rows(warehouse_load_validation(spark, data), expected)


def test_validation_detects_file_not_yet_loaded(spark, inbox, out):
    warehouse = Warehouse(spark, str(out), targets=[ROUTE_TARGET])
    warehouse.load(
        read_table(
            spark,
            add_rows(inbox, staged_files=[staged_route_file("a", 1)]),
            "staged_files",
        ),
        "bulk",
    )
    staged_df = read_table(
        spark,
        add_rows(inbox, staged_files=[staged_route_file("b", 2, 3)]),
        "staged_files",
    )
    assert to_sorted_tuples(validate_loads(warehouse, staged_df)) == [
        (ROUTE_TARGET.table, 2, 0, 3, 1, False, 0)
    ]


def test_schema_drift_lists_missing_and_extra_columns(spark, data):
    expected = [
        (
            file["path"],
            name,
            file["target"].table,
            "extra" if name in file["columns"] else "missing",
        )
        for file in read_staged_files(data)
        if file["columns"] is not None
        for name in set(file["columns"]) ^ set(file["target"].schema.names)
    ]
    assert_same_rows(stage_schema_drift(spark, data), expected)


def test_route_upsert_keeps_latest_row_per_key(spark, data):
    rows = sorted(
        read_staged_rows(data, ROUTE_TARGET),
        key=lambda row: (row["arrived_at"], row["path"]),
    )
    expected = [
        (
            *(versions[-1][name] for name in (*ROUTE_TARGET.schema.names, "path")),
            len(versions),
        )
        for versions in group_rows(rows, *ROUTE_TARGET.key).values()
    ]
    assert_same_rows(warehouse_route_upsert(spark, data), expected)


def test_route_upsert_handles_late_files_interruptions_and_reruns(spark, inbox, out):
    warehouse_route_upsert(
        spark,
        add_rows(
            inbox, staged_files=[staged_route_file("a", 1, 2, arrived="2022-01-01")]
        ),
        out,
    )
    data = add_rows(inbox, staged_files=[staged_route_file("b", 3)])
    with stopped_at(CommitLog, "append"):
        warehouse_route_upsert(spark, data, out)
    for _ in range(2):
        assert to_sorted_tuples(
            warehouse_route_upsert(spark, data, out).select(
                "number_of_flights", "versions"
            )
        ) == [(2, 3)]


def test_large_file_is_loaded_atomically(spark, inbox):
    # Build a synthetic file and corrupt only its last row group.
    content = parquet_bytes(row_group_size=20_000, number_of_flights=range(120_001))
    page_offset = (
        pq.ParquetFile(io.BytesIO(content))
        .metadata.row_group(6)
        .column(0)
        .dictionary_page_offset
    )
    corrupted = content[:page_offset] + b"\xff" * 16 + content[page_offset + 16 :]
    files = [
        staged_route_file("large", *range(120_000)),
        staged_file_row("gold_route_kpi/spoiled.parquet", corrupted),
    ]
    merged = warehouse_route_upsert(spark, add_rows(inbox, staged_files=files))
    assert to_sorted_tuples(merged.select("number_of_flights", "versions")) == [
        (119_999, 120_000)
    ]


def test_uncastable_value_becomes_null_without_failing_file(spark, inbox, out):
    # The invalid year values are synthetic test data.
    years = {
        "fraction": [2020.0, 2020.5],
        "text": ["2020", "n/a"],
        "huge": [2020.0, 1e30],
        "nested": [[1], None],
    }
    files = [
        staged_file_row(
            f"gold_route_kpi/{name}.parquet",
            parquet_bytes(Flight_Year=values, number_of_flights=[1, 10], x=[1, 2]),
        )
        for name, values in years.items()
    ]
    data = add_rows(inbox, staged_files=files)
    route_table = ROUTE_TARGET.table
    assert to_sorted_tuples(warehouse_auto_ingest(spark, data, out)) == [
        (route_table, None, 4, 5, 41.0),
        (route_table, 2020, 3, 3, 3.0),
    ]
    assert [
        (row["status"], row["misfit_cells"])
        for row in read_stored_rows(out / "load_log")
    ] == [("loaded", 1)] * 4
    assert (
        to_sorted_tuples(
            warehouse_ingest_status(spark, data, out).select("status", "rows_loaded")
        )
        == [("loaded", 2)] * 4
    )
    assert (route_table, 4, 0, 8, 8, True, 6) in to_sorted_tuples(
        warehouse_load_validation(spark, data)
    )
    assert to_sorted_tuples(
        stage_schema_drift(spark, data).groupBy("issue").count()
    ) == [("extra", 4), ("missing", 36)]
    assert to_sorted_tuples(
        warehouse_route_upsert(spark, data).select("flight_year", "versions")
    ) == [(None, 5), (2020, 3)]


def test_plain_directory_stage_includes_empty_and_hidden_files(spark, inbox, out):
    names = ["plain", "_low", ".dot", "_sub/inside", "12:00", "50%", "_a=b"]
    files = {
        f"gold_route_kpi/{name}.parquet": staged_route_file(name, 1)["content"]
        for name in names
    }
    files |= {"gold_route_kpi/empty.parquet": b"", "_SUCCESS": b""}
    add_files(
        inbox / "staged_files",
        files | {"gold_route_kpi/_temporary/0/unfinished.parquet": b"PAR1"},
    )
    manifest = stage_file_manifest(spark, str(inbox)).select("path", "size_bytes")
    assert dict(to_sorted_tuples(manifest)) == {
        path: len(content) for path, content in files.items()
    }
    assert to_sorted_tuples(warehouse_auto_ingest(spark, str(inbox), out)) == [
        (ROUTE_TARGET.table, 2020, 7, 7, 7.0)
    ]
    statuses = warehouse_ingest_status(spark, str(inbox), out).groupBy("status").count()
    assert to_sorted_tuples(statuses) == [("failed", 1), ("ignored", 1), ("loaded", 7)]


def test_auto_ingest_loads_every_readable_file(spark, data):
    expected = [
        (
            target.table,
            year,
            len(group_rows(rows, "path")),
            len(rows),
            total(rows, CONTROL_COLUMNS[target.table]),
        )
        for target in GOLD_TARGETS
        for (year,), rows in group_rows(
            read_staged_rows(data, target), "flight_year"
        ).items()
    ]
    assert_same_rows(warehouse_auto_ingest(spark, data), expected)


def test_files_load_exactly_once_across_bulk_loads_and_auto_ingest_restarts(
    spark, inbox, out
):
    def stage_files(*files: dict) -> str:
        return add_files(
            inbox, {f"staged_files/{file['path']}": file["content"] for file in files}
        )

    warehouse_bulk_load(spark, stage_files(staged_route_file("a", 1)), out)
    # The truncated file is synthetic test data.
    data = stage_files(
        staged_route_file("b b", 10),
        staged_file_row("gold_route_kpi/cut.parquet", b"PAR1"),
    )
    with stopped_at(CommitLog, "append"):
        warehouse_auto_ingest(spark, data, out)
    stage_files(staged_route_file("c", 100))
    assert to_sorted_tuples(warehouse_auto_ingest(spark, data, out)) == [
        (ROUTE_TARGET.table, 2020, 3, 3, 111.0)
    ]
    assert (
        warehouse_bulk_load(spark, data, out)
        .filter("column_name = 'number_of_flights'")
        .first()
        .value_sum
        == 111
    )
    assert sorted(row["status"] for row in read_stored_rows(out / "load_log")) == [
        "failed",
        "loaded",
        "loaded",
        "loaded",
    ]


def test_backfill_and_live_rows_are_labeled_and_not_duplicated(spark, data, out):
    expected = [
        (
            *list(row.values())[:-1],
            "backfill" if row["arrived_at"] < CUT_OFF else "live",
        )
        for row in read_staged_rows(data, ROUTE_TARGET)
    ]
    for _ in range(2):
        assert_same_rows(warehouse_backfill_and_resume(spark, data, out), expected)


def test_single_table_load_does_not_commit_orphaned_data_in_other_tables(
    spark, inbox, out
):
    airline_file = staged_file_row(
        "gold_airline/a.parquet", parquet_bytes(flight_year=[2020])
    )
    data = add_rows(inbox, staged_files=[airline_file, staged_route_file("a", 1)])
    with stopped_at(CommitLog, "append"):
        warehouse_bulk_load(spark, data, out)
    warehouse_backfill_and_resume(spark, data, out)
    counts = warehouse_load_validation(spark, data, out).select(
        "source_rows", "loaded_rows"
    )
    assert to_sorted_tuples(counts) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_existing_warehouse_can_be_registered_under_another_namespace(
    spark, inbox, out
):
    warehouse_bulk_load(
        spark, add_rows(inbox, staged_files=[staged_route_file("a", 1, 2)]), out
    )
    Warehouse(spark, str(out), namespace="found_again")
    assert to_sorted_tuples(
        spark.sql(
            "SELECT sum(number_of_flights) FROM found_again.annual_route_performance"
        )
    ) == [(3,)]


def test_load_by_name_maps_columns_to_table_schema(spark, inbox, out):
    catalog.create_tables(
        spark, "by_name", str(out), {AIRLINE_TARGET.table: AIRLINE_TARGET.schema}
    )
    source_dir = add_files(
        inbox,
        {
            "a.parquet": parquet_bytes(
                Extra=[1], AIRLINE_CODE=["XA"], flight_year=[2020]
            )
        },
    )
    for _ in range(2):
        catalog.load_by_name(spark, source_dir, "by_name.monthly_airline_api")
    assert (
        to_sorted_tuples(spark.table("by_name.monthly_airline_api"))
        == [(2020, None, "XA", None, None, None)] * 2
    )


def test_scorecard_uses_latest_rows_and_airline_name_as_of_quarter_end(spark, data):
    monthly_rows = []
    for target in (AIRLINE_TARGET, DELAY_CAUSE_TARGET):
        rows = sorted(
            read_staged_rows(data, target),
            key=lambda row: (row["arrived_at"], row["path"]),
        )
        for (year, month, code, *_), (*_, row) in group_rows(rows, *target.key).items():
            if code is not None and year in range(1, 10_000) and month in range(1, 13):
                monthly_rows.append(
                    {"total_distance_travelled": None, "total_minutes_delayed": None}
                    | row
                )
                monthly_rows[-1]["quarter"] = (month + 2) // 3
    expected = []
    versions = group_rows(read_sample_rows(data, "airline_versions"), "airline_code")
    for (year, quarter, code), rows in group_rows(
        monthly_rows, "flight_year", "quarter", "airline_code"
    ).items():
        quarter_end = dt.date(year, 3 * quarter, 30 + (quarter in (1, 4)))
        names = [
            version["airline_name"]
            for version in versions.get((code,), [])
            if version["effective_start_date"]
            <= quarter_end
            < (version["effective_end_date"] or dt.date.max)
        ]
        name = max(
            (name for name in names if name is not None), default="Unknown Airline"
        )
        miles = total(rows, "total_distance_travelled")
        delay = total(rows, "total_minutes_delayed")
        rate = 1000 * delay / miles if miles and delay is not None else None
        expected.append((year, quarter, code, name, miles, delay, rate))
    assert_same_rows(warehouse_airline_scorecard(spark, data), expected)
