"""Tests for ingesting source archives, CSV and JSON files into Bronze and the airport reference table.

All malformed lines and corrupt files here are synthetic test data.
"""

import json
import zipfile

import pytest
from pyspark.sql.functions import col

from skyledger.functions.csv_cells import split_cells
from skyledger.plans.ingest.airports import (
    airport_reference_load,
    airport_reference_upsert,
)
from skyledger.plans.ingest.bronze import (
    archives_to_bronze,
    bronze_flights_load,
    bronze_strict_validation,
    corrupt_record_quarantine,
    landing_zone_profile,
)
from skyledger.plans.ingest.files import (
    file_row_audit,
    land_monthly_files,
    pending_months,
    unpack_monthly_archives,
)
from skyledger.schemas import FLIGHTS
from skyledger.sources import flight_csv
from skyledger.sources.airport_json import read_airports
from skyledger.sources.folders import (
    file_manifest,
    read_lines_after_header,
    read_numbered_lines,
)
from skyledger.sources.landing import land_by_filename
from skyledger.sources.tables import read_table
from tests import by_hand
from tests.support import (
    add_files,
    add_rows,
    assert_same_rows,
    csv_file,
    csv_line,
    data_files,
    file_lines,
    group_rows,
    read_sample_rows,
    read_stored_rows,
    total,
    to_sorted_tuples,
    zip_bytes,
)

MARCH = "1987_present_2021_3.csv"
APRIL = "1987_present_2021_4.csv"


def test_bronze_load_matches_reference_implementation(spark, data):
    bronze_df = bronze_flights_load(spark, data)
    assert bronze_df.schema == FLIGHTS
    assert_same_rows(bronze_df, by_hand.build_bronze_rows(data))


def test_bronze_from_raw_rows_matches_reference_implementation(spark, awkward):
    raw_df = flight_csv.parse_raw_rows(
        flight_csv.data_lines(read_table(spark, awkward, "flight_lines"))
    )
    assert len(raw_df.columns) == 110
    assert_same_rows(
        flight_csv.build_bronze(raw_df), by_hand.build_bronze_rows(awkward)
    )


def test_parses_only_valid_dates(spark, inbox):
    dates = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (1900, 2020, 2021)
        for month in range(14)
        for day in range(33)
    ]
    data_dir = add_rows(
        inbox,
        flight_lines=file_lines(MARCH, *(csv_line(flightdate=date) for date in dates)),
    )
    assert_same_rows(
        bronze_flights_load(spark, data_dir), by_hand.build_bronze_rows(data_dir)
    )
    assert (
        bronze_strict_validation(spark, data_dir).first().malformed_lines
        == len(dates) - 365 - 366 - 365
    )


def test_split_cells_splits_on_unquoted_commas(spark):
    cases = {
        ',a,"b,c","", d ,': [None, "a", "b,c", None, " d ", None],
        '"say ""hi"", twice",x': ['say "hi", twice', "x"],
        'a,"never closed,b': ["a", "never closed,b"],
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    assert dict(lines_df.select("line", split_cells("line")).collect()) == cases


def test_long_fields_are_not_truncated(spark, inbox):
    city = "Long, " * 50_000
    lines = [
        csv_line(origincityname=f'"{city}"', quarter=quarter)
        for quarter in ("1", "1.00")
    ]
    bronze_df = bronze_flights_load(
        spark, add_rows(inbox, flight_lines=file_lines(MARCH, *lines))
    )
    assert (
        to_sorted_tuples(bronze_df.select("quarter", "origincityname", "distance"))
        == [(1, city, 500.0)] * 2
    )


def test_landing_preserves_line_order(spark, awkward, out):
    report_df = land_by_filename(
        read_table(spark, awkward, "flight_lines"), str(out), lines_per_piece=7
    )
    files = group_rows(
        sorted(
            read_sample_rows(awkward, "flight_lines"), key=lambda row: row["line_no"]
        ),
        "file_name",
    )
    landed = report_df.filter("status = 'landed'").collect()
    assert {
        str(path.relative_to(out)): path.read_bytes()
        for path in out.rglob("*")
        if path.is_file()
    } == {
        file.target_path: "".join(
            f"{row['line']}\n" for row in files[file.file_name,]
        ).encode()
        for file in landed
    }


def test_file_names_with_special_characters_round_trip(spark, inbox, out):
    unescaped = [
        f"{prefix}{MARCH}"
        for prefix in ("_", ".", "50%", "%41", "a:b", "a\\b", "[é]*", "a+b c")
    ]
    escaped = [f"{prefix}{MARCH}" for prefix in ("../", "..%2F", "..%252F")]
    data_dir = add_rows(
        inbox,
        flight_lines=[
            r for name in unescaped + escaped for r in file_lines(name, " ", name)
        ],
    )
    paths = dict(
        land_monthly_files(spark, data_dir, out)
        .select("file_name", "target_path")
        .collect()
    )
    assert all((out / "landing" / paths[name]).is_file() for name in unescaped)
    landed_df = flight_csv.read_data_lines(spark, str(out / "landing")).select(
        "file_name", "line"
    )
    assert_same_rows(
        landed_df,
        [(name, line) for name in unescaped + escaped for line in (" ", name)],
    )


def test_landing_rerun_overwrites_only_files_with_same_name(spark, tmp_path, out):
    first_dir = add_rows(
        tmp_path / "first",
        flight_lines=file_lines(MARCH, "a", "b") + file_lines(f"x{MARCH}", "c"),
    )
    land_monthly_files(spark, first_dir, out)
    land_monthly_files(
        spark, add_rows(tmp_path / "second", flight_lines=file_lines(MARCH, "d")), out
    )
    assert data_files(out / "landing/year=2021/month=03") == {
        MARCH: csv_file("d"),
        f"x{MARCH}": csv_file("c"),
    }


def test_landing_zone_profile_accounts_for_every_landed_row(spark, sample, out):
    profile_df = landing_zone_profile(spark, sample, out)
    bronze_rows = by_hand.build_bronze_rows(sample)
    file_sizes = [len(content) for content in data_files(out / "landing").values()]
    expected = [
        ("files", len(file_sizes), 3, float(sum(file_sizes))),
        ("raw", len(bronze_rows), 110, None),
        ("data_lines", len(bronze_rows), 1, None),
        ("bronze", len(bronze_rows), 109, total(bronze_rows, "distance")),
    ]
    assert_same_rows(profile_df, expected)


def test_text_readers_preserve_lines_across_input_splits(spark, inbox, configure):
    configure("spark.sql.files.maxPartitionBytes", "400")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    files = {
        "long one.csv": ["head", "", " ", "head", *map(str, range(400))],
        **{f"{n}.csv": ["head", *"abc"[:n]] for n in range(4)},
    }
    input_dir = add_files(
        inbox,
        {f"sub/{name}": "\r\n".join(lines).encode() for name, lines in files.items()},
    )
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_numbered_lines(spark, input_dir), expected)
    assert_same_rows(
        read_lines_after_header(spark, input_dir),
        [(name, line) for name, n, line in expected if n > 1],
    )


def test_file_manifest_lists_all_files_in_wide_directory_tree(spark, inbox):
    files = {
        f"top/{index}/sub/{name}": b"x" * (index % 2)
        for index in range(40)
        for name in ("a", "_b")
    }
    manifest_df = file_manifest(spark, add_files(inbox, {**files, "top/.c": b"x"}))
    assert to_sorted_tuples(manifest_df.select("path")) == [
        (path,) for path in sorted([*files, "top/.c"])
    ]


def test_jobs_accept_raw_file_directories_as_input_tables(spark, inbox):
    files = {
        f"flight_lines/{MARCH}": csv_file(
            csv_line(), "", csv_line(flight_number_reporting_airline="")
        ),
        "flight_archives/1987_present_2021_4.zip": zip_bytes(
            {"a.csv": csv_file(csv_line())}
        ),
        "airport_files/a.json": json.dumps(
            [{"code": "K1", "country": "US"}], indent=2
        ).encode(),
    }
    data_dir = add_files(inbox, files)
    assert (
        to_sorted_tuples(
            bronze_flights_load(spark, data_dir).select("year", "month", "distance")
        )
        == [(2021, 3, 500.0)] * 2
    )
    assert to_sorted_tuples(
        corrupt_record_quarantine(spark, data_dir).select("file_name", "line_no")
    ) == [(MARCH, 4)]
    assert to_sorted_tuples(archives_to_bronze(spark, data_dir)) == [
        (2021, 4, "XA", 1, 1, 500.0)
    ]
    assert to_sorted_tuples(airport_reference_load(spark, data_dir).select("code")) == [
        ("K1",)
    ]
    assert to_sorted_tuples(file_row_audit(spark, data_dir)) == [
        (MARCH, len(files[f"flight_lines/{MARCH}"]) / 2**20, 3, False)
    ]
    assert to_sorted_tuples(pending_months(spark, data_dir, 2021, [3, 4, 5])) == [
        ("", 2021, 4, True),
        ("", 2021, 5, False),
    ]


def test_file_audit_passes_only_above_min_rows(spark, inbox):
    data_dir = add_rows(
        inbox, flight_lines=file_lines(MARCH, "a", "") + file_lines(APRIL, "a", "", "a")
    )
    audit_df = file_row_audit(spark, data_dir, min_rows=2).select(
        "file_name", "looks_good"
    )
    assert to_sorted_tuples(audit_df) == [(MARCH, False), (APRIL, True)]


def test_strict_validation_writes_only_accepted_files_and_is_idempotent(
    spark, inbox, out
):
    lines = file_lines(MARCH, csv_line(), csv_line()) + file_lines(
        APRIL, csv_line(), csv_line(distance="NaN")
    )
    data_dir = add_rows(inbox, flight_lines=lines)
    for _ in range(2):
        validation_df = bronze_strict_validation(spark, data_dir, out)
        assert to_sorted_tuples(validation_df) == [
            (MARCH, 2, 0, None, True),
            (APRIL, 2, 1, 3, False),
        ]
        assert [
            row["file_name"] for row in read_stored_rows(out / "strict_bronze")
        ] == [MARCH] * 2


@pytest.mark.parametrize(
    "bad_line", [csv_line(distance="N/A"), csv_line()[:-1]], ids=["odd cell", "short"]
)
def test_strict_load_fails_on_malformed_line_and_writes_nothing(
    spark, inbox, out, bad_line
):
    data_dir = add_rows(inbox, flight_lines=file_lines(MARCH, csv_line(), bad_line))
    with pytest.raises(Exception, match=f"Malformed line in {MARCH}"):
        flight_csv.load_strictly(read_table(spark, data_dir, "flight_lines"), str(out))
    assert not data_files(out)


def test_strict_read_fails_on_first_malformed_file(spark, inbox):
    input_dir = add_files(inbox, {MARCH: csv_file(csv_line(distance=""))})
    assert to_sorted_tuples(
        flight_csv.read_flights_strict(spark, input_dir).select("month", "distance")
    ) == [(3, None)]
    add_files(inbox, {APRIL: csv_file(csv_line(taxiin="soon"))})
    with pytest.raises(Exception, match=f"Malformed line in {APRIL}"):
        flight_csv.read_flights_strict(spark, input_dir).select("distance").collect()


def test_quarantine_does_not_duplicate_lines_on_rerun(spark, inbox, out):
    corrupt_line = csv_line(flight_number_reporting_airline='""')
    corrupt_record_quarantine(
        spark,
        add_rows(inbox, flight_lines=file_lines(MARCH, corrupt_line, corrupt_line)),
        out,
    )
    quarantine_df = corrupt_record_quarantine(
        spark, add_rows(inbox, flight_lines=file_lines(APRIL, "1,2")), out
    )
    assert to_sorted_tuples(quarantine_df.select("file_name", "line_no")) == [
        (MARCH, 2),
        (MARCH, 3),
        (APRIL, 2),
    ]
    assert quarantine_df.filter("month = 4").first().corrupt_record == "2021,2,4"


def test_quarantine_strips_all_quotes_from_line_with_unbalanced_quote(spark, inbox):
    data_dir = add_rows(inbox, flight_lines=file_lines(MARCH, '1,2,3,"XA,19,"XA","N1"'))
    assert (
        corrupt_record_quarantine(spark, data_dir).first().corrupt_record
        == "2021,2,3,XA,19,XA,N1"
    )


def test_hidden_and_empty_files_are_extracted_once_with_names_preserved(
    spark, inbox, out
):
    members = {"_a": b"head\n", ".b": b"head\n", "c:%": b"head\n", "empty": b""}
    archives = [
        {"archive_name": f"{name}.zip", "content": zip_bytes({"a.csv": csv})}
        for name, csv in members.items()
    ]
    data_dir = add_rows(inbox, flight_archives=archives, flight_lines=[])
    for status in ("extracted", "skipped"):
        assert (
            to_sorted_tuples(
                unpack_monthly_archives(spark, data_dir, out).select("status")
            )
            == [(status,)] * 4
        )
    assert {
        name: (out / f"unpacked/{name}.csv").read_bytes() for name in members
    } == members


def test_archive_extraction_preserves_bytes_and_is_idempotent(spark, data, out):
    existing_files = {
        row["file_name"] for row in read_sample_rows(data, "flight_lines")
    }
    expected_report, expected_files = [], {}
    for archive in read_sample_rows(data, "flight_archives"):
        csv_name = archive["archive_name"].replace(".zip", ".csv")
        is_skipped = csv_name in existing_files
        status, member, content = (
            ("skipped", None, None)
            if is_skipped
            else by_hand.extract_first_csv(archive["content"])
        )
        metrics = (
            (len(content), len(content.splitlines()) - 1, False)
            if member
            else (None, None, None)
        )
        expected_report.append(
            (archive["archive_name"], csv_name, status, member, *metrics)
        )
        expected_files |= {csv_name: content} if member else {}

    assert_same_rows(unpack_monthly_archives(spark, data, out), expected_report)
    assert data_files(out / "unpacked") == expected_files
    assert (
        unpack_monthly_archives(spark, data, out)
        .filter("status = 'extracted'")
        .isEmpty()
    )


def test_extraction_rejects_corrupt_members_and_prevents_path_traversal(
    spark, inbox, out
):
    # Both archives are synthetic: one fails its checksum, and the other's name attempts path traversal.
    valid_zip = zip_bytes({"a.csv": csv_file(csv_line())}, zipfile.ZIP_STORED)
    archives = [
        {"archive_name": "flipped.zip", "content": valid_zip.replace(b"AAA", b"AAB")},
        {"archive_name": "../up.zip", "content": valid_zip},
    ]
    report_df = unpack_monthly_archives(
        spark, add_rows(inbox, flight_archives=archives, flight_lines=[]), out
    )
    assert to_sorted_tuples(report_df.select("status")) == [
        ("bad_archive",),
        ("extracted",),
    ]
    assert [str(path.relative_to(out)) for path in out.rglob("*.csv")] == [
        "unpacked/..%2Fup.csv"
    ]


def test_archives_load_into_bronze(spark, data, out):
    rows, rejected = [], []
    for archive in read_sample_rows(data, "flight_archives"):
        if period := by_hand.parse_file_name(archive["archive_name"], "zip"):
            status, member, content = by_hand.extract_first_csv(archive["content"])
            lines = [
                line.decode(errors="replace")
                for line in (content or b"").splitlines()[1:]
                if line
            ]
            rows += [
                by_hand.parse_bronze_row(line)
                | period
                | {"file_name": archive["archive_name"]}
                for line in lines
            ]
            rejected += [] if member else [(archive["archive_name"], status)]
    expected_totals = [
        (
            *key,
            len(group_rows(group, "file_name")),
            len(group),
            total(group, "distance"),
        )
        for key, group in group_rows(rows, "year", "month", "reporting_airline").items()
    ]

    assert_same_rows(archives_to_bronze(spark, data, out), expected_totals)
    assert_same_rows(
        spark.read.parquet(str(out / "bronze")).select(*FLIGHTS.names, "file_name"),
        rows,
    )
    assert_same_rows(read_stored_rows(out / "rejected_archives"), rejected)


def test_airport_load_writes_all_countries_and_reports_unreadable_files(
    spark, awkward, out
):
    airport_reference_load(spark, awkward, out)
    assert {row["country"] for row in read_stored_rows(out / "airports")} >= {
        "US",
        "us",
        "CA",
    }
    assert read_stored_rows(out / "unreadable_airport_files") == [
        {"file_name": "cut.json"}
    ]


def test_read_airports_accepts_only_valid_json_arrays(spark, inbox):
    # The malformed documents are synthetic.
    documents = [
        '[{"code": "whole", "lat": "NaN", "lon": 3, "elevation": "high"}]',
        '{"code": "object"}',
        '[{"code": "trailing"}] and more',
        '[{"code": "cut"}, {"code"',
        "[{'code': 'single quotes'}]",
    ]
    input_dir = add_files(
        inbox, {f"{n}.json": text.encode() for n, text in enumerate(documents)}
    )
    airports_df = read_airports(spark, input_dir)
    assert to_sorted_tuples(airports_df.select("code", "lat", "lon", "elevation")) == [
        ("whole", None, 3.0, None)
    ]


def test_airport_upsert_is_idempotent(spark, awkward, out):
    first_df, second_df = (
        airport_reference_upsert(spark, awkward, out) for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert second_df.filter(col("action").isin("inserted", "updated")).isEmpty()
