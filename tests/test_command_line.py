"""Tests for the CLI, which exposes each job's parameters as options."""

import datetime as dt

from skyledger import __main__ as command_line
from skyledger.jobs import discover_jobs
from tests.support import add_rows, day, flight, read_stored_rows


def parse(arguments: str):
    return command_line.build_parser().parse_args(
        [*arguments.split(), "--data", "somewhere"]
    )


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(
        command_line.build_parser().format_help().split()
    )


def test_option_types_are_inferred_from_defaults():
    assert parse("pending_months --months 4 5").months == [4, 5]
    assert parse("pending_months --conf a.b=x=1 --conf c=2").conf == [
        ("a.b", "x=1"),
        ("c", "2"),
    ]
    assert parse("airline_dimension_scd2_merge --run-date 2024-02-29").run_date == day(
        "2024-02-29"
    )
    assert parse("airline_dimension_scd2_merge --null-safe").null_safe is True
    assert parse("warehouse_ingest_status --cut-off 2022-03-01").cut_off == dt.datetime(
        2022, 3, 1, tzinfo=dt.UTC
    )


def test_main_saves_or_prints_result(spark, inbox, out, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda settings: spark)
    arguments = [
        "clean_flight_count",
        "--data",
        add_rows(inbox, flights=[flight(), flight(cancelled=1.0)]),
    ]
    command_line.main([*arguments, "--save", str(out)])
    assert read_stored_rows(out) == [{"total_flights": 2, "clean_flights": 1}]
    command_line.main(arguments)
    assert "total_flights" in capsys.readouterr().out
