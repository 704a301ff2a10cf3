"""Helpers for building test inputs and comparing results."""

import contextlib
import datetime as dt
import functools
import io
import itertools
import math
import os
import zipfile
from collections.abc import Iterable
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import FLIGHTS
from skyledger.sources.tables import INPUT_SCHEMAS

day = dt.date.fromisoformat


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def add_rows(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named input table, filling omitted columns with nulls."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))
        # Write to a hidden file and rename atomically so a running stream never reads a partial file.
        pq.write_table(table, table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def add_files(directory: Path, files: dict[str, bytes]) -> str:
    """Write files under a directory, creating parent directories as needed."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def flight(**overrides) -> dict:
    """Build a synthetic flight record from defaults and the given overrides."""
    defaults = {
        "year": 2021,
        "month": 3,
        "flightdate": day("2021-03-01"),
        "reporting_airline": "XA",
        "iata_code_reporting_airline": "XA",
        "tail_number": "N1",
        "flight_number_reporting_airline": "1",
        "origin": "AAA",
        "dest": "BBB",
        "crsdeptime": 900,
        "crsarrtime": 1100,
        "cancelled": 0.0,
        "distance": 500.0,
    }
    return {**defaults, **overrides}


CSV_HEADER = "".join(f'"{name}",' for name in FLIGHTS.names)


def csv_line(**overrides: str) -> str:
    """Build a CSV line for the default flight, inserting field overrides verbatim."""
    row = {**flight(), **overrides}
    return "".join(f"{row.get(name, '')}," for name in FLIGHTS.names)


def csv_file(*lines: str) -> bytes:
    """Return the bytes of a CSV file with a header and the given lines."""
    return "".join(f"{line}\n" for line in [CSV_HEADER, *lines]).encode()


def file_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the ``flight_lines`` rows for a file with a header and the given lines."""
    numbered_lines = enumerate([CSV_HEADER, *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]


def zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with the given members, in order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def parquet_bytes(row_group_size: int | None = None, **columns) -> bytes:
    """Build an in-memory Parquet file with the given columns."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=row_group_size)
    return buffer.getvalue()


def staged_file_row(
    path: str, content: bytes, arrival_date: str = "2021-06-01"
) -> dict:
    """Build a ``staged_files`` row."""
    return {
        "path": path,
        "content": content,
        "arrived_at": dt.datetime.fromisoformat(f"{arrival_date}T00:00+00:00"),
    }


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return result rows as tuples, sorted with a tolerance for floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    rows = (tuple(row.values() if isinstance(row, dict) else row) for row in result)
    return sorted(rows, key=functools.cmp_to_key(_compare))


def _compare(left: tuple, right: tuple) -> int:
    for a, b in zip(left, right, strict=True):
        if a is None or b is None:
            if a is not b:
                return -1 if a is None else 1
        elif not (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float)
            else a == b
        ):
            return -1 if a < b else 1
    return 0


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    differences = [
        (a, b) for a, b in zip(actual, expected, strict=False) if _compare(a, b)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {differences[:1]}"
    assert (
        not differences
    ), f"{len(differences)} rows differ, first (actual, expected): {differences[0]}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that a result has the same columns, types and rows as the SQL query's output."""
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ], f"columns {actual.schema.types}, expected {expected.schema.types}"
    assert_same_rows(actual, expected)


def read_stored_rows(path: str | Path) -> list[dict]:
    """Read the rows of a stored table, including partition columns, without Spark."""
    return pq.read_table(path).to_pylist()


def data_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under a directory, keyed by relative path."""
    paths = {
        path.relative_to(directory): path
        for path in directory.rglob("*")
        if path.is_file()
    }
    return {
        str(name): path.read_bytes()
        for name, path in paths.items()
        if all(p[0] not in "._" for p in name.parts)
    }


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the given key columns."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def total(rows: Iterable[dict], column: str) -> float | None:
    """Sum a column with SQL semantics: ignore nulls and return ``None`` if no values remain."""
    values = [row[column] for row in rows if row[column] is not None]
    return float(sum(values)) if values else None


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Capturing ``explain`` output would interleave plans across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextlib.contextmanager
def stopped_at(owner, name: str, call: int = 1):
    """Patch a function or method to raise instead of running on call number ``call``, and expect the block to fail."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
