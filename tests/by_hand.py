"""Plain Python reference readers that parse input files one at a time, used to verify the Spark readers."""

import csv
import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schemas import FLIGHTS, GOLD_TARGETS
from tests.support import read_sample_rows


def parse_file_name(name: str, extension: str) -> dict | None:
    """Extract the year and month from a file name, or return None if it does not match the expected pattern."""
    match = re.fullmatch(
        rf".*1987_present_([0-9]{{4}})_([0-9]{{1,2}})\.{extension}", name
    )
    return match and {"year": int(match[1]), "month": int(match[2])}


def parse_cell(cell: str, data_type: str):
    """Parse a CSV cell as ``data_type``, returning None if it is empty or invalid."""
    if data_type == "string":
        return cell or None
    if data_type == "date":
        try:
            return dt.date.fromisoformat(cell) if len(cell) == 10 else None
        except ValueError:
            return None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
        return None
    number = Decimal(cell)
    limit = 2 ** (31 if data_type == "int" else 63)
    if data_type == "double":
        return float(number)
    return int(number) if number == int(number) and -limit <= number < limit else None


def parse_bronze_row(line: str) -> dict:
    """Parse a CSV line into the 109 typed flight columns."""
    cells = next(csv.reader([line])) + [""] * len(FLIGHTS)
    return {
        field.name: parse_cell(cells[index], field.dataType.simpleString())
        for index, field in enumerate(FLIGHTS)
    }


def build_bronze_rows(data_dir: str) -> list[dict]:
    """Build the expected Bronze rows from ``flight_lines``."""
    return [
        parse_bronze_row(row["line"]) | year_month
        for row in read_sample_rows(data_dir, "flight_lines")
        if (year_month := parse_file_name(row["file_name"], "csv"))
        and row["line_no"] > 1
        and row["line"]
    ]


def extract_first_csv(content: bytes) -> tuple[str, str | None, bytes | None]:
    """Return an archive's extraction status and the name and bytes of its first CSV."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return "bad_archive", None, None
    csv_names = [name for name in members if name.endswith(".csv")]
    return (
        ("extracted", csv_names[0], members[csv_names[0]])
        if csv_names
        else ("no_csv", None, None)
    )


def read_staged_files(data_dir: str) -> list[dict]:
    """Return staged files that map to a ``target``, with their ``columns`` and ``rows`` (both None if unreadable)."""
    files = []
    for file in read_sample_rows(data_dir, "staged_files"):
        for target in GOLD_TARGETS:
            if file["path"].startswith(f"{target.folder}/") and file["path"].endswith(
                ".parquet"
            ):
                files.append(
                    file
                    | {"target": target}
                    | _read_parquet_content(file["content"], target.schema.names)
                )
    return files


def _read_parquet_content(content: bytes, target_columns: list[str]) -> dict:
    try:
        table = pq.read_table(io.BytesIO(content))
    except (pa.ArrowInvalid, OSError):
        return {"columns": None, "rows": None}
    columns = [name.lower() for name in table.column_names]
    rows = [
        {name: row.get(name) for name in target_columns}
        for row in table.rename_columns(columns).to_pylist()
    ]
    return {"columns": columns, "rows": rows}


def read_staged_rows(data_dir: str, target) -> list[dict]:
    """Return all rows staged for ``target`` in file order, with their source file's ``path`` and ``arrived_at``."""
    return [
        row
        | {"path": file["path"], "arrived_at": file["arrived_at"].replace(tzinfo=None)}
        for file in read_staged_files(data_dir)
        if file["target"] == target
        for row in file["rows"] or []
    ]
