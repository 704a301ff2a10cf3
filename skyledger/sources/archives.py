"""Validate and extract monthly ZIP archives, given as rows of ``archive_name`` and ``content``.

ZIP files are not splittable, so work is parallelized per archive. A member small enough to buffer in memory is
decompressed once; a larger one is streamed twice, first to verify it and then to read it. Corrupt archives are
reported with a status instead of raising an exception.
"""

import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import FLIGHT_LINES, flat_schema
from skyledger.sources.filesystem import TaskFolder, escape_file_name, to_uri

EXTRACTED = "extracted"
BAD_ARCHIVE = "bad_archive"
NO_CSV = "no_csv"

_CHUNK_BYTES = 1024 * 1024
_MAX_BUFFER_BYTES = 256 * 1024 * 1024
_LINES_PER_BATCH = 10_000

# Exceptions raised by `zipfile` for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_STATUS_SCHEMA = flat_schema("archive_name string, status string")
_UNPACKED_SCHEMA = flat_schema(
    "archive_name string, status string, member_name string, size_bytes bigint, row_count bigint"
)


class _OpenedArchive(NamedTuple):
    status: str
    csv: BinaryIO | None = None
    member: zipfile.ZipInfo | None = None


def _open(content: bytes) -> _OpenedArchive:
    """Open the first CSV, verifying every member's checksum to detect corruption before producing output."""
    csv_member, csv_buffer = None, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            with archive.open(member) as stream:
                if csv_member is None and member.filename.endswith(".csv"):
                    csv_member = member
                    csv_buffer = (
                        io.BytesIO(stream.read(member.file_size))
                        if member.file_size <= _MAX_BUFFER_BYTES
                        else None
                    )
                while stream.read(_CHUNK_BYTES):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return _OpenedArchive(BAD_ARCHIVE)
    return (
        _OpenedArchive(EXTRACTED, csv_buffer or archive.open(csv_member), csv_member)
        if csv_member
        else _OpenedArchive(NO_CSV)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def _copy_counting_lines(source: BinaryIO, sink: BinaryIO) -> int:
    """Copy ``source`` to ``sink`` and return the line count. Lines end at LF, CRLF, CR or EOF."""
    line_count, last_byte = 0, b"\n"
    while chunk := source.read(_CHUNK_BYTES):
        sink.write(chunk)
        line_count += (
            chunk.count(b"\n") + chunk.count(b"\r") - (last_byte + chunk).count(b"\r\n")
        )
        last_byte = chunk[-1:]
    return line_count + (last_byte not in b"\r\n")


def find_invalid_archives(archives_df: DataFrame) -> DataFrame:
    """Return the ``archive_name`` and ``status`` of archives that are unreadable or contain no CSV."""
    schema = to_arrow_schema(_STATUS_SCHEMA)

    def validate_archives(batches):
        statuses = [
            {"archive_name": name, "status": _open(content).status}
            for name, content in _iter_rows(batches)
        ]
        yield pa.RecordBatch.from_pylist(statuses, schema)

    return (
        archives_df.select("archive_name", "content")
        .mapInArrow(validate_archives, _STATUS_SCHEMA)
        .where(col("status") != EXTRACTED)
    )


def read_zipped_csv(archives_df: DataFrame) -> DataFrame:
    """Read the lines of the first CSV in each valid archive, using the archive name as ``file_name``."""
    schema = to_arrow_schema(FLIGHT_LINES)

    def read_partition(batches):
        for name, content in _iter_rows(batches):
            status, csv, member = _open(content)
            if status != EXTRACTED:
                continue
            with io.TextIOWrapper(csv, encoding="utf-8", errors="replace") as reader:
                start_line = 1
                while lines := [
                    line.removesuffix("\n")
                    for line in itertools.islice(reader, _LINES_PER_BATCH)
                ]:
                    line_numbers = list(range(start_line, start_line + len(lines)))
                    yield pa.record_batch(
                        [[name] * len(lines), line_numbers, lines], schema=schema
                    )
                    start_line += len(lines)

    return archives_df.select("archive_name", "content").mapInArrow(
        read_partition, FLIGHT_LINES
    )


def extract_csv_files(archives_df: DataFrame, folder: str) -> DataFrame:
    """Extract each archive's first CSV to ``folder`` as ``csv_name`` and return one status row per archive.

    Extraction is lazy: files are written when the returned DataFrame is evaluated.
    """
    uri = to_uri(archives_df.sparkSession, folder)
    schema = to_arrow_schema(_UNPACKED_SCHEMA)

    def extract_archive(
        target: TaskFolder, name: str, csv_name: str, content: bytes
    ) -> dict:
        status, csv, member = _open(content)
        result = {"archive_name": name, "status": status}
        if status == EXTRACTED:
            with csv, target.create(escape_file_name(csv_name)) as sink:
                line_count = _copy_counting_lines(csv, sink)
            result.update(
                member_name=member.filename,
                size_bytes=member.file_size,
                row_count=line_count - 1,
            )
        return result

    def extract_partition(batches):
        target = TaskFolder(uri)
        yield pa.RecordBatch.from_pylist(
            [extract_archive(target, *row) for row in _iter_rows(batches)], schema
        )

    return archives_df.select("archive_name", "csv_name", "content").mapInArrow(
        extract_partition, _UNPACKED_SCHEMA
    )
