"""File system operations that Spark's readers and writers do not provide.

Functions that take a SparkSession use the Hadoop FileSystem API. ``TaskFolder`` accesses the same storage
through Arrow, for use inside Python tasks.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Marker file that Spark creates once an output directory is fully written.
SUCCESS_MARKER = "_SUCCESS"

# Matches characters that are illegal in file names (slash and NUL), and any "%" that could be mistaken for their escapes.
_UNSAFE_CHARS_PATTERN = re.compile(r"[/\x00]|%(?=(?:25)*(?:2F|00))")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of ``source``, if it exists, into ``target``. An interrupted move is safe to retry."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not fs.exists(source_path):
        return
    moves = [(source_path, target_path)]
    if fs.exists(target_path):
        moves = [
            (source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}"))
            for name in list_folder(spark, source)
        ]
    fs.mkdirs(target_path.getParent())
    for src, dst in moves:
        if not (fs.exists(dst) or fs.rename(src, dst)):
            raise OSError(f"Could not move {src.toString()} to {dst.toString()}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named working directory under ``parent`` and delete it if the block succeeds.

    On failure it is kept for recovery. These are the only directories that this library deletes.
    """
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    # Delete the success marker first so that a partially deleted directory is not mistaken for a complete one.
    fs.delete(hadoop_path.suffix(f"/{SUCCESS_MARKER}"), False)
    fs.delete(hadoop_path, True)


def escape_file_name(name: str) -> str:
    """Escape a source file name for storage, percent-encoding only unsafe characters and reserved names."""
    if name in ("", ".", ".."):
        return name.replace(".", "%2E") or "%"
    return _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name)


class TaskFolder:
    """Arrow-based access to a shared directory from within a Python task."""

    def __init__(self, uri: str):
        self._system, self._root = arrow_fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", uri)
        )

    def open(self, name: str) -> BinaryIO:
        """Open a file as a binary input stream."""
        return self._system.open_input_stream(
            posixpath.join(self._root, name), compression=None
        )

    def read(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        with self.open(name) as source:
            return source.read()

    def entries(
        self, subfolder: str, recursive: bool = False
    ) -> dict[str, arrow_fs.FileInfo]:
        """List the files and directories in ``subfolder``, keyed by path relative to the root directory."""
        selector = arrow_fs.FileSelector(
            posixpath.join(self._root, subfolder), True, recursive
        )
        return {
            posixpath.relpath(entry.path, self._root): entry
            for entry in self._system.get_file_info(selector)
        }

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, overwriting any existing target. This is a no-op if an earlier attempt already renamed it."""
        source = posixpath.join(self._root, name)
        target = posixpath.join(self._root, new_name)
        source_info, target_info = self._system.get_file_info([source, target])
        if source_info.is_file or not target_info.is_file:
            self._system.create_dir(posixpath.dirname(target))
            self._system.move(source, target)

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial output."""
        target = posixpath.join(self._root, name)
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        self._system.create_dir(folder)
        with self._system.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        self._system.move(temp_path, target)
