"""Read directories of plain files as DataFrames.

Spark's readers skip empty files and names starting with a dot or underscore, and cannot open names containing a
colon. To include every source file, batch reads load these through Arrow and streaming line reads use staged copies.
"""

import hashlib
import io
import itertools
import logging
import posixpath
import re
import shutil
from collections.abc import Callable, Iterator
from functools import reduce
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions import ColumnOrName, as_column
from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    materialize_as_parquet,
    task_count,
)
from skyledger.operators.sequences import sum_preceding
from skyledger.schemas import flat_schema
from skyledger.sources.filesystem import TaskFolder, make_folder, to_uri

log = logging.getLogger(__name__)

# Predicate on a file's original (unescaped) name.
NameFilter = Callable[[Column], Column]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = flat_schema("path string, arrived_at timestamp, size_bytes bigint")
_LINES_PER_BATCH = 10_000
_PARALLEL_LISTING_THRESHOLD = 32
_COPY_PREFIX = "copy-"

# Patterns for paths that Spark's readers skip, and for temporary and checksum files, which are not source data.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:\.|_(?!metadata|common_metadata)[^/=]*(?:/|\Z))|:[^/]*\Z"
)
_TEMP_FILE_PATTERN = re.compile(
    r"(?:^|/)(?:_temporary/|_spark_metadata/|\.spark-staging-|\.[^/]*\.(?:crc|tmp)\Z)"
)


def _percent_decode(column: ColumnOrName) -> Column:
    column = as_column(column)
    decoded = try_url_decode(replace(column, lit("+"), lit("%2B")))
    return when(column.contains("%"), decoded).otherwise(column)


def _unescape_file_name(escaped_name: ColumnOrName) -> Column:
    """Restore a stored file's original name; the inverse of ``escape_file_name``."""
    name = as_column(escaped_name)
    unescaped = replace(replace(name, lit("%2F"), lit("/")), lit("%00"), lit("\0"))
    return when(
        name.contains("%"), regexp_replace(unescaped, "%25(?=(25)*(2F|00))", "%")
    ).otherwise(name)


def readable_path_filter() -> Column:
    """Return a scan filter that prunes file names with a colon at listing time, since Hadoop parses them as URIs."""
    return ~col("_metadata.file_name").contains(":")


def _build_hidden_files_table(
    entries: dict[str, FileInfo], schema: pa.Schema
) -> pa.Table:
    rows = [
        {"path": path, "arrived_at": entry.mtime, "size_bytes": entry.size}
        for path, entry in entries.items()
        if entry.is_file
        and (entry.size == 0 or _HIDDEN_PATH_PATTERN.search(path))
        and not _TEMP_FILE_PATTERN.search(path)
    ]
    return pa.Table.from_pylist(rows, schema)


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the files under ``folder`` that Spark skips, with the ``read_files`` schema, or None if there are none.

    Like Spark's own file listing, this switches from the driver to parallel tasks at the first level with
    many subdirectories.
    """
    uri = to_uri(spark, folder)
    schema = to_arrow_schema(_LISTING_SCHEMA)
    entries, subfolders = {}, [""]
    try:
        while 0 < len(subfolders) <= _PARALLEL_LISTING_THRESHOLD:
            level_entries = {
                path: entry
                for name in subfolders
                for path, entry in TaskFolder(uri).entries(name).items()
            }
            entries, subfolders = entries | level_entries, [
                path for path, entry in level_entries.items() if not entry.is_file
            ]
    except (pa.ArrowException, OSError) as error:
        log.warning("Empty and hidden files in %s cannot be listed: %s", folder, error)
        return None

    def scan_subfolders(batches):
        for name in itertools.chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            yield from _build_hidden_files_table(
                TaskFolder(uri).entries(name, recursive=True), schema
            ).to_batches()

    def read_contents(paths: pa.Array) -> pa.Array:
        return pa.array(map(TaskFolder(uri).read, paths.to_pylist()), pa.binary())

    driver_listing = _build_hidden_files_table(entries, schema)
    listing_dfs = (
        [spark.createDataFrame(driver_listing, _LISTING_SCHEMA)]
        if len(driver_listing)
        else []
    )
    if subfolders:
        subfolders_df = spark.createDataFrame(
            pa.table({"name": subfolders})
        ).repartition(task_count(spark))
        executor_listing_df = materialize(
            subfolders_df.mapInArrow(scan_subfolders, _LISTING_SCHEMA)
        )
        listing_dfs += [executor_listing_df] if executor_listing_df.count() else []
    if not listing_dfs:
        return None
    files_df = reduce(DataFrame.unionByName, listing_dfs).repartition(task_count(spark))
    return files_df.withColumn("content", arrow_udf(read_contents, "binary")("path"))


def read_files(
    spark: SparkSession, folder: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Read the files under ``folder`` as rows of relative ``path``, ``arrived_at``, ``size_bytes`` and ``content``."""
    reader = spark.readStream if streaming else spark.read
    binary_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, recursiveFileLookup=True, **options)
    )
    root = unquote(urlsplit(to_uri(spark, folder)).path).rstrip("/")
    absolute_path = _percent_decode(
        regexp_replace("_metadata.file_path", r"^[^/]*:(//[^/]*)?", "")
    )
    files_df = binary_df.where(readable_path_filter()).select(
        substr(absolute_path, lit(len(root) + 2)).alias("path"),
        col("modificationTime").alias("arrived_at"),
        col("length").alias("size_bytes"),
        "content",
    )
    hidden_df = None if streaming else list_hidden_files(spark, folder)
    return files_df if hidden_df is None else files_df.unionByName(hidden_df)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder`` at the time of the call, without opening them."""
    return read_files(spark, folder).drop("content")


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct original (unescaped) ``file_name`` values of the files under ``folder``."""
    file_name = _unescape_file_name(substring_index("path", "/", -1))
    return file_manifest(spark, folder).select(file_name.alias("file_name")).distinct()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as one row with its ``file_name`` and full text ``content``."""
    return read_files(spark, folder).select(
        _unescape_file_name("path").alias("file_name"), col("content").cast("string")
    )


def _read_lines_with_arrow(
    files_df: DataFrame, folder: str, line_sep: str | None
) -> DataFrame:
    """Read the listed files as one ``path`` and ``value`` row per line. Each file is read by a single task."""
    uri = to_uri(files_df.sparkSession, folder)

    def read_partition(batches):
        for path in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with io.TextIOWrapper(
                TaskFolder(uri).open(path), "utf-8-sig", "replace", line_sep
            ) as reader:
                while lines := [
                    line.removesuffix("\n")
                    for line in itertools.islice(reader, _LINES_PER_BATCH)
                ]:
                    yield pa.record_batch({"path": [path] * len(lines), "value": lines})

    return files_df.select("path").mapInArrow(
        read_partition, "path string, value string"
    )


def _copy_to_staging(files_df: DataFrame, folder: str, relay: str) -> None:
    """Copy the listed files to the ``relay`` staging directory under names that Spark can read.

    Each copy is written atomically, only once, and to a deterministic path.
    """
    source_uri = to_uri(files_df.sparkSession, folder)
    staging_uri = to_uri(files_df.sparkSession, relay)

    def copy_partition(batches):
        source = TaskFolder(source_uri)
        target = TaskFolder(staging_uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                path_hash = hashlib.sha256(path.encode()).hexdigest()
                staged_path = (
                    f"{path_hash}/{_COPY_PREFIX}{quote(posixpath.basename(path))}"
                )
                if staged_path not in target.entries(path_hash):
                    with source.open(path) as source_file, target.create(
                        staged_path
                    ) as sink:
                        shutil.copyfileobj(source_file, sink)
            yield batch

    files_df.where("size_bytes > 0").select("path").mapInArrow(
        copy_partition, "path string"
    ).count()


def read_lines(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    named: NameFilter = isnotnull,
    relay: str | None = None,
    **options: str,
) -> DataFrame:
    """Read each ``line`` of the files under ``folder``, with its ``file_name``, ``file`` ID and ``split`` offset.

    Files rejected by the ``named`` filter are never opened. To include files that Spark skips, a stream needs its
    own ``relay`` staging directory; they are copied there each time the stream starts.
    """

    def select_line_columns(
        df: DataFrame, file_name: Column, path_col: str, split_offset: Column
    ) -> DataFrame:
        line = make_valid_utf8("value")
        file_id = xxhash64(path_col)
        return df.select(
            file_name.alias("file_name"),
            line.alias("line"),
            file_id.alias("file"),
            split_offset.alias("split"),
        )

    def scan_text_files(path: str, escaped_name: Column) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        file_name = _unescape_file_name(escaped_name)
        text_df = (
            reader.options(recursiveFileLookup=True, **options)
            .text(path)
            .where(readable_path_filter() & named(file_name))
        )
        return select_line_columns(
            text_df, file_name, "_metadata.file_path", col("_metadata.file_block_start")
        )

    escaped_name = _percent_decode("_metadata.file_name")
    lines_df = scan_text_files(folder, escaped_name)
    if streaming and not relay:
        return lines_df
    hidden_df = list_hidden_files(spark, folder)
    file_name = _unescape_file_name(substring_index("path", "/", -1))
    if streaming:
        make_folder(spark, relay)
        if hidden_df is not None:
            _copy_to_staging(hidden_df.where(named(file_name)), folder, relay)
        return lines_df.unionByName(
            scan_text_files(
                relay, _percent_decode(substr(escaped_name, lit(len(_COPY_PREFIX) + 1)))
            )
        )
    if hidden_df is None:
        return lines_df
    hidden_df = _read_lines_with_arrow(
        hidden_df.where(named(file_name)), folder, options.get("lineSep")
    )
    return lines_df.unionByName(
        select_line_columns(hidden_df, file_name, "path", lit(0))
    )


def _is_header(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Flag the first line of each split at offset 0 as a header. Relies on tasks reading their splits sequentially."""
    previous_key = (0, -1)
    for file_ids, split_offsets in batches:
        split_keys = np.vstack(
            [previous_key, np.column_stack([file_ids, split_offsets])]
        )
        previous_key = split_keys[-1]
        yield pa.array(
            (split_keys[1:] != split_keys[:-1]).any(axis=1) & (split_keys[1:, 1] == 0)
        )


def read_lines_after_header(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    named: NameFilter = isnotnull,
    **options: str,
) -> DataFrame:
    """Read the text files under ``folder`` in one pass as ``file_name`` and ``line``, skipping each file's header.

    Spark's text reader does not number lines, and its CSV reader drops blank ones. Headers are therefore detected in
    a Python UDF that receives only the file ID and split offset; the line text stays in the JVM.
    """
    is_header_udf = arrow_udf(_is_header, "boolean").asNondeterministic()
    lines_df = read_lines(spark, folder, streaming, named, **options).withColumn(
        "is_header", is_header_udf("file", "split")
    )
    return lines_df.selectExpr("file_name", "IF(is_header, NULL, line) AS line").where(
        "line IS NOT NULL"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under ``folder`` as ``file_name``, ``line_no`` (1-based) and ``line``.

    Large files are read in parallel splits. Per-split line counts give each split's starting line number, which avoids
    sorting the lines. The lines are materialized first because a second scan could use different split boundaries.
    """
    lines_df = materialize_as_parquet(
        read_lines(spark, folder).withColumn("serial", monotonically_increasing_id())
    )
    split_stats_df = lines_df.groupBy("file", "split").agg(
        count("*").alias("lines"), F.min("serial").alias("first")
    )
    line_offset = sum_preceding("lines", ["file"], "split") - col("first") + 1
    offsets_df = broadcast_if_small(
        split_stats_df.select("file", "split", line_offset.alias("shift"))
    )
    return lines_df.join(offsets_df, ["file", "split"]).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )
