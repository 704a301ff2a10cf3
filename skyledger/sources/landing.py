"""Land source text files under their original names, with monthly files in ``year=/month=`` folders."""

import shutil
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.file_names import (
    extract_delivery_period,
    is_delivery,
    landing_folder,
)
from skyledger.operators.execution import materialize, task_count
from skyledger.schemas import flat_schema
from skyledger.sources.filesystem import (
    TaskFolder,
    make_folder,
    escape_file_name,
    to_uri,
    work_folder,
)

LINES_PER_CHUNK = 50_000

_CHUNK_SCHEMA = flat_schema(
    "file_name string, first_line bigint, line_count bigint, piece string"
)
_LANDED_FILE_SCHEMA = flat_schema("file_name string, line_count bigint")


def land_by_filename(
    lines: DataFrame, landing_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> DataFrame:
    """Write each file with a valid delivery name under ``landing_dir`` and return one report row per file.

    An existing file with the same name is replaced atomically; other files are untouched. Files are sorted and
    encoded in parallel chunks. A single chunk is then renamed into place, while multiple chunks are concatenated.
    """
    spark = lines.sparkSession
    has_valid_name = is_delivery("file_name", "csv")
    with work_folder(spark, f"{landing_dir}/_temporary") as temp_dir:
        uri = to_uri(spark, landing_dir)
        chunks = _write_chunks(
            lines.where(has_valid_name),
            uri,
            temp_dir.removeprefix(f"{landing_dir}/"),
            lines_per_piece,
        )
        landed = materialize(_concatenate_chunks(chunks, uri))
    report = landed.select(
        "file_name",
        lit("landed").alias("status"),
        *(
            column.alias(name)
            for name, column in extract_delivery_period("file_name", "csv").items()
        ),
        concat_ws("/", landing_folder("file_name"), "file_name").alias("target_path"),
        "line_count",
    )
    skipped = (
        lines.where(~has_valid_name)
        .select("file_name")
        .distinct()
        .withColumn("status", lit("skipped"))
    )
    return report.unionByName(skipped, allowMissingColumns=True)


def land_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``folder`` under its ``file_name`` and return the file names."""
    make_folder(documents.sparkSession, folder)
    uri = to_uri(documents.sparkSession, folder)

    def write_documents(batches):
        target_folder = TaskFolder(uri)
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                with target_folder.create(escape_file_name(name.as_py())) as sink:
                    sink.write(content.as_buffer())
            yield batch.select(["file_name"])

    return materialize(
        documents.select("file_name", "content").mapInArrow(
            write_documents, "file_name string"
        )
    )


def _write_chunks(
    lines: DataFrame, landing_uri: str, temp_dir: str, lines_per_piece: int
) -> DataFrame:
    schema = to_arrow_schema(_CHUNK_SCHEMA)

    def write_chunk(chunk: pa.Table) -> pa.Table:
        sorted_lines = chunk["line"].take(np.argsort(chunk["line_no"])).combine_chunks()
        record = {
            "file_name": chunk["file_name"][0].as_py(),
            "first_line": pc.min(chunk["line_no"]).as_py(),
            "line_count": len(sorted_lines),
            "piece": f"{temp_dir}/{uuid.uuid4().hex}",
        }
        with TaskFolder(landing_uri).create(record["piece"]) as sink:
            sink.write(
                pc.binary_join(
                    pa.ListArray.from_arrays([0, len(sorted_lines)], sorted_lines), "\n"
                )[0].as_buffer()
            )
            sink.write(b"\n")
        return pa.Table.from_pylist([record], schema)

    chunked_lines = lines.withColumn(
        "piece_no", floor(col("line_no") / lines_per_piece)
    )
    return chunked_lines.groupBy("file_name", "piece_no").applyInArrow(
        write_chunk, _CHUNK_SCHEMA
    )


def _concatenate_chunks(chunks: DataFrame, landing_uri: str) -> DataFrame:
    schema = to_arrow_schema(_LANDED_FILE_SCHEMA)

    def assemble_file(file_chunks: pa.Table) -> pa.Table:
        records = sorted(
            file_chunks.to_pylist(), key=lambda record: record["first_line"]
        )
        file_name = records[0]["file_name"]
        landing = TaskFolder(landing_uri)
        target_path = f"{records[0]['folder']}/{escape_file_name(file_name)}"
        if len(records) == 1:
            landing.rename(records[0]["piece"], target_path)
        else:
            with landing.create(target_path) as sink:
                for record in records:
                    with landing.open(record["piece"]) as source:
                        shutil.copyfileobj(source, sink)
        line_count = sum(record["line_count"] for record in records)
        return pa.Table.from_pylist(
            [{"file_name": file_name, "line_count": line_count}], schema
        )

    # Chunk metadata is tiny, so without an explicit partition count Spark would do all the copying in one task.
    by_file = chunks.repartition(task_count(chunks.sparkSession), "file_name")
    return (
        by_file.withColumn("folder", landing_folder("file_name"))
        .groupBy("file_name")
        .applyInArrow(assemble_file, _LANDED_FILE_SCHEMA)
    )
