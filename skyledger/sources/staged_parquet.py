"""Decode staged Gold files from rows of ``path``, ``arrived_at`` and ``content``.

Files in the same folder differ in column order, case, type and presence, and some are truncated. Spark's reader
would either fail on such a file or silently skip the rest of it, so each file is decoded separately with Arrow on
the executors. An intact file yields all its rows, even if some values are invalid; a corrupt file yields none.
"""

import contextlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.file_names import target_table
from skyledger.schemas import GOLD_TARGETS, GoldTarget, flat_schema

_ROWS_PER_BATCH = 50_000
_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)

_FILE_SCHEMA = flat_schema("path string, arrived_at timestamp, table_name string")
_OUTCOME_SCHEMA = flat_schema(
    "file_rows bigint, misfit_cells bigint, error string"
).add("file_columns", ArrayType(StringType()))


def data_files(
    staged: DataFrame, targets: Sequence[GoldTarget] = GOLD_TARGETS
) -> DataFrame:
    """Return the staged files that belong to one of ``targets``, with the target's ``table_name`` added."""
    routed = staged.withColumn("table_name", target_table("path"))
    return routed.where(col("table_name").isin([target.table for target in targets]))


def decode_files(files: DataFrame, target: GoldTarget | None) -> DataFrame:
    """Decode a target's ``data_files`` in one pass. Split the result with ``select_target_rows`` and ``outcomes``."""
    spark_schema = StructType(
        [
            *_FILE_SCHEMA,
            *_OUTCOME_SCHEMA,
            *flat_schema("row_index bigint"),
            *(target.schema if target else ()),
        ]
    )
    output_schema = to_arrow_schema(spark_schema)
    target_schema = target and to_arrow_schema(target.schema)

    def decode(batches):
        for batch in batches:
            file_infos = batch.select(_FILE_SCHEMA.names).to_pylist()
            yield from _coalesce_batches(
                _decode_all(file_infos, batch["content"], target_schema), output_schema
            )
            yield pa.RecordBatch.from_pylist(file_infos, output_schema)

    return files.select(*_FILE_SCHEMA.names, "content").mapInArrow(decode, spark_schema)


def select_target_rows(decoded: DataFrame, target: GoldTarget) -> DataFrame:
    """Return the target's rows with the lineage columns ``path``, ``arrived_at`` and per-file ``row_index``."""
    return decoded.where(isnotnull("row_index")).select(
        *target.schema.names, "path", "arrived_at", "row_index"
    )


def outcomes(decoded: DataFrame) -> DataFrame:
    """Return one row per file with ``file_rows``, ``misfit_cells`` and lowercase ``file_columns``, or an ``error``."""
    return decoded.where(isnull("row_index")).select(
        *_FILE_SCHEMA.names, *_OUTCOME_SCHEMA.names
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Read ``data_files`` of any target in full, without casting values, and return their ``outcomes``."""
    return outcomes(decode_files(files, None)).drop("misfit_cells")


def _try_cast_value(value: object, kind: pa.DataType) -> object:
    with contextlib.suppress(ArithmeticError, ValueError):
        text = value.decode() if isinstance(value, bytes) else str(value)
        if kind == pa.string():
            return text
        number = Decimal(text)
        if kind == pa.float64():
            return float(number)
        if -(2**63) <= number < 2**63 and number == int(number):
            return int(number)
    return None


def _try_cast_array(cells: pa.Array, kind: pa.DataType) -> pa.Array:
    """Cast an array to string, integer or double. Values that cannot be cast, such as 2020.5 as a year, become null."""
    if cells.type == kind:
        return cells
    cells = cells.dictionary_decode() if pa.types.is_dictionary(cells.type) else cells
    is_temporal_or_boolean = pa.types.is_temporal(cells.type) or pa.types.is_boolean(
        cells.type
    )
    if pa.types.is_nested(cells.type) or (
        is_temporal_or_boolean and kind != pa.string()
    ):
        return pa.nulls(len(cells), kind)
    try:
        return cells.cast(kind)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [
                None if value is None else _try_cast_value(value, kind)
                for value in cells.to_pylist()
            ],
            kind,
        )


def _conform_batch(
    batch: pa.RecordBatch, target_schema: pa.Schema
) -> tuple[pa.RecordBatch, int]:
    """Return the batch conformed to ``target_schema``, ignoring column name case, and the number of failed casts."""
    columns_by_name = dict(
        zip(map(str.lower, batch.schema.names), batch.columns, strict=True)
    )
    source_arrays = [
        columns_by_name.get(name, pa.nulls(len(batch))) for name in target_schema.names
    ]
    cast_arrays = list(map(_try_cast_array, source_arrays, target_schema.types))
    failed_casts = sum(array.null_count for array in cast_arrays) - sum(
        array.null_count for array in source_arrays
    )
    return pa.record_batch(cast_arrays, schema=target_schema), failed_casts


def _decode_all(
    file_infos: list[dict], contents: pa.Array, target_schema: pa.Schema | None
) -> Iterator[tuple[dict, int, pa.RecordBatch]]:
    """Yield (file info, row offset, batch) for readable files and record each outcome in ``file_infos`` in place."""
    for file_info, content in zip(file_infos, contents, strict=True):
        try:
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            # Detect corruption before yielding any rows. Files too large to buffer are read a second time.
            is_small = file.metadata.num_rows <= _ROWS_PER_BATCH
            buffered_batches = [
                batch
                for batch in file.iter_batches(_ROWS_PER_BATCH, use_threads=False)
                if is_small
            ]
            columns = [name.lower() for name in file.schema_arrow.names]
        except MemoryError:
            raise
        except _CORRUPT_FILE_ERRORS as error:
            file_info["error"] = str(error)
            continue
        file_info.update(
            file_rows=file.metadata.num_rows, file_columns=columns, misfit_cells=0
        )
        if target_schema is not None:
            offset = 0
            for batch in (
                buffered_batches
                if is_small
                else file.iter_batches(_ROWS_PER_BATCH, use_threads=False)
            ):
                conformed, failed_casts = _conform_batch(batch, target_schema)
                file_info["misfit_cells"] += failed_casts
                yield file_info, offset, conformed
                offset += len(conformed)


def _coalesce_batches(
    file_batches: Iterable[tuple], output_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Combine the rows of many small files into larger output batches."""
    buffer, row_count = [], 0
    for file_info, offset, batch in file_batches:
        buffer.append((file_info, offset, batch))
        row_count += len(batch)
        if row_count >= _ROWS_PER_BATCH:
            yield _with_lineage(buffer, output_schema)
            buffer, row_count = [], 0
    if buffer:
        yield _with_lineage(buffer, output_schema)


def _with_lineage(
    file_batches: list[tuple], output_schema: pa.Schema
) -> pa.RecordBatch:
    file_infos, offsets, batches = zip(*file_batches, strict=True)
    combined = pa.concat_batches(batches)
    sizes = [len(batch) for batch in batches]
    columns = dict(zip(combined.schema.names, combined.columns, strict=True))
    file_indices = np.repeat(np.arange(len(file_infos)), sizes)
    for name in _FILE_SCHEMA.names:
        columns[name] = pa.array(
            [info[name] for info in file_infos], output_schema.field(name).type
        ).take(file_indices)
    row_ranges = (
        np.arange(offset, offset + size)
        for offset, size in zip(offsets, sizes, strict=True)
    )
    columns["row_index"] = pa.array(np.concatenate(list(row_ranges)), pa.int64())
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(len(combined), f.type)) for f in output_schema],
        schema=output_schema,
    )
