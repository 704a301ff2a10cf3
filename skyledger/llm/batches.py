"""Executor-side helpers for regrouping Arrow batches by size or key and splitting text into words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Fixed overhead added to each row's size, so that blocks of empty rows are also bounded.
_ROW_OVERHEAD = 16

_BYTES_PER_STEP = 1 << 20


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table that tells from the last two bytes whether UTF-8 text may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_cleanup(
    func: Callable[..., Batches], *args: object
) -> Callable[[Batches], Batches]:
    """Wrap ``func(*args, batches)`` for ``mapInArrow``, releasing memory afterwards to keep idle workers small."""

    def wrapper(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(*args, batches)
        release_memory()

    return wrapper


def rebatch(
    batches: Batches, target_size: int, column: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks of about ``target_size`` rows, or bytes or elements of ``column`` if given.

    Rows are never split. If ``column`` is an integer column, its values are used as the row sizes.
    """
    buffer, remaining = [], target_size
    for batch in batches:
        release_memory()
        row_offsets = offsets(
            _row_sizes(batch[column]) if column else np.ones(len(batch), int)
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(row_offsets, row_offsets[start] + remaining)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining -= row_offsets[stop] - row_offsets[start]
            start = stop
            if remaining <= 0:
                remaining = target_size
                yield _flush_buffer(buffer)
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and clear the buffer, so that only the consumer references the result."""
    block = pa.concat_batches(buffer)
    buffer.clear()
    return block


def _row_sizes(values: pa.Array) -> np.ndarray:
    if not pa.types.is_integer(values.type):
        values = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
    return values.fill_null(0).to_numpy() + _ROW_OVERHEAD


def runs(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. The input must be sorted by that column.

    With many small groups, this is much cheaper than one ``applyInArrow`` call per group.
    """
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        ):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, stop - start))
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given consecutive segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - offsets(lengths)[segment_ids]


def split_words(
    texts: pa.StringArray, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts and return all words in order, dictionary-encoded, with the ``offsets`` of each text's words.

    Text is split before each of the ASCII ``separators`` that does not follow whitespace. Words therefore keep their
    leading whitespace, and concatenating them reproduces the text exactly. Null or empty text has no words.
    """
    texts = texts.cast(pa.string()).fill_null("")
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    is_word_start = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_word_start[1:-1] |= data[1:] == separator
    for chunk_start in range(0, len(data), _BYTES_PER_STEP):
        candidates = chunk_start + np.flatnonzero(
            is_word_start[chunk_start : chunk_start + _BYTES_PER_STEP]
        )
        is_word_start[
            candidates[
                _WHITESPACE_SUFFIX_TABLE[data[candidates - 2], data[candidates - 1]]
            ]
        ] = False
    is_word_start[text_offsets] = True

    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as one binary value, which is much cheaper for Spark to transfer than an array."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    rows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(row_bytes), len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def from_binary(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_binary`` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)
