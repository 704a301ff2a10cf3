"""Byte-pair encoding using a sharded word lookup table, and decoding using a vocabulary lookup table.

Words repeat heavily in a corpus, so each distinct word is encoded only once:

1. Texts are grouped into blocks and split into words. Each block stores its distinct words and the dictionary index
   of the word at each position.
2. The distinct words of all blocks are shuffled to the shards of the word table, where each is encoded once.
3. The token ids are shuffled back to their blocks and joined to the positions.

Positions make up most of the data, so they are bucketed by block and never shuffled. Each word is shuffled once per
block regardless of its frequency, so there is no hot key.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, struct
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from skyledger.llm.batches import (
    Batches,
    rebatch,
    offsets,
    split_words,
    with_memory_cleanup,
)
from skyledger.llm.tables import (
    bucket_count,
    select_id_and_text,
    limit_arrow_batches,
    read_bucketed,
    read_tokenizer_file,
    write_bucketed,
)
from skyledger.session import new_temp_path

_SEPARATORS = b" \t\r\n"

# Each block is stored as one row of documents and positions, plus one row of words per shard.
_BLOCK_SCHEMA = "block long, documents array<long>, bounds binary, positions binary, shards binary, shard int, words binary"
_BLOCK_FIELDS = {
    "block": pa.int64(),
    "documents": pa.list_(pa.int64()),
    "bounds": pa.binary(),
    "positions": pa.binary(),
    "shards": pa.binary(),
    "shard": pa.int32(),
    "words": pa.binary(),
}

# Multi-megabyte rows need small row groups and a size check after every row. The values are already compressed,
# so a Parquet codec would only copy them into off-heap buffers.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

# A shard's word cache is reset above this size. That costs time, but keeps tasks from running out of memory when
# there are too few shuffle partitions.
_MAX_SHARD_WORDS = 2_000_000

# Splitting uses several times the text size in memory, so blocks are split in chunks and only the words are kept.
_STEP_BYTES = 1 << 20

# Safe as a delimiter because this byte never occurs in UTF-8.
_WORD_DELIMITER = b"\xff"

# The overhead of a tokenizer call is about the cost of encoding a word, so words are batched into one call, each
# followed by a rare marker word.
_WORDS_PER_CALL = 64
_BOUNDARY_MARKER = " ~"

# Synthetic text covering every kind of word boundary, used to check tokenizer compatibility.
_PROBE_TEXT = "It's  one,\ttwo.\r\n\nThree 4 56 \n (é  ü) !\n"


def _load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _require_word_boundaries(tokenizer: Tokenizer) -> None:
    words = split_words(pa.array([_PROBE_TEXT]), _SEPARATORS)[0].to_pylist()
    per_word_ids = [
        token_id
        for word in words
        for token_id in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    crosses_boundary = any(
        token.rstrip or len(f"{token.content.lstrip()}.".split()) > 1
        for token in added_tokens
    )
    if (
        crosses_boundary
        or per_word_ids != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            "This tokenizer looks across white space, so its words cannot be encoded one by one."
        )


def _compress_uint32(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (all first bytes, then all second bytes, and so on) and compress them with zstd."""
    return zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(packed: pa.BinaryScalar) -> np.ndarray:
    frame = memoryview(packed.as_buffer())
    value_bytes = np.empty((zstandard.frame_content_size(frame) // 4, 4), np.uint8)
    with zstandard.ZstdDecompressor().stream_reader(frame) as reader:
        for byte_plane in value_bytes.T:
            byte_plane[:] = np.frombuffer(reader.read(len(byte_plane)), np.uint8)
    return value_bytes.reshape(-1).view("<u4")


def _pretokenize(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each text with its ``size`` in bytes and its dictionary-encoded ``words``."""
    words, doc_offsets = split_words(docs["text"], _SEPARATORS)
    words_by_doc = pa.ListArray.from_arrays(doc_offsets, words)
    return pa.record_batch(
        {
            "id": docs["id"],
            "size": pc.binary_length(docs["text"]),
            "words": words_by_doc,
        }
    )


def _serialize_block(
    number: int, block: pa.RecordBatch, shard_count: int
) -> pa.RecordBatch:
    words = block["words"].values
    doc_offsets = block["words"].offsets.to_numpy()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    shard_ids = (
        np.fromiter(map(zlib.crc32, distinct_words), np.uint32, len(distinct_words))
        % shard_count
    )
    layout = {
        "bounds": _compress_uint32(doc_offsets),
        "positions": _compress_uint32(words.indices.to_numpy()),
        "shards": _compress_uint32(shard_ids),
    }
    rows = [{"block": number, "documents": block["id"].to_pylist(), **layout}]

    distinct_words = distinct_words[np.argsort(shard_ids, kind="stable")]
    used_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
    for shard, (start, stop) in zip(
        used_shards.tolist(), pairwise(offsets(shard_sizes)), strict=True
    ):
        compressed_words = zstandard.compress(
            _WORD_DELIMITER.join(distinct_words[start:stop])
        )
        rows.append({"block": number, "shard": shard, "words": compressed_words})
    return pa.RecordBatch.from_pylist(rows, pa.schema(_BLOCK_FIELDS))


def _split_into_blocks(
    shard_count: int, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = map(_pretokenize, rebatch(batches, min(block_bytes, _STEP_BYTES), "text"))
    block_ids = count(TaskContext.get().partitionId() << 32)
    # Concatenating chunks into a block also unifies their dictionaries.
    return map(
        _serialize_block,
        block_ids,
        rebatch(chunks, block_bytes, "size"),
        repeat(shard_count),
    )


def _encode_individually(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode words as one string and split on the marker token, falling back to per-word encoding if ambiguous."""
    marker, ids = _encode_individually(
        tokenizer, [_BOUNDARY_MARKER, _BOUNDARY_MARKER.join(words) + _BOUNDARY_MARKER]
    )
    marker_offsets = (
        4
        * np.flatnonzero(
            np.frombuffer(ids, "<u4") == int.from_bytes(marker[:4], "little")
        )
    ).tolist()
    if len(marker) != 4 or len(marker_offsets) != len(words):
        return _encode_individually(tokenizer, words)
    return [
        ids[prev_end + 4 : end] for prev_end, end in pairwise([-4, *marker_offsets])
    ]


def _encode_words(
    tokenizer: Tokenizer, words: list[bytes]
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each word with its token ids.

    Words that contain the marker, or that start or end a text and could merge with it, are encoded individually.
    """
    batchable = []
    standalone = []
    separators = _SEPARATORS.decode()
    marker_char = _BOUNDARY_MARKER.strip()
    for word in map(bytes.decode, words):
        (
            batchable
            if word[0] in separators
            and not word[-1].isspace()
            and marker_char not in word
            else standalone
        ).append(word)
    for group, encoder in (
        (batchable, _encode_concatenated),
        (standalone, _encode_individually),
    ):
        for start in range(0, len(group), _WORDS_PER_CALL):
            chunk = group[start : start + _WORDS_PER_CALL]
            yield from zip(
                map(str.encode, chunk), encoder(tokenizer, chunk), strict=True
            )


def _lookup_token_ids(definition: bytes, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Look up token ids for word lists sorted by shard, using a lazily populated per-shard cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, cache, current_shard = None, {}, None
    for batch in rebatch(batches, 1 << 22, "words"):
        tokenizer = tokenizer or _load_tokenizer(definition)
        results = []
        for shard, compressed_words in zip(
            batch["shard"].to_pylist(), batch["words"].to_pylist(), strict=True
        ):
            if shard != current_shard or len(cache) > _MAX_SHARD_WORDS:
                cache, current_shard = {}, shard
            words = zstandard.decompress(compressed_words).split(_WORD_DELIMITER)
            cache.update(
                _encode_words(tokenizer, [word for word in words if word not in cache])
            )
            encoded_words = [cache[word] for word in words]
            token_counts = (
                np.fromiter(map(len, encoded_words), np.uint32, len(encoded_words)) // 4
            )
            results.append(
                {
                    "counts": _compress_uint32(token_counts),
                    "ids": _compress_uint32(
                        np.frombuffer(b"".join(encoded_words), "<u4")
                    ),
                }
            )
        results = pa.RecordBatch.from_pylist(results)
        yield pa.record_batch(
            [batch["block"], batch["shard"], *results.columns],
            ["block", "shard", "counts", "ids"],
        )


def _ids_by_word(lookup_results: pa.StructArray, shard_ids: np.ndarray) -> pa.ListArray:
    """Merge per-shard lookup results into the token ids of each distinct word in a block, in dictionary order."""
    lookup_results = lookup_results.sort(by="shard")
    token_counts, ids = (
        np.concatenate(
            [shard_ids[:0], *map(_decompress_uint32, lookup_results.field(name))]
        )
        for name in ("counts", "ids")
    )
    ids_in_shard_order = pa.ListArray.from_arrays(
        offsets(token_counts), ids.view("<i4")
    )
    return ids_in_shard_order.take(np.argsort(np.argsort(shard_ids, kind="stable")))


def _join_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids_by_word = _ids_by_word(
        block["answers"].flatten(), _decompress_uint32(block["shards"][0])
    )
    positions = pa.ListArray.from_arrays(
        _decompress_uint32(block["bounds"][0]),
        _decompress_uint32(block["positions"][0]),
    )
    documents = pa.record_batch(
        {"id": block["documents"].flatten(), "words": positions}
    )
    for chunk in rebatch([documents], 1 << 17, "words"):
        ids_by_position = ids_by_word.take(chunk["words"].values)
        ids = pa.ListArray.from_arrays(
            ids_by_position.offsets.take(chunk["words"].offsets), ids_by_position.values
        )
        yield pa.record_batch({"id": chunk["id"], "ids": ids})


def _join_by_position(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from _join_block(batch.slice(row_index, 1))


def encode(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, matching the ``tokenizers`` library's output.

    ``tokenizer`` is the path to a tokenizer JSON file. Its tokens must not span a word and the whitespace that
    follows it. No special tokens, truncation or padding are applied. The word table has one shard per shuffle
    partition, and each task holds either one shard's distinct words or about ``block_bytes`` of text in memory.
    Sets the session's Arrow batch size to 2 MB unless it is already configured.

    Null or empty text yields no token ids. A text is never split across blocks, regardless of length. All rows are
    returned, including those with null or duplicate ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_file(tokenizer)
    _require_word_boundaries(_load_tokenizer(definition))
    limit_arrow_batches(spark)
    temp_path = new_temp_path(spark)
    shard_count = bucket_count(spark)
    blocks = select_id_and_text(docs, id_col, text_col).mapInArrow(
        with_memory_cleanup(_split_into_blocks, shard_count, block_bytes), _BLOCK_SCHEMA
    )
    write_bucketed(blocks, temp_path, "block", shard_count, **_LARGE_ROW_WRITE_OPTIONS)

    lookup_results = (
        spark.read.schema("block long, shard int, words binary")
        .parquet(temp_path)
        .filter("shard IS NOT NULL")
        .repartition(shard_count, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            with_memory_cleanup(_lookup_token_ids, definition),
            "block long, shard int, counts binary, ids binary",
        )
        .groupBy("block")
        .agg(collect_list(struct("shard", "counts", "ids")).alias("answers"))
    )
    layouts = (
        read_bucketed(spark, temp_path, _BLOCK_SCHEMA, "block", shard_count)
        .filter("shard IS NULL")
        .drop("shard", "words")
    )
    joined = layouts.join(lookup_results.hint("merge"), "block", "left")
    return joined.mapInArrow(
        with_memory_cleanup(_join_by_position), "id long, ids array<int>"
    ).withColumnRenamed("id", id_col)


def _decode(
    pieces: pa.RecordBatch,
    decoder: Decoder | None,
    ids_col: str,
    text_col: str,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, 1 << 19, ids_col):
        ids = block[ids_col].flatten()
        tokens = pieces["piece"].take(
            pc.index_in(ids, value_set=pieces["id"].cast(ids.type))
        )
        row_offsets = offsets(
            pc.list_value_length(block[ids_col]).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            row_offsets = offsets(np.asarray(tokens.is_valid()))[row_offsets]
            tokens = tokens.drop_null()
        tokens_by_row = pa.ListArray.from_arrays(row_offsets, tokens)
        texts = (
            pa.array(map(decoder.decode, tokens_by_row.to_pylist()))
            if decoder
            else pc.binary_join(tokens_by_row, " ")
        )
        yield block.append_column(text_col, texts).remove_column(
            block.schema.get_field_index(ids_col)
        )


def decode(
    df: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Replace a column of token ids with the decoded text, including special tokens. Other columns are preserved.

    Ids are looked up in the vocabulary within each task, which preserves their order and avoids a shuffle. The
    tokenizer's decoder then combines the tokens; without a decoder they are joined with spaces. Null and unknown
    ids are skipped, and a null or empty list yields an empty string. An existing ``text_col`` is overwritten.
    """
    df = df if text_col == ids_col else df.drop(text_col)
    schema = df.drop(ids_col).withColumn(text_col, lit(None).cast("string")).schema
    loaded_tokenizer = _load_tokenizer(read_tokenizer_file(tokenizer))
    vocabulary = loaded_tokenizer.get_vocab()
    pieces = pa.record_batch(
        {"id": list(vocabulary.values()), "piece": list(vocabulary)}
    )
    return df.mapInArrow(
        with_memory_cleanup(
            _decode, pieces, loaded_tokenizer.decoder, ids_col, text_col
        ),
        schema,
    )
