"""Tests for token encoding, decoding, counting and sequence packing, compared with reference tokenizers."""

import hashlib
import itertools
import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from skyledger.llm import bpe, packing, queries
from skyledger.llm.batches import rebatch, split_words
from skyledger.llm.token_counts import PieceCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_words,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    group_rows,
    get_physical_plan,
    read_sample_rows,
    to_sorted_tuples,
)

LONG_TEXT = " ".join(generate_words(random.Random(0), 40_000, "abcdeé"))


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        *"ab.'1<É́ \n\t\r",
        " ",
        " ",
        "  ",
        "the",
        "ing",
        "'s",
        "𝔘",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_counts(texts: list[str | None]) -> list[int]:
    """Count tokens with a ``tokenizers`` unigram model on the same vocabulary, encoding each text unsplit."""
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    # The first 259 pieces are special and byte tokens, which must not match input text.
    vocabulary = [
        (model.id_to_piece(n), model.get_score(n) if n >= 259 else -1e9)
        for n in range(len(model))
    ]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    return [len(tokenizer.encode(model.normalize(text or "")).ids) for text in texts]


def sequence_sizes(packed_rows: list[dict], capacity: int) -> list[int]:
    """Return the size of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    sizes = []
    for pieces in group_rows(packed_rows, "sequence_id").values():
        pieces.sort(key=lambda piece: (piece["offset"], piece["length"] or 0))
        offsets = list(
            itertools.accumulate((piece["length"] or 0 for piece in pieces), initial=0)
        )
        assert [piece["offset"] for piece in pieces] == offsets[:-1] and offsets[
            -1
        ] <= capacity
        sizes.append(offsets[-1])
    return sizes


def make_pieces_df(spark, lengths: list[int]):
    columns = {
        "doc_id": range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
    }
    return spark.createDataFrame(pa.table(columns))


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text(" \n aé")), st.integers(1, 60))
def test_rebatch_and_split_words_are_lossless(texts, limit):
    batch = pa.record_batch({"text": pa.array(["before", *texts], pa.string())})
    rebuilt = []
    for block in rebatch([batch.slice(1, 2), batch.slice(3)], limit, "text"):
        words, offsets = split_words(block["text"], b" \n")
        rebuilt += [
            "".join(words[start:stop].to_pylist())
            for start, stop in itertools.pairwise(offsets)
        ]
    assert rebuilt == [text or "" for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *generate_random_texts(300)]
    doc_ids = [None, 1, 2, 3, 4, 4, *range(6, len(texts))]
    tokenizer = load_reference_tokenizer(name)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    tokens_df = bpe.encode(
        with_clashing_columns(documents(spark, texts, doc_ids)), name, block_bytes=2000
    )
    result_df = bpe.decode(
        tokens_df.withColumn("kept_ids", tokens_df.ids).withColumn(
            "text", tokens_df.doc_id
        ),
        name,
    )
    expected_texts = [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert_same_rows(result_df, zip(doc_ids, expected_ids, expected_texts))


def test_round_trip_digests_match_reference_on_sample(spark, sample):
    tokenizer = load_reference_tokenizer(queries.BPE_TOKENIZER)
    expected = []
    for row in read_sample_rows(sample, "documents"):
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample), expected)


def test_encode_shuffles_only_words_and_token_ids(spark):
    tokens_df = bpe.encode(documents(spark, [None, ""]), queries.BPE_TOKENIZER)
    assert get_physical_plan(tokens_df).count(") Exchange") == 2
    assert to_sorted_tuples(tokens_df) == [(0, []), (1, [])]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    docs_df = spark.sql("SELECT 0L AS doc_id, string(X'61FF62') AS text")
    token_ids = (
        load_reference_tokenizer(queries.BPE_TOKENIZER)
        .encode("a\ufffdb", add_special_tokens=False)
        .ids
    )
    assert to_sorted_tuples(bpe.encode(docs_df, queries.BPE_TOKENIZER)) == [
        (0, token_ids)
    ]
    assert to_sorted_tuples(count_tokens(docs_df, queries.PIECE_MODEL)) == [
        (0, *reference_token_counts(["a\ufffdb"]))
    ]


def test_decoding_skips_null_and_unknown_ids(spark):
    tokens_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [0, None, 999_999, -1, 1])],
        "doc_id long, ids array<long>",
    )
    assert to_sorted_tuples(bpe.decode(tokens_df, queries.BPE_TOKENIZER)) == [
        (0, ""),
        (1, ""),
        (2, '! "'),
    ]


def test_rejects_tokenizer_that_crosses_word_boundaries(spark, tmp_path):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prepending.json"))
    with pytest.raises(ValueError, match="across white space"):
        bpe.encode(documents(spark, ["a b"]), str(tmp_path / "prepending.json"))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_token_counts_match_unigram_reference_on_tied_paths(byte_fallback):
    rng = random.Random(2)
    for _ in range(60):
        # Scores proportional to piece length create many ties between paths with different token counts.
        pieces = {"".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(12)}
        scores = {
            piece: -float(len(piece) + rng.randint(0, 1)) for piece in sorted(pieces)
        }
        vocabulary = [
            ("<unk>", 0.0),
            *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
            *scores.items(),
        ]
        tokenizer = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback))
        counter = PieceCounter(scores, byte_fallback)
        for text in ("".join(rng.choices("aabbé?", k=length)) for length in range(30)):
            assert counter.count(text) == len(tokenizer.encode(text).ids)


def test_token_counts_match_unigram_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *generate_random_texts(1000)]
    doc_ids = [None, 1, 2, 3, 4, 4, *range(6, len(texts))]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, texts, doc_ids)), queries.PIECE_MODEL
    )
    assert_same_rows(counts_df, zip(doc_ids, reference_token_counts(texts)))
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_counts_match_unigram_reference_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    assert_same_rows(
        queries.unigram_token_counts(spark, sample),
        zip(texts, reference_token_counts(list(texts.values()))),
    )


def test_token_counts_match_sentencepiece_on_sample(spark, sample, tmp_path):
    # The model file scores spaces at -1e9, so SentencePiece's float32 arithmetic rounds away all other scores.
    model_bytes = Path(tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    model_bytes = model_bytes.replace(
        np.float32(-1e9).tobytes(), np.float32(-32_000).tobytes()
    )
    # The appended bytes set the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(model_bytes + b"\x12\x02\x18\x01")
    tokenizer = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    expected = [
        (row["doc_id"], len(tokenizer.encode(row["text"])))
        for row in read_sample_rows(sample, "documents")
    ]
    assert_same_rows(
        queries.unigram_token_counts(spark, sample, str(tmp_path / "unigram.model")),
        expected,
    )


@settings(database=None)
@given(st.lists(st.integers(0, 20)))
def test_best_fit_assigns_each_item_to_tightest_bin(sizes):
    free_space = []
    for size, bin_idx in zip(sizes, packing.best_fit(sizes, 20)):
        if feasible_capacities := [
            capacity for capacity in free_space if capacity >= size
        ]:
            assert free_space[bin_idx] == min(feasible_capacities)
        else:
            assert bin_idx == len(free_space)
            free_space.append(20)
        free_space[bin_idx] -= size


def test_sample_is_chunked_correctly_and_packed_near_optimally(spark, sample):
    tokenizer = load_reference_tokenizer(queries.BPE_TOKENIZER)
    expected = []
    for row in read_sample_rows(sample, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    row["doc_id"],
                    piece_idx,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_table = queries.packed_sequences(spark, sample).toArrow()
    assert_same_rows(packed_table.drop_columns(["sequence_id", "offset"]), expected)
    sizes = sequence_sizes(packed_table.to_pylist(), 2048)
    assert len(sizes) <= 1.005 * math.ceil(sum(sizes) / 2048)


def test_tree_packing_merges_underfilled_leaf_bins(spark):
    packed_df = packing.pack_pieces(
        make_pieces_df(spark, [3] * 120), 400, node_items=16, fan_in=2
    )
    assert sequence_sizes(packed_df.toArrow().to_pylist(), 400) == [360]


def test_multilevel_packing_preserves_pieces_and_is_independent_of_partitioning(spark):
    lengths = [*random.Random(3).choices(range(1, 101), k=1500), *[60] * 300]
    results = []
    for pieces_df in (
        make_pieces_df(spark, lengths),
        make_pieces_df(spark, lengths).repartition(7),
    ):
        packed_rows = (
            packing.pack_pieces(pieces_df, 100, node_items=300, fan_in=3)
            .toArrow()
            .to_pylist()
        )
        assert sorted(piece["doc_id"] for piece in packed_rows) == list(range(1800))
        assert len(sequence_sizes(packed_rows, 100)) <= 1.02 * max(
            packing.best_fit(sorted(lengths, reverse=True), 100)
        )
        results.append(
            {
                frozenset(row["doc_id"] for row in rows)
                for rows in group_rows(packed_rows, "sequence_id").values()
            }
        )
    assert results[0] == results[1]


def test_edge_case_documents_are_packed_and_assembled(spark):
    rows = [
        (None, [5]),
        (1, None),
        (2, []),
        (3, [1, 2, 3]),
        (3, [1, 2, 3]),
        (4, [1, 2, 3, 4]),
        (5, list(range(1, 10))),
    ]
    tokens_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    pieces_df = packing.split_into_pieces(tokens_df, 4, end_id=0)
    assert to_sorted_tuples(pieces_df.filter("doc_id = 1")) == [(1, 0, 0, 1, [0])]
    assert to_sorted_tuples(pieces_df.filter("doc_id = 4")) == [
        (4, 0, 0, 4, [1, 2, 3, 4]),
        (4, 1, 4, 1, [0]),
    ]
    assert (
        packing.split_into_pieces(tokens_df, 4).filter("doc_id IN (1, 2)").count() == 0
    )
    packed_df = packing.pack_pieces(with_clashing_columns(pieces_df), 4)
    assert_same_rows(packed_df.select(pieces_df.columns), pieces_df)
    sequences = [
        ids for _, ids, _ in to_sorted_tuples(packing.assemble_sequences(packed_df))
    ]
    assert sorted(map(len, sequences)) == [3, 4, 4, 4, 4, 4, 4]
    assert sorted(itertools.chain(*sequences)) == sorted(
        token for _, ids in rows for token in [*(ids or []), 0]
    )


def test_packing_treats_null_length_as_zero_and_rejects_oversized_pieces(spark):
    assert sequence_sizes(
        packing.pack_pieces(make_pieces_df(spark, [None, 4]), 4).toArrow().to_pylist(),
        4,
    ) == [4]
    with pytest.raises(ValueError, match="outside 0 to 4"):
        packing.pack_pieces(make_pieces_df(spark, [5]), 4)


def test_empty_input_returns_empty_results(spark):
    tokens_df = bpe.encode(documents(spark, []), queries.BPE_TOKENIZER)
    assert bpe.decode(tokens_df, queries.BPE_TOKENIZER).count() == 0
    assert (
        packing.pack_pieces(packing.split_into_pieces(tokens_df, 8, 0), 8).count() == 0
    )
    assert count_tokens(documents(spark, []), queries.PIECE_MODEL).count() == 0


def test_rebatch_splits_by_size_column():
    batch = pa.record_batch({"size": pa.array([500, 500, None, 2000, 1], pa.int32())})
    assert [block["size"].to_pylist() for block in rebatch([batch], 1000, "size")] == [
        [500, 500],
        [None, 2000],
        [1],
    ]


def test_encode_preserves_word_order_when_block_is_split_into_chunks(spark):
    rng = random.Random(2)
    # Each text has its own vocabulary, so each chunk of a block assigns different word indices.
    texts = [
        " ".join(rng.choices(["the", *generate_words(rng, 50, "abcdeé")], k=60_000))
        for _ in range(9)
    ]
    texts[3:3] = [None, ""]
    assert sum(len(text or "") for text in texts) > 2 << 20
    tokens_df = bpe.encode(
        documents(spark, texts).coalesce(1), queries.BPE_TOKENIZER, block_bytes=2 << 20
    )
    tokenizer = load_reference_tokenizer(queries.BPE_TOKENIZER)
    expected = [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    assert tokens_df.toArrow().sort_by("doc_id")["ids"].to_pylist() == expected


@pytest.mark.parametrize("name", [queries.BPE_TOKENIZER, "byte_bpe_50k.json"])
def test_encode_handles_words_resembling_the_word_separator(spark, name):
    texts = [
        "a ~ b",
        "~",
        " ~ ~",
        "x~ ~~ y\n~ z~",
        "end ~\xa0",
        "last \n",
        *generate_random_texts(2000),
    ]
    expected = [
        enc.ids
        for enc in load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        bpe.encode(documents(spark, texts), name)
        .toArrow()
        .sort_by("doc_id")["ids"]
        .to_pylist()
        == expected
    )
