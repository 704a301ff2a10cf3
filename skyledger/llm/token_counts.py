"""Count tokens for a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds the pieces that occur in a word. The Viterbi algorithm then tracks, for each position,
the score and piece count of the best path ending there, so no backtracking is needed.
"""

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache, partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import Batches, rebatch, offsets, split_words
from skyledger.llm.tables import select_id_and_text, read_tokenizer_file

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for unknown characters.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 1 << 18


class PieceCounter:
    """Counts the pieces in the best segmentation, following the SentencePiece and ``tokenizers`` unigram models.

    Ties go to the path whose last piece starts earliest. An out-of-vocabulary character may be treated as unknown.
    With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        """Return the number of pieces in a normalised text."""
        # Matches are ordered by end position, longest first, so only a strictly better path replaces an earlier one.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown_matches = (
                (pos, self._unknown)
                for pos, char in enumerate(text)
                if char not in self._alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(text)
        piece_counts = [0] * (len(text) + 1)
        unknown_end = None
        for last_pos, (length, score, in_vocab) in matches:
            end = last_pos + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if in_vocab:
                    piece_counts[end] = piece_counts[end - length] + 1
                elif self._byte_fallback:
                    piece_counts[end] = piece_counts[last_pos] + len(
                        text[last_pos].encode()
                    )
                else:
                    piece_counts[end], unknown_end = (
                        piece_counts[last_pos] + (unknown_end != last_pos),
                        end,
                    )
        return piece_counts[-1]


def _piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each non-reserved piece to its score, replacing space markers with plain spaces."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    )
    return {
        model.id_to_piece(piece_id).replace(_SPACE, " "): model.get_score(piece_id)
        for piece_id in piece_ids
    }


def _count_batch_tokens(
    definition: bytes, scores: dict[str, float], batches: Batches
) -> Iterator[pa.RecordBatch]:
    model = cached_count = None
    # Words can be counted independently unless a piece crosses a word boundary.
    separators = (
        b" "
        if " " in scores and not any(" " in piece.lstrip(" ") for piece in scores)
        else b""
    )
    for batch in rebatch(batches, 8 << 20, "text"):
        if model is None:
            model = SentencePieceProcessor(model_proto=definition)
            counter = PieceCounter(
                scores, byte_fallback=model.is_byte(model.piece_to_id("<0x00>"))
            )
            cached_count = lru_cache(_WORD_CACHE_SIZE)(counter.count)
        texts = [
            model.normalize(text or "").replace(_SPACE, " ")
            for text in batch["text"].to_pylist()
        ]
        words, bounds = split_words(pa.array(texts, pa.string()), separators)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                cached_count(word) if len(word) < 64 else counter.count(word)
                for word in unique_words
            ],
            np.int64,
        )
        totals = np.diff(offsets(counts[words.indices.to_numpy()])[bounds])
        yield pa.record_batch({"id": batch["id"], "n_tokens": totals})


def count_tokens(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and ``n_tokens``, the length of the best unigram segmentation of its full text.

    ``model_path`` points to a SentencePiece file, which provides the normalisation, pieces and scores. It is always
    interpreted as a unigram model, so counts for a BPE file do not follow its merge rules. Scores are summed in
    double precision, as in ``tokenizers``. No shuffle is required.

    Null or empty text has 0 tokens, and special tokens are treated as ordinary text. Every row is returned, including
    those with null or duplicate ids. Other columns are ignored.
    """
    definition = read_tokenizer_file(model_path)
    scores = _piece_scores(SentencePieceProcessor(model_proto=definition))
    texts = select_id_and_text(docs, id_col, text_col)
    counts = texts.mapInArrow(
        partial(_count_batch_tokens, definition, scores), "id long, n_tokens long"
    )
    return counts.withColumnRenamed("id", id_col)
