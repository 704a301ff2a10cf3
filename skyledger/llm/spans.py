"""Find and replace text spans using only built-in functions, row by row and in near-linear time."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

# Number of context characters captured on each side of a match.
CONTEXT_CHARS = 48

_SCAN_BLOCK_SIZE = 256
_TEXT_CHUNK_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it for every use in a lambda."""
    return transform(array(value), body)[0]


def any_word_pattern(words: str) -> str:
    """Build a case-insensitive regex that matches any of the given words when not adjacent to another letter."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array, with an initial value of 0.

    The array is processed in blocks because every append copies the accumulator.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(items, array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(0), size(items), lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(items, start + 1, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        prefixes = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def _locate_matches(matches: Column, gaps: Column) -> Column:
    """Build span structs from the matched strings and the text before, between and after them."""

    def build_span(end: Column, index: Column) -> Column:
        return struct(
            (end - length(matches[index])).alias("start"),
            end.alias("end"),
            matches[index].alias("value"),
            substring(
                concat_ws("", get(matches, index - 1), gaps[index]),
                -CONTEXT_CHARS,
                CONTEXT_CHARS,
            ).alias("before"),
            substring(
                concat_ws("", gaps[index + 1], get(matches, index + 1)),
                1,
                CONTEXT_CHARS,
            ).alias("after"),
        )

    segment_lengths = transform(
        matches, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(prefix_scan(segment_lengths, operator.add), build_span)


def find_match_spans(text: Column, pattern: str, prefilter: str = "") -> Column:
    """Return spans for the leftmost non-overlapping matches of ``pattern``, or an empty array for null text.

    Each has ``start`` and ``end`` (zero-based code point offsets, end exclusive), its ``value``, and the context
    ``before`` and ``after`` it. ``pattern`` must not match the empty string. Texts that do not match the cheaper
    ``prefilter`` regex are assumed to have no matches and are skipped.
    """

    def to_spans(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: _locate_matches(matches, gaps)),
        )

    matches = when(text.rlike(prefilter), regexp_extract_all(text, lit(pattern), 0))
    return coalesce(let(matches, to_spans), array())


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``.

    Spans must be sorted by ``start``. Overlapping spans are merged and use the first span's replacement.
    """

    def slice_text(chunks: Column, start: Column, stop: Column) -> Column:
        first_chunk = floor(start / _TEXT_CHUNK_SIZE)
        last_chunk = floor(stop / _TEXT_CHUNK_SIZE)
        chunk_text = array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return substring(chunk_text, start % _TEXT_CHUNK_SIZE + 1, stop - start)

    def rebuild_text(sorted_spans: Column, chunks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(chunks, prev_end, span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        # `substring` scans from the start of the string, so apply it to chunks rather than the full text.
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_TEXT_CHUNK_SIZE}}}+"), 0)
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        replaced_text = let(
            chunks,
            lambda parts: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, parts, ends)
            ),
        )
        return when(size(sorted_spans) > 0, replaced_text).otherwise(text)

    return let(spans, apply_replacements)
