"""Weighted word shingles and DartMinHash signatures, computed for a batch of texts within a task.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each shingle's hash seeds a deterministic
set of pseudorandom points, called darts, in a weight-by-time plane. A dart hits a text if it lies below the text's
weight for that shingle. Each dart maps to one signature coordinate, which stores its earliest hit. The probability
that two texts match on a coordinate then equals their weighted Jaccard similarity. A signature of ``k`` coordinates
needs about ``k ln k`` darts and one pass over the shingles, whereas classic MinHash needs ``k`` hashes per shingle.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.batches import segment_indices, offsets

# Increment and multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# CDF of the Poisson distribution with mean 1, scaled to 64 bits. Used to sample the number of darts in a region.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)

# 64-bit dart layout, from high to low: 12 bits of coordinate, 12 of height and 40 of time within the region.
_TIME_BITS, _HEIGHT_BITS = 40, 12
MAX_COORDINATES = 1 << 12

# Maximum number of elements in one factor of a similarity matrix product.
_MAX_PRODUCT_CELLS = 1 << 21


class ShingleBags(NamedTuple):
    """Flat arrays of each text's distinct ``shingles`` and their ``counts``, with per-text offsets in ``bounds``."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _random_values(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's SplitMix64 sequence."""
    mixed = seeds + (indices.astype(np.uint64) + 1) * _SPLITMIX_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def weight(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency ``1 + ln(count)``, so that repeated shingles do not dominate a text."""
    return 1 + np.log(counts)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash and count every n-gram of ``width`` lower-cased words. A shorter or empty text produces a single shingle."""
    tokenized = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    words = tokenized.flatten().dictionary_encode()
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]
    is_word = hashes != xxhash.xxh3_64_intdigest(b"")
    word_counts = np.diff(
        offsets(is_word)[offsets(tokenized.value_lengths().to_numpy())]
    )

    # Zero-pad the end of each text so that shingles do not cross text boundaries.
    starts = offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    text_idx, position = segment_indices(word_counts)
    padded[starts[text_idx] + position] = hashes[is_word]
    sizes = np.maximum(word_counts - width + 1, 1)
    text_idx, position = segment_indices(sizes)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for word_idx in range(width):
        rolling_hashes = (
            rolling_hashes * _SPLITMIX_GAMMA
            + padded[word_idx : word_idx + len(rolling_hashes)]
        )
    shingles = rolling_hashes[starts[text_idx] + position]

    for start, stop in pairwise(offsets(sizes).tolist()):
        shingles[start:stop].sort()
    first_idx = np.flatnonzero((position == 0) | (shingles != np.roll(shingles, 1)))
    return ShingleBags(
        shingles[first_idx],
        np.diff(first_idx, append=len(shingles)),
        np.searchsorted(first_idx, offsets(sizes)),
    )


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Return each text's signature: the fingerprint of the earliest dart on each of ``size`` coordinates."""
    num_texts = len(bags.bounds) - 1
    weights = weight(bags.counts)
    # A region spans one unit of weight by one unit of time; a strip contains all regions for one unit of weight.
    shingle_idx, level = segment_indices(np.ceil(weights).astype(np.int64))
    strip_seeds = _random_values(bags.shingles[shingle_idx], level)
    heights = np.ceil(
        np.minimum(weights[shingle_idx] - level, 1) * (1 << _HEIGHT_BITS)
    ).astype(np.uint64)
    text_idx = segment_indices(np.diff(bags.bounds))[0][shingle_idx]
    # One time span fills every coordinate for most texts. The rest get additional passes until theirs are filled.
    time_spans = np.ceil(
        size * (math.log(size) + 2) / np.add.reduceat(weights, bags.bounds[:-1])
    ).astype(np.int64)

    sentinel = np.iinfo(np.uint64).max
    min_times = np.full(num_texts * size, sentinel, np.uint64)
    passes = 0
    while len(strip_seeds):
        strip_idx, time_step = segment_indices(time_spans[text_idx])
        time_step += passes * time_spans[text_idx][strip_idx]
        region_seeds = _random_values(strip_seeds[strip_idx], time_step)
        region_idx, dart_idx = segment_indices(
            np.searchsorted(_POISSON_THRESHOLDS, region_seeds)
        )
        darts = _random_values(region_seeds[region_idx], dart_idx)
        strip_idx = strip_idx[region_idx]
        is_hit = (darts >> _TIME_BITS) & ((1 << _HEIGHT_BITS) - 1) < heights[strip_idx]
        coordinates = (
            text_idx[strip_idx] * size
            + (darts >> (_TIME_BITS + _HEIGHT_BITS)).astype(np.int64) % size
        )
        times = (time_step[region_idx].astype(np.uint64) << _TIME_BITS) | (
            darts & ((1 << _TIME_BITS) - 1)
        )
        np.minimum.at(min_times, coordinates, np.where(is_hit, times, sentinel))

        unfilled = (min_times.reshape(num_texts, size) == sentinel).any(axis=1)[
            text_idx
        ]
        strip_seeds = strip_seeds[unfilled]
        heights = heights[unfilled]
        text_idx = text_idx[unfilled]
        passes = passes + 1
    return min_times.reshape(num_texts, size).astype(np.uint32)


def pairwise_overlap_weights(
    text_idx: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the total weight of the elements shared by each pair of texts. The diagonal is not meaningful."""
    order = np.argsort(elements)
    is_duplicate = elements[order][1:] == elements[order][:-1]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    order = order[is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    overlap = np.zeros((num_texts, num_texts))
    chunk_size = max(1, _MAX_PRODUCT_CELLS // num_texts)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        factor = np.zeros((num_texts, columns[chunk][-1] - start + 1))
        factor[text_idx[order[chunk]], columns[chunk] - start] = np.sqrt(
            weights[order[chunk]]
        )
        overlap += factor @ factor.T
    return overlap


def pairwise_weighted_jaccard(bags: ShingleBags) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of each pair of texts. The diagonal is not meaningful."""
    # The minimum of two weights equals the sum of the weight increments of the occurrences that both texts share.
    shingle_idx, occurrence = segment_indices(bags.counts)
    increments = weight(occurrence + 1) - np.where(
        occurrence > 0, weight(np.maximum(occurrence, 1)), 0
    )
    text_idx = segment_indices(np.diff(bags.bounds))[0][shingle_idx]
    totals = np.bincount(text_idx, increments)
    overlap = pairwise_overlap_weights(
        text_idx,
        _random_values(bags.shingles[shingle_idx], occurrence),
        increments,
        len(totals),
    )
    return overlap / np.maximum(totals[:, None] + totals - overlap, 1)
