"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed character n-grams. A text
is assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010):
each bit's logistic loss is weighted by its classifier's accuracy on that language. Codewords differ in at least half
of their bits, so decoding tolerates a few misclassified bits.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from skyledger.llm.batches import from_binary, release_memory, to_binary
from skyledger.llm.tables import limit_arrow_batches, sanitize_utf8
from skyledger.operators.execution import broadcast_if_small, materialize_as_parquet

UNDETERMINED = "und"

# The model is shipped to every task and takes 64 MiB at this limit.
MAX_LANGUAGES = 256

# Character n-grams up to this length are hashed to 16 bits with an odd multiplier derived from the golden ratio.
_MAX_NGRAM_LENGTH = 4
_NUM_FEATURES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_TEXTS_PER_TASK = 1500
_SNIPPETS_PER_TEXT = 4
_EPOCHS = 2
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` and ``reliability`` have one row per language and ``weights`` has one row per feature. All three have
    one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's classifier margins to language probabilities; the nearest codeword scores highest."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        distance = np.logaddexp(0, -margins) @ (bit_weights * (self.codewords > 0)).T
        distance += np.logaddexp(0, margins) @ (bit_weights * (self.codewords < 0)).T
        # Two codewords differ in about half of their bits, so twice the difference in distance gives the log-odds.
        odds = np.exp(2 * (distance.min(axis=1, keepdims=True) - distance))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 Hadamard codeword per language. For up to five languages, the bits cover every binary split."""
    order = max(16, 1 << (num_languages - 1).bit_length())
    rows = sorted(range(order), key=int.bit_count)[:num_languages]
    codebook = np.unique(
        [
            [1 - 2 * ((row & bit).bit_count() % 2) for bit in range(order)]
            for row in rows
        ],
        axis=1,
    )
    return codebook[:, np.ptp(codebook, axis=0) > 0].astype(np.float32)


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _normalize_to_code_points(text: str | None, letter_mask: np.ndarray) -> np.ndarray:
    """Return the code points of a text's lower-cased words, separated and surrounded by single spaces.

    A text with no letters becomes a single space.
    """
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    is_letter = letter_mask.take(code_points)
    return np.where(is_letter, code_points, np.uint32(32))[
        np.append(True, is_letter[1:] | is_letter[:-1])
    ]


def _extract_features(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: hashed n-gram indices and the square roots of their relative frequencies."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        ngrams.append(hashes >> 16)
    features, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    return features, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _train_classifiers(
    codebook: np.ndarray, languages: list[str], letter_mask: np.ndarray, shard: pa.Table
) -> pa.Table:
    """Train all bit classifiers on one shard with AdaGrad, augmenting it with snippets to handle short texts."""
    shard = shard.sort_by([("turn", "ascending"), ("lang", "ascending")])
    rng, examples = np.random.default_rng(0), []
    for text, lang in zip(shard["text"], shard["lang"].to_pylist(), strict=True):
        code_points = _normalize_to_code_points(text.as_py(), letter_mask)
        spaces = np.flatnonzero(code_points == 32)
        starts = rng.integers(max(1, len(spaces) - 1), size=_SNIPPETS_PER_TEXT)
        stops = np.minimum(
            starts + rng.integers(1, 8, size=_SNIPPETS_PER_TEXT), len(spaces) - 1
        )
        for span in [
            code_points,
            *(
                code_points[spaces[start] : spaces[stop] + 1]
                for start, stop in zip(starts, stops)
            ),
        ]:
            examples.append((languages.index(lang), *_extract_features(span)))

    weights = np.zeros((_NUM_FEATURES, codebook.shape[1]), np.float32)
    grad_sq_sum = np.full_like(weights, 1e-3)
    num_correct = np.ones_like(codebook)
    num_seen = np.full_like(codebook, 2)
    for epoch in range(_EPOCHS):
        for example_idx in rng.permutation(len(examples)):
            lang_idx, features, values = examples[example_idx]
            margins = codebook[lang_idx] * (values @ weights.take(features, 0))
            if epoch == 0:
                # Progressive validation: measure accuracy on each example before training on it.
                num_correct[lang_idx] += margins > 0
                num_seen[lang_idx] += 1
            if margins.min() < 6:
                gradient = np.outer(
                    values, codebook[lang_idx] * (1 - np.tanh(margins / 2)) / 2
                )
                grad_sq_sum[features] += gradient**2
                weights[features] += (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum.take(features, 0))
                )
    params = to_binary(np.vstack([num_correct / num_seen, weights]).T)
    return pa.table({"bit": np.arange(codebook.shape[1]), "fitted": params})


def _average_models(fits: pa.Table) -> pa.Table:
    mean = np.sort(from_binary(fits["fitted"], np.float32), axis=0).mean(
        axis=0, keepdims=True
    )
    return pa.table({"bit": fits["bit"][:1], "fitted": to_binary(mean)})


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample up to ``texts_per_language`` distinct texts per language, ranked by ``turn``.

    A hash-based prefilter ensures that only slightly more texts than that are shuffled.
    """
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn(
        "luck", pmod(xxhash64("text"), lit(1 << 62)) / (1 << 62)
    )
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("luck").alias("texts")
    )
    return (
        labelled.join(broadcast_if_small(text_counts), "lang")
        .filter(col("luck") * col("texts") <= 1.2 * texts_per_language + 30)
        .select("lang", "luck", "text")
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("luck"))
        )
        .filter(col("turn") <= texts_per_language)
    )


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1500,
) -> LanguageModel:
    """Fit a model on a sample of at most ``texts_per_language`` full texts for each language in ``lang_col``.

    Each task trains the classifiers on one shard of the sample, and the weights are then averaged. Rows with a null
    language or no letters are ignored, and duplicate texts count once. No other columns are read.
    """
    texts = labelled.select(
        sanitize_utf8(text_col).alias("text"), sanitize_utf8(lang_col).alias("lang")
    )
    sample = materialize_as_parquet(_sample_per_language(texts, texts_per_language))
    text_counts = dict(
        sample.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages.")
    languages = list(text_counts) or [UNDETERMINED]
    if len(languages) == 1:
        return LanguageModel(
            languages,
            np.ones((1, 1)),
            np.ones((1, 1)),
            np.zeros((_NUM_FEATURES, 1), np.float32),
        )

    codebook = codewords(len(languages))
    num_shards = math.ceil(sum(text_counts.values()) / _TEXTS_PER_TASK)
    # Replicate the first text of each language to every shard so that no shard is missing a rare language.
    shard_id = explode(
        expr(f"IF(turn = 1, sequence(0, {num_shards - 1}), array(turn % {num_shards}))")
    )
    schema = "bit long, fitted binary"
    letter_mask = _build_letter_mask()
    shard_models = (
        sample.withColumn("share", shard_id)
        .repartitionById(num_shards, "share")
        .groupBy("share")
        .applyInArrow(
            lambda shard: _train_classifiers(codebook, languages, letter_mask, shard),
            schema,
        )
    )
    averaged = (
        shard_models.groupBy("bit")
        .applyInArrow(_average_models, schema)
        .toArrow()
        .sort_by("bit")
    )
    reliability, weights = np.split(
        from_binary(averaged["fitted"], np.float32).T.copy(), [len(languages)]
    )
    return LanguageModel(languages, codebook, reliability, weights)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_lead: float = 0.05,
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its ``score`` from 0 to 1 and an ``ambiguous`` flag.

    A prediction is ambiguous if it leads the runner-up by less than ``min_lead``. It depends only on the full text and
    requires no shuffle. Ties are broken alphabetically. A text that is null or has no letters is labelled ``und``
    with score 0 and flagged as ambiguous, as is every text if the model was trained on no languages. All rows and
    columns are preserved, except that existing columns with the three output names are overwritten.
    """
    letter_mask = _build_letter_mask()

    def predict(texts: pa.Array) -> pa.Array:
        margins = np.zeros((len(texts), model.weights.shape[1]))
        is_scored = np.zeros(len(texts), bool)
        for row, text in enumerate(texts):
            if (
                len(code_points := _normalize_to_code_points(text.as_py(), letter_mask))
                > 1
            ):
                features, values = _extract_features(code_points)
                margins[row], is_scored[row] = (
                    values @ model.weights.take(features, 0),
                    True,
                )
        is_scored &= model.languages != [UNDETERMINED]
        probabilities = model.chances(margins) * is_scored[:, None]
        second, best = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]), axis=1)[
            :, -2:
        ].T
        labels = np.where(
            is_scored,
            np.array(model.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(labels, pa.string()),
                best,
                ~is_scored | (best - second < min_lead),
            ],
            ["name", "score", "ambiguous"],
        )

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(predict, batches)
        release_memory()

    limit_arrow_batches(docs.sparkSession)
    predict_udf = arrow_udf(
        predict_batches, "name string, score double, ambiguous boolean"
    )
    # Mark the UDF nondeterministic to block pushdown of filters on its result, which would score every text twice.
    docs = docs.withColumn(
        "lang_pred", predict_udf.asNondeterministic()(sanitize_utf8(text_col))
    )
    fields = {"lang_pred": "name", "score": "score", "ambiguous": "ambiguous"}
    return docs.withColumns(
        {name: col("lang_pred")[field] for name, field in fields.items()}
    )
