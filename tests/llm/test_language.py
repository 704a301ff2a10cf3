"""Tests for language identification, evaluated by held-out accuracy."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm import queries
from skyledger.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import (
    get_physical_plan,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
)

# Synthetic languages, each with its own alphabet.
ALPHABETS = {
    "aa": "abcde",
    "bb": "defgh",
    "cc": "klmno",
    "el": "αβγδε",
    "ja": "あいうえお",
    "ru": "абвгд",
}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 30, seed), language)
        for language in ALPHABETS
        for seed in range(1, 60)
    ]
    rows += [
        (None, "xx"),
        ("123", "xx"),
        ("unlabelled", None),
        *500 * [(generate_text("aa", 30, 1), "aa")],
    ]
    train_df = with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return fit_language_model(train_df, texts_per_language=40)


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 16, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(languages):
    codebook = codewords(languages)
    assert (
        min(
            (left != right).mean()
            for left, right in itertools.combinations(codebook, 2)
        )
        >= 0.5
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    single_bit_errors = 3 * codebook[2] * (1 - 2 * np.eye(7))
    assert (
        LanguageModel(list("abcd"), codebook, np.ones((4, 7)), None)
        .chances(single_bit_errors)
        .argmax(axis=1)
        == 2
    ).all()
    flipped_bits = np.flatnonzero(codebook[0] != codebook[1])[:2]
    tied_scores = 3 * codebook[:1].copy()
    reliability = np.ones((4, 7))
    tied_scores[0, flipped_bits] *= -1
    reliability[0, flipped_bits] = 0.5
    probabilities = LanguageModel(list("abcd"), codebook, reliability, None).chances(
        tied_scores
    )[0]
    assert probabilities[0] > 1.5 * probabilities[1]


def test_predictions_meet_accuracy_target_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(sample_dir("sf0.1"), "documents")
    }
    predictions = to_sorted_tuples(
        queries.language_predictions(spark, sample_dir("sf0.1"))
    )
    assert [row[:2] for row in predictions] == [
        (i, zlib.crc32(str(i).encode()) % 5 == 0) for i in sorted(labels)
    ]
    assert all(0 <= score <= 1 for _, _, _, score, _ in predictions)
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_and_mixed_language_texts(spark, model):
    assert model.languages == list(ALPHABETS)
    monolingual = [generate_text(language, 3).upper() for language in ALPHABETS]
    mostly_ru = f"{generate_text('aa', 2000)} {generate_text('ru', 100_000)}"
    texts = [
        *monolingual,
        mostly_ru,
        f"{generate_text('el', 50)} {generate_text('ru', 50)}",
        "12 + 3 🙂",
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = identify_language(
        with_clashing_columns(documents(spark, texts)), model, min_lead=0.6
    )
    actual = [
        row[1:]
        for row in to_sorted_tuples(
            predictions_df.select("doc_id", "lang_pred", "ambiguous", "score")
        )
    ]
    assert [row[:2] for row in actual[:7]] == [
        (language, False) for language in [*ALPHABETS, "ru"]
    ]
    assert actual[7][:2] in [("el", True), ("ru", True)]
    assert actual[8:13] == 5 * [("und", True, 0.0)]
    assert actual[13] == actual[14] and all(row[0] in ALPHABETS for row in actual[13:])
    assert (
        get_physical_plan(predictions_df.filter("NOT ambiguous")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_handles_no_labels_single_language_and_empty_input(spark, model):
    docs_df = documents(spark, ["word", None])
    assert to_sorted_tuples(
        identify_language(docs_df, fit_language_model(docs_df))[["lang_pred"]]
    ) == [("und",), ("und",)]
    en_model = fit_language_model(docs_df.withColumn("lang", lit("en")))
    assert to_sorted_tuples(
        identify_language(docs_df, en_model)[["lang_pred", "score"]]
    ) == [("en", 1.0), ("und", 0.0)]
    assert identify_language(documents(spark, []), model).count() == 0
