"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import corpus_pipeline
from skyledger.llm.queries import BPE_TOKENIZER
from skyledger.operators.execution import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_words,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples


def test_each_stage_is_applied_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    alphabets = {"aa": "abcde", "bb": "klmno"}
    texts = {
        n: " ".join(generate_words(rng, 80, alphabets["bb" if n % 2 else "aa"]))
        for n in range(30)
    }
    texts[29] = " ".join(generate_words(rng, 3000, alphabets["bb"]))
    expected = dict(texts)
    footer = "\nabba dace cede bead deed babe ace cab bade dab"
    texts |= {n: texts[n] + footer for n in (0, 2, 4, 6, 8)}
    # This credential is synthetic.
    texts[10] += " password=9f3b7c21d04e8a65b1"
    texts |= {30: texts[12], 32: texts[14] + " abba", 34: None, 36: "12 34"}
    expected |= {8: texts[8], 10: expected[10] + " password=[SECRET]"}

    rows = [(n, text, "bb" if n % 2 else "aa", None, None) for n, text in texts.items()]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    input_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(
            stage(spark, with_clashing_columns(docs_df), "unused")
        )
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [32, 32, 30, 30]
    assert to_sorted_tuples(docs_df.select("doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in expected.items()
    ]

    tokenizer = load_reference_tokenizer(BPE_TOKENIZER)
    tokens_by_doc = dict.fromkeys(expected, [])
    pieces_df = corpus_pipeline.STAGES[-1][1](
        spark, with_clashing_columns(docs_df), "unused"
    )
    for doc_id, _, token_ids in to_sorted_tuples(
        pieces_df.select("doc_id", "piece", "ids")
    ):
        tokens_by_doc[doc_id] = tokens_by_doc[doc_id] + token_ids
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in expected.items()
    }


def test_pipeline_handles_unlabelled_edge_case_documents(spark, tmp_path):
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), None, 4]
    documents(spark, [*EDGE_CASE_TEXTS, "no id", "one"], doc_ids).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").select("doc_id")
    )
    assert [doc_id for (doc_id,) in to_sorted_tuples(result_df)] == [
        None,
        4,
        4,
        *range(6, len(EDGE_CASE_TEXTS)),
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
