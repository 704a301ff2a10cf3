"""Tests for line-level deduplication and its index of sorted runs."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from skyledger.llm import line_dedup, queries
from skyledger.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_sample_rows,
    stopped_at,
    to_sorted_tuples,
)


def reference_line_dedup(
    rows: list[tuple], min_length: int, min_documents: int
) -> list[tuple]:
    def normalise(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    cleaned_rows = []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= min_length:
                doc_ids_by_line[normalise(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        cleaned_rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return cleaned_rows


def generate_rows_with_duplicate_lines(count: int) -> list[tuple]:
    rng = random.Random(0)
    lines = [
        "Café",
        "CAFé",
        "CAFÉ",
        " café\r",
        " café",
        "abc",
        "🙂🙂🙂",
        "",
        *(f"line {n}" for n in range(60)),
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 6))))
        for doc_id in range(count)
    ]


def test_line_dedup_matches_reference_on_sample(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_line_dedup(rows, 40, 5)
    ]
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_same_rows(queries.repeated_line_removal(spark, sample), expected)


@pytest.mark.parametrize(("min_documents", "batches"), [(1, 1), (4, 5)])
def test_edge_case_rows_match_reference_for_any_batch_count(
    spark, min_documents, batches
):
    rows = [
        *generate_rows_with_duplicate_lines(70),
        *enumerate(EDGE_CASE_TEXTS, 70),
        (-9, "café\nother\n" * 50_000),
    ]
    rows += [(None, "café\nonly here"), *5 * [(90, "five times one document")]]
    docs_df = with_clashing_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    cleaned_df = drop_repeated_lines(docs_df, 4, min_documents, batches=batches)
    assert set(cleaned_df.columns) == set(
        docs_df.columns
    ) and "Python" not in get_physical_plan(cleaned_df)
    assert_same_rows(
        cleaned_df.select("doc_id", "n_lines", "n_dropped", "text"),
        reference_line_dedup(rows, 4, min_documents),
    )


def test_index_supports_incremental_updates_compaction_and_crash_recovery(
    spark, tmp_path
):
    rows = generate_rows_with_duplicate_lines(60)
    docs_df = documents(spark, [text for _, text in rows])

    def add_batch(batch: int) -> LineIndex:
        index = LineIndex(spark, str(tmp_path), min_length=4, min_documents=3)
        index.add(
            batch, index.hashed_lines(docs_df.filter(f"doc_id % 5 = {batch}")), fan_in=2
        )
        return index

    add_batch(0)
    with stopped_at(line_dedup, "write_bucketed", call=2):
        add_batch(1)
    *_, index = map(add_batch, [1, 2, 2, 3, 4])
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    assert_same_rows(
        index.clean(docs_df).select("doc_id", "n_lines", "n_dropped", "text"),
        reference_line_dedup(rows, 4, 3),
    )


def test_new_batch_skips_lines_resolved_by_existing_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_length=1, min_documents=1)
    index.add(0, index.hashed_lines(documents(spark, ["seen"], [9])))
    index.add(1, index.hashed_lines(documents(spark, ["seen\nnew"], [3])))
    assert to_sorted_tuples(spark.read.parquet(index.runs()[1].path)) == [
        (hashlib.md5(b"new").digest(), 1, 3)
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
