"""Tests for DartMinHash and near-duplicate clustering, compared with exact pairwise similarities."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import minhash, near_duplicates, queries
from skyledger.llm.crowded_families import prune_group_members
from skyledger.llm.near_duplicates import (
    connect_within_groups,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    least_reachable,
    generate_words,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
)


def weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard_similarity(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def expected_duplicate_clusters(texts: dict[int, str]) -> list[tuple]:
    bags = {doc_id: weights(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(bags, 2)
        if weighted_jaccard_similarity(bags[a], bags[b]) >= 0.8 - 1e-12
    ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in least_reachable(bags, edges).items()
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
    ):
        words[position] = word
    return words


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = random.Random(0)
    short = generate_words(rng, 8)
    long = generate_words(rng, 30_000)
    word_lists = [
        short,
        short[:7],
        short * 2,
        short * 30,
        long,
        long[:20_000],
        apply_random_edits(rng, long, 700),
        short + long[:9],
    ]
    texts = [" ".join(words) for words in word_lists]
    bags = minhash.build_shingle_bags(pa.array(texts), 5)
    signatures = minhash.compute_signatures(bags, 2048)
    similarities = minhash.pairwise_weighted_jaccard(bags)
    for left, right in itertools.combinations(range(len(texts)), 2):
        expected = weighted_jaccard_similarity(
            weights(texts[left]), weights(texts[right])
        )
        assert similarities[left, right] == pytest.approx(expected)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            expected, abs=0.04
        )


def test_signatures_are_independent_of_batching():
    batch_signatures = minhash.compute_signatures(
        minhash.build_shingle_bags(pa.array(EDGE_CASE_TEXTS), 5), 125
    )
    for text, signature in zip(EDGE_CASE_TEXTS, batch_signatures):
        assert (
            minhash.compute_signatures(
                minhash.build_shingle_bags(pa.array([text], pa.string()), 5), 125
            )
            == signature
        ).all()


def test_clusters_match_brute_force_on_sample(spark):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_dir("sf0.001"), "documents")
    }
    assert_same_rows(
        queries.near_duplicate_documents(spark, sample_dir("sf0.001")),
        expected_duplicate_clusters(texts),
    )


def test_clusters_match_brute_force_with_skewed_buckets_and_groups(spark):
    rng = random.Random(1)
    original, shared_prefix, revision = (generate_words(rng, 100) for _ in range(3))
    word_lists = [
        apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(120)
    ]
    word_lists += [
        shared_prefix + generate_words(rng, rng.randint(5, 90)) for _ in range(120)
    ]
    word_lists += [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    rng.shuffle(word_lists)
    texts = dict(enumerate(" ".join(words) for words in word_lists))
    assert_same_rows(
        near_duplicate_classes(documents(spark, texts.values()), slice_places=16),
        expected_duplicate_clusters(texts),
    )


def test_isolated_pairs_are_linked_across_group_slices(spark):
    members_df = spark.range(80).selectExpr("0L AS group", "id", "1 AS places")
    payloads_df = spark.range(80).selectExpr("id", "id % 40 AS payload")
    result_df = connect_within_groups(
        members_df,
        payloads_df,
        lambda values: np.equal.outer(values, values),
        slice_places=8,
    )
    assert to_sorted_tuples(result_df) == [(i, i % 40) for i in range(80)]


def test_hub_connects_group_without_all_pairs_comparison(spark, monkeypatch):
    original_link_cells = near_duplicates._link_cells
    row_counts = []

    def link_cells_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_link_cells(cells_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_cells", link_cells_spy)
    members_df = spark.range(80).selectExpr(
        "0L AS group", "id", "1 AS places", "id = 7 AS is_hub"
    )
    payloads_df = spark.range(80).selectExpr("id", "int(id = 7) AS payload")
    result_df = connect_within_groups(
        members_df,
        payloads_df,
        lambda values: np.add.outer(values, values) > 0,
        slice_places=8,
    )
    assert to_sorted_tuples(result_df) == [(i, 0) for i in range(80)]
    assert row_counts == [2 * 80 + 9]


def test_pruning_keeps_only_templated_documents_with_a_near_duplicate(spark):
    rng = random.Random(3)
    template = generate_words(rng, 104)
    rows = [
        (doc_id, " ".join(template + [f"w{doc_id}x{i}" for i in range(doc_id)]))
        for doc_id in range(3, 60)
    ]
    # An id with two texts is kept if either has a near-duplicate. Groups that fit in one slice skip pruning.
    rows += [
        (50, " ".join([*template, "a1", "b2", "c3", "d4"])),
        (100, None),
        (101, ""),
    ]
    texts_df = spark.createDataFrame(rows, "id long, text string")
    members_df = texts_df.selectExpr(
        "id DIV 100 AS group", "id", "1L AS places"
    ).distinct()
    pairs = itertools.permutations(
        [(doc_id, weights(text)) for doc_id, text in rows], 2
    )
    linked_ids = {
        a
        for (a, left), (_, right) in pairs
        if weighted_jaccard_similarity(left, right) >= 0.8 - 1e-12
    }
    assert linked_ids == {*range(3, 23), 50, 100, 101}
    pruned_df = prune_group_members(
        members_df, texts_df, width=5, threshold=0.8, slice_places=8
    )
    assert to_sorted_tuples(pruned_df.select("id", "is_hub")) == [
        (i, i == 3) for i in sorted(linked_ids)
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_words(random.Random(2), 200_000)
    at_threshold = [" ".join(words[:14]), " ".join(words[:12])]
    below_threshold = [" ".join(words[20:33]), " ".join(words[20:31])]
    texts = [
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        " ".join(words),
        " ".join(words[9:]).upper(),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, "one", "one"], [*range(len(texts)), None, 5])
    )
    expected = [
        *expected_duplicate_clusters(dict(enumerate(texts))),
        (None, None, True),
        (5, 4, False),
    ]
    assert [doc_id for doc_id, _, is_retained in expected if not is_retained] == [
        1,
        2,
        3,
        5,
        14,
        18,
        5,
    ]
    assert_same_rows(near_duplicate_classes(docs_df), expected)
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 5, 14, 18)"),
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
