"""Tests for embedding deduplication and nearest-neighbour search, compared with brute force."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import neighbours, queries
from skyledger.llm.embedding_dedup import (
    link_similar_vectors,
    find_candidate_pairs,
    quantise,
)
from skyledger.llm.linking import find_connected_components
from tests.llm.support import embeddings, least_reachable, with_clashing_columns
from tests.support import (
    assert_same_rows,
    group_rows,
    sample_dir,
    read_sample_rows,
    to_sorted_tuples,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def generate_clustered_vectors(
    seed: int, count: int, dim: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((12, dim))
    return centroids[rng.integers(12, size=count)] + noise * rng.standard_normal(
        (count, dim)
    )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def recall_at_k(result_df, vectors: np.ndarray, k: int) -> float:
    """Return the mean recall@k, asserting that the result's ranks and scores are exact."""
    recalls = []
    for (query_id,), rows in group_rows(
        result_df.toArrow().sort_by("rank").to_pylist(), "query_id"
    ).items():
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        ids = [row["vec_id"] for row in rows]
        assert [row["score"] for row in rows] == pytest.approx(
            vectors[ids] @ vectors[query_id], rel=1e-12, abs=1e-12
        )
        recalls.append(
            len(set(ids) & set(find_exact_neighbours(vectors, query_id, k))) / k
        )
    return float(np.mean(recalls))


def test_connected_components_handles_chain_and_star_across_tasks(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
    ]
    result_df = find_connected_components(
        spark.createDataFrame(sorted(edges), "src long, dst long"), links_per_task=25
    )
    assert dict(to_sorted_tuples(result_df)) == least_reachable(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("length", [2, 64, 1500])
def test_int8_bound_has_no_false_negatives_and_few_false_positives(length):
    vectors = generate_clustered_vectors(1, 300, length, 0.27) * np.geomspace(
        1, 30, length
    )
    tile = pa.Table.from_struct_array(quantise(pa.array(vectors.tolist())))
    for name in ("slice", "low", "high"):
        tile = tile.append_column(name, pa.array([0] * 300))
    candidates = {
        pair for batch in find_candidate_pairs(tile, 0.93) for pair in zip(*batch)
    }
    similarities = np.triu(cosine_similarity_matrix(vectors), 1)
    assert (
        set(zip(*np.nonzero(similarities >= 0.93)))
        <= candidates
        <= set(zip(*np.nonzero(similarities >= 0.86)))
    )


def test_links_and_components_match_brute_force_with_label_skew_and_duplicates(spark):
    vectors = generate_clustered_vectors(2, 500, 16, 0.3)
    vectors[300:420] = vectors[5]
    labels = np.where(np.arange(500) % 5 == 1, np.arange(500) % 3, 0)
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    component_ids = least_reachable(range(500), zip(*np.nonzero(adjacency)))
    df = embeddings(spark, zip(range(500), vectors.tolist(), labels.tolist()))
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(500)
    ]
    assert_same_rows(link_similar_vectors(df, slice_rows=60), expected)


def test_invalid_vectors_are_not_linked(spark):
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e200, 2e200], 0),
        (3, [1e-200, 2e-200], 0),
    ]
    rows += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(2 * INVALID_VECTORS)]
    expected = [
        (i, 2, 1, i == 1) if i in (1, 2, 3) else (i, 0, i, i is not None)
        for i, _, _ in rows
    ]
    assert_same_rows(
        link_similar_vectors(with_clashing_columns(embeddings(spark, rows))), expected
    )


def test_empty_input_returns_empty_results(spark):
    assert link_similar_vectors(embeddings(spark, [])).count() == 0
    for df in (embeddings(spark, []), embeddings(spark, [(0, None, 0)])):
        result_df = neighbours.search(neighbours.build_index(df), df)
        assert (result_df.columns, result_df.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )


def test_pruning_drops_most_candidates_and_few_true_neighbours():
    points = np.random.default_rng(3).standard_normal((2100, 65)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    distances = 2 - 2 * points[:100] @ points[100:].T
    radii = np.sort(distances, axis=1)[:, 19]
    query_blocks = neighbours.split_column_blocks(points[:100])
    candidate_blocks = neighbours.split_column_blocks(points[100:])
    thresholds = neighbours.compute_pruning_thresholds(
        [block.shape[1] for block in query_blocks], 0.002
    )
    query_idx, candidate_idx = neighbours.prune_candidates(
        query_blocks, candidate_blocks, radii, thresholds
    )
    assert len(query_idx) < 0.15 * distances.size
    assert (
        distances[query_idx, candidate_idx] <= radii[query_idx]
    ).sum() >= 0.99 * 100 * 20


def test_search_meets_recall_target_on_sample(spark):
    rows = sorted(
        read_sample_rows(sample_dir("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    result_df = queries.nearest_embeddings(spark, sample_dir("sf0.1"))
    assert result_df.count() == len(rows)
    assert (
        recall_at_k(result_df, np.array([row["embedding"] for row in rows]), 20) >= 0.93
    )


def test_sharded_search_handles_varying_norms_and_skewed_inverted_list(spark):
    vectors = generate_clustered_vectors(4, 900, 40, 0.5) * np.random.default_rng(
        4
    ).uniform(0.2, 3, (900, 1))
    vectors[600:] = 3 * vectors[0]
    df = embeddings(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    index = neighbours.build_index(df, k=5)
    assert index.list_sizes.sum() == 900 and index.probes < len(index.list_sizes)
    result_df = neighbours.search(
        index, df.filter("vec_id % 10 = 0"), k=5, shard_rows=64, query_rows=16
    )
    recall = recall_at_k(result_df, vectors, 5)
    assert recall >= 0.9 and neighbours.measure_recall(
        index, result_df
    ) == pytest.approx(recall)
    assert [row[2] for row in to_sorted_tuples(result_df.filter("query_id = 600"))] == [
        601,
        602,
        603,
        604,
        605,
    ]


def test_search_excludes_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0], 0),
        (0, [1.0, 0.0], 0),
        (2, [2.0, 1.0], None),
        (1, [2.0, -1.0], 0),
        (3, [-1.0, 0.0], 0),
    ]
    rows += [(None, [9.0, 9.0], 0), (4, [9.0, 9.0, 9.0], 0)]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)]
    df = with_clashing_columns(embeddings(spark, rows))
    result_df = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
