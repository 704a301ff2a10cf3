"""Approximate maximum inner product search over an inverted file (IVF) index, with early candidate pruning.

An extra coordinate gives all indexed vectors the same norm, so maximising the inner product is equivalent to
minimising distance (Bachrach et al., 2014). After a random rotation, the fraction of a squared distance in the first
``d`` of ``D`` coordinates follows Beta(d / 2, (D - d) / 2). After each block of columns, the scan tests whether a
candidate can still be in a query's top k and prunes it if not (based on Gao and Long, ADSampling, 2023). Candidates
that pass every test are scored exactly on the original vectors.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    rebatch,
    segment_indices,
    from_binary,
    offsets,
    to_binary,
)
from skyledger.llm.linking import assign_slice
from skyledger.llm.vectors import (
    is_valid_vector,
    paired_dot_products,
    to_matrix,
    normalize_rows,
)
from skyledger.operators.execution import (
    broadcast_if_small,
    collect_metrics,
    materialize_as_parquet,
)

log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, id long, score double"

# Coordinates per column block, and vectors per matrix product.
_BLOCK_COLUMNS = 16
_BLOCK_ROWS = 512

# Allows for float32 rounding error in squared distances between rotated vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSpace:
    """The transform that maps vectors onto the unit sphere and rotates them, plus each inverted list's centroid."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray | None = None

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Transform indexed vectors into points in the index space."""
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return (np.column_stack([scaled, extra_coordinate]) @ self.rotation).astype(
            np.float32
        )

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Transform query vectors into points in the index space, with the extra coordinate set to zero."""
        return (normalize_rows(vectors) @ self.rotation[:-1]).astype(np.float32)

    def lists_by_nearness(self, queries: np.ndarray) -> np.ndarray:
        """Return all list ids for each query, sorted by ascending centroid distance."""
        return np.argsort(
            -self.place_queries(queries) @ self.centres.T, axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: stored ``entries`` (id, vector, point, list), list sizes and the lists to probe per query."""

    entries: DataFrame
    space: IndexSpace
    list_sizes: np.ndarray
    probes: int


class _TopKAccumulator:
    """Tracks the top ``k`` candidates for each query in a task, ordered by exact score and then by id."""

    def __init__(self, queries: pa.Table, k: int):
        self.query_ids = queries["id"].to_numpy()
        self.queries = to_matrix(queries["vector"])
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def offer(
        self,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score (query, candidate) pairs given as row indices, and update each query's top ``k``."""
        scores = paired_dot_products(self.queries, query_idx, vectors, candidate_idx)
        is_eligible = (scores >= self.scores[query_idx, -1]) & (
            ids[candidate_idx] != self.query_ids[query_idx]
        )
        updated_idx, counts = np.unique(query_idx[is_eligible], return_counts=True)
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores[is_eligible]])
        ids = np.concatenate(
            [self.ids[updated_idx].ravel(), ids[candidate_idx[is_eligible]]]
        )
        order = np.lexsort(
            (
                ids,
                -scores,
                np.concatenate([np.repeat(updated_idx, k), query_idx[is_eligible]]),
            )
        )
        top_k_idx = order[offsets(counts + k)[:-1, None] + np.arange(k)]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def hits(self) -> pa.Table:
        query_idx, rank_idx = np.nonzero(self.scores > -np.inf)
        return pa.table(
            {
                "query_id": self.query_ids[query_idx],
                "id": self.ids[query_idx, rank_idx],
                "score": self.scores[query_idx, rank_idx],
            }
        )


def split_column_blocks(points: np.ndarray) -> list[np.ndarray]:
    """Split points into blocks of columns, each contiguous in memory."""
    blocks = np.array_split(points, max(2, points.shape[1] // _BLOCK_COLUMNS), axis=1)
    return [np.ascontiguousarray(block) for block in blocks]


def compute_pruning_thresholds(widths: list[int], significance: float) -> list[float]:
    """Return, per block, the cumulative fraction of squared distance exceeded with probability ``significance``."""
    grid = np.linspace(0, 1, 4097)
    midpoints = (grid[1:] + grid[:-1]) / 2
    thresholds = []
    for scanned_dims in np.cumsum(widths)[:-1]:
        log_density = (scanned_dims / 2 - 1) * np.log(midpoints) + (
            (sum(widths) - scanned_dims) / 2 - 1
        ) * np.log1p(-midpoints)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            float(
                grid[
                    1
                    + np.searchsorted(
                        cumulative_mass, (1 - significance) * cumulative_mass[-1]
                    )
                ]
            )
        )
    return [*thresholds, 1.0]


def prune_candidates(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    squared_radii: np.ndarray,
    thresholds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that no block's test places outside the query's squared radius."""

    def squared_norms(block: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", block, block)

    squared_dist = (
        squared_norms(queries[0])[:, None]
        + squared_norms(candidates[0])
        - 2 * queries[0] @ candidates[0].T
    )
    query_idx, candidate_idx = np.nonzero(
        squared_dist <= thresholds[0] * squared_radii[:, None] + _ROUNDING_TOLERANCE
    )
    squared_dist = squared_dist[query_idx, candidate_idx]
    for left, right, threshold in zip(
        queries[1:], candidates[1:], thresholds[1:], strict=True
    ):
        squared_dist += (
            squared_norms(left)[query_idx]
            + squared_norms(right)[candidate_idx]
            - 2 * paired_dot_products(left, query_idx, right, candidate_idx)
        )
        in_range = (
            squared_dist <= threshold * squared_radii[query_idx] + _ROUNDING_TOLERANCE
        )
        query_idx = query_idx[in_range]
        candidate_idx = candidate_idx[in_range]
        squared_dist = squared_dist[in_range]
    return query_idx, candidate_idx


def _search_shard(
    space: IndexSpace, k: int, significance: float, queries: pa.Table, entries: pa.Table
) -> pa.Table:
    """Find the nearest neighbours for a batch of queries within the lists they probe in one shard."""
    if not len(queries) or not len(entries):
        return pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    entries = entries.sort_by([("list", "ascending"), ("id", "ascending")])
    ids = entries["id"].to_numpy()
    list_ids = entries["list"].to_numpy()
    vectors = to_matrix(entries["vector"])
    top_k = _TopKAccumulator(queries, k)
    points = split_column_blocks(from_binary(entries["point"], np.float32))
    query_points = split_column_blocks(space.place_queries(top_k.queries))
    thresholds = compute_pruning_thresholds(
        [block.shape[1] for block in points], significance
    )
    max_scores = space.longest * np.linalg.norm(top_k.queries, axis=1)

    probed_lists = pc.list_flatten(queries["lists"]).to_numpy()
    probe_query_idx, probe_rank = segment_indices(
        pc.list_value_length(queries["lists"]).to_numpy()
    )
    # Scan each query's nearest list first to get a tight pruning radius for the remaining lists.
    for in_phase in (probe_rank == 0, probe_rank > 0):
        phase_lists = probed_lists[in_phase]
        phase_query_idx = probe_query_idx[in_phase]
        for list_id in np.unique(phase_lists):
            active_idx = phase_query_idx[phase_lists == list_id]
            active_points = [block[active_idx] for block in query_points]
            list_start, list_end = np.searchsorted(list_ids, [list_id, list_id + 1])
            for start in range(list_start, list_end, _BLOCK_ROWS):
                squared_radii = (
                    2 - 2 * top_k.scores[active_idx, -1] / max_scores[active_idx]
                )
                candidates = [
                    block[start : min(start + _BLOCK_ROWS, list_end)]
                    for block in points
                ]
                query_idx, candidate_idx = prune_candidates(
                    active_points,
                    candidates,
                    squared_radii.astype(np.float32),
                    thresholds,
                )
                top_k.offer(active_idx[query_idx], start + candidate_idx, ids, vectors)
    return top_k.hits()


def _route_queries(
    space: IndexSpace,
    list_sizes: np.ndarray,
    probes: int,
    shard_rows: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per shard that overlaps its probed lists, with those lists ordered nearest first."""
    bounds = offsets(list_sizes)
    first_shard = bounds[:-1] // shard_rows
    shard_count = np.where(
        list_sizes > 0, (bounds[1:] - 1) // shard_rows - first_shard + 1, 0
    )
    for batch in rebatch(batches, max(1, (1 << 16) // int(shard_count.sum()))):
        probed_lists = space.lists_by_nearness(to_matrix(batch["vector"]))[
            :, :probes
        ].ravel()
        probe_idx, shard_offset = segment_indices(shard_count[probed_lists])
        route_keys = (first_shard[probed_lists[probe_idx]] + shard_offset) * len(
            batch
        ) + probe_idx // probes
        order = np.argsort(route_keys, kind="stable")
        unique_keys, counts = np.unique(route_keys, return_counts=True)
        lists = pa.ListArray.from_arrays(
            offsets(counts), probed_lists[probe_idx[order]].astype(np.int32)
        )
        routed = batch.take(unique_keys % len(batch))
        yield routed.append_column(
            "shard", pa.array(unique_keys // len(batch))
        ).append_column("lists", lists)


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))


def _deduplicate_vectors_of_length(df: DataFrame, length: int) -> DataFrame:
    """Filter to vectors of the given length and deduplicate by id, keeping the lexicographically smallest."""
    return (
        df.filter(F.size("vector") == length)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_rows(df: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` of ``total_rows`` rows, in a pseudorandom order determined only by their ids."""
    sample_key = pmod(xxhash64("id"), lit(1 << 62)) / (1 << 62)
    return (
        df.filter(sample_key <= 2 * sample_size / total_rows)
        .orderBy(sample_key, "id")
        .limit(sample_size)
        .toArrow()
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _brute_force_search(entries: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest neighbours for a bounded set of queries by scanning all entries."""

    def scan_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(queries, k)
        for batch in rebatch(batches, _BLOCK_ROWS):
            vectors = to_matrix(batch["vector"])
            kth_scores = top_k.scores[:, -1:]
            pairs = np.nonzero(
                top_k.queries @ vectors.T
                >= kth_scores - _ROUNDING_TOLERANCE * np.abs(kth_scores)
            )
            top_k.offer(*pairs, batch["id"].to_numpy(), vectors)
        yield from top_k.hits().to_batches()

    return _rank_top_k(
        entries.select("id", "vector").mapInArrow(scan_partition, _HITS_SCHEMA), k
    )


def _fit_centroids(
    points: np.ndarray, num_centroids: int, iterations: int = 10
) -> np.ndarray:
    """Fit centroids with spherical k-means, initialised from the first distinct points."""
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:num_centroids]
    ]
    for _ in range(iterations):
        sums = 1e-3 * centroids
        for start in range(0, len(points), _BLOCK_ROWS):
            block = points[start : start + _BLOCK_ROWS]
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids = normalize_rows(sums)
    return centroids


def _build_index_entries(
    space: IndexSpace, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BLOCK_ROWS):
        points = space.place(to_matrix(batch["vector"]))
        list_ids = (points @ space.centres.T).argmax(axis=1).astype(np.int32)
        yield batch.append_column("point", to_binary(points)).append_column(
            "list", pa.array(list_ids)
        )


def _tune_probe_count(
    entries: DataFrame, space: IndexSpace, queries: pa.Table, k: int, recall: float
) -> int:
    """Return the minimum number of lists to probe per query to reach ``recall`` on the trial queries."""
    ground_truth = broadcast_if_small(_brute_force_search(entries, queries, k))
    neighbour_lists = (
        entries.join(ground_truth, "id").select("query_id", "list").collect()
    )
    probe_ranks = np.argsort(
        space.lists_by_nearness(to_matrix(queries["vector"])), axis=1
    )
    probe_ranks = dict(zip(queries["id"].to_pylist(), probe_ranks, strict=True))
    return 1 + int(
        np.quantile(
            [probe_ranks[query_id][list_id] for query_id, list_id in neighbour_lists]
            or [0],
            recall,
            method="higher",
        )
    )


def build_index(
    embeddings: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 20_000,
    trial_queries: int = 256,
) -> VectorIndex | None:
    """Index all valid vectors for searches of about ``k`` neighbours. Return None if there are no valid vectors.

    Centroids are fitted on at most ``sample_rows`` vectors. The number of lists is the square root of the row count,
    capped at one per 16 sampled vectors. A brute-force search over all rows for ``trial_queries`` of the sampled
    vectors then determines how many lists must be probed to reach ``recall`` on this data.

    A row is skipped if its id is null, or its vector is null, empty or zero, has a null or non-finite component,
    or does not have the most common dimension. Rows are deduplicated by id. Other columns are ignored.
    """
    vectors = _select_valid_vectors(embeddings, id_col, vector_col)
    norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2), sqrt)
    stats_by_length = vectors.groupBy(F.size("vector").alias("length")).agg(
        count("*").alias("rows"), F.max(norm).alias("norm")
    )
    stats = stats_by_length.orderBy(desc("rows"), "length").first()
    if stats is None:
        return None

    vectors = _deduplicate_vectors_of_length(vectors, stats.length)
    sample = _sample_rows(vectors, stats.rows, sample_rows)
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((stats.length + 1,) * 2)
    )[0]
    space = IndexSpace(stats.norm, rotation)
    list_count = max(1, min(math.isqrt(stats.rows), len(sample) // 16))
    space = replace(
        space,
        centres=_fit_centroids(space.place(to_matrix(sample["vector"])), list_count),
    )

    schema = f"{vectors.schema.toDDL()}, point binary, list int"
    entries = materialize_as_parquet(
        vectors.mapInArrow(partial(_build_index_entries, space), schema)
    )
    list_sizes = np.zeros(len(space.centres), np.int64)
    for list_id, size in entries.groupBy("list").count().collect():
        list_sizes[list_id] = size
    probes = _tune_probe_count(
        entries, space, sample.slice(0, trial_queries), k, recall
    )
    log.info(
        "Probing %d of %d lists finds %.0f%% of the true neighbours",
        probes,
        len(list_sizes),
        100 * recall,
    )
    return VectorIndex(entries, space, list_sizes, probes)


def search(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 20,
    significance: float = 0.002,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 16_384,
    query_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the inner product of the original vectors in double precision. Ties go to the smaller id, and a
    query's own id is excluded. Each pruning test discards a true neighbour with probability at most
    ``significance``. Queries that would be invalid for indexing return no rows, and queries are deduplicated by id.

    The lists are concatenated and split into shards of about ``shard_rows`` vectors, so a large list spans several
    shards. Each task scans one shard for about ``query_rows`` of the queries that probe it.
    """
    if index is None:
        return queries.sparkSession.createDataFrame(
            [], f"query_id long, rank int, `{id_col}` long, score double"
        )
    space, list_sizes = index.space, index.list_sizes
    # Probe enough lists that even the smallest ones together hold k candidates besides the query itself.
    probes = min(
        len(list_sizes),
        max(index.probes, int(np.searchsorted(offsets(np.sort(list_sizes)), k + 1))),
    )
    valid_queries = _deduplicate_vectors_of_length(
        _select_valid_vectors(queries, id_col, vector_col), len(space.rotation) - 1
    )
    route = partial(_route_queries, space, list_sizes, probes, shard_rows)
    routed = materialize_as_parquet(
        valid_queries.mapInArrow(
            route, f"{valid_queries.schema.toDDL()}, shard long, lists array<int>"
        )
    )
    salt_counts = broadcast_if_small(
        routed.groupBy("shard").agg(ceil(count("*") / query_rows).alias("turns"))
    )

    bounds = from_json(lit(str(offsets(list_sizes).tolist())), "array<bigint>")
    list_start = bounds[col("list")]
    list_end = bounds[col("list") + 1]
    shards = (
        index.entries.withColumn(
            "shard",
            floor(
                (list_start + pmod(xxhash64("id"), list_end - list_start)) / shard_rows
            ),
        )
        .join(salt_counts, "shard")
        .withColumn("turn", explode(sequence(lit(0), col("turns").cast("int") - 1)))
    )
    salted_queries = routed.join(salt_counts, "shard").withColumn(
        "turn", assign_slice("id", col("turns"))
    )
    cogrouped = salted_queries.groupBy("shard", "turn").cogroup(
        shards.groupBy("shard", "turn")
    )
    hits = cogrouped.applyInArrow(
        lambda query_batch, entries: _search_shard(
            space, k, significance, query_batch, entries
        ),
        _HITS_SCHEMA,
    )
    return _rank_top_k(hits, k).withColumnRenamed("id", id_col)


def measure_recall(
    index: VectorIndex,
    results: DataFrame,
    id_col: str = "vec_id",
    max_queries: int = 1000,
) -> float:
    """Measure the recall of ``search`` results whose queries are themselves indexed vectors.

    Ground truth comes from a brute-force search over all entries for at most ``max_queries`` of the queries.
    """
    results = materialize_as_parquet(
        results.select("query_id", "rank", col(id_col).alias("id"))
    )
    metrics = collect_metrics(
        results, queries=count_if(col("rank") == 1), k=F.max("rank")
    )
    if not metrics["queries"]:
        return 1.0
    queries = index.entries.select("id", "vector").join(
        results.filter("rank = 1").selectExpr("query_id AS id"), "id"
    )
    ground_truth = _brute_force_search(
        index.entries,
        _sample_rows(queries, metrics["queries"], max_queries),
        metrics["k"],
    )
    compared = ground_truth.drop("rank").join(results, ["query_id", "id"], "left")
    return collect_metrics(compared, recall=count("rank") / count("*"))["recall"]
