"""Near-duplicate document clustering with DartMinHash LSH banding and exact verification.

1. Documents with identical shingles are deduplicated to one representative.
2. Representatives that share an LSH bucket and match on enough signature coordinates form candidate groups.
3. Within each candidate group, matches are verified by exact text similarity. Large groups are pruned first.

Only signatures are shuffled to the buckets, and each text is shuffled only to its own candidate group. Tasks emit
spanning edges rather than all pairs. Buckets and groups are never truncated: those too large for one task are tiled.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skyledger.llm import minhash
from skyledger.llm.batches import (
    Batches,
    rebatch,
    from_binary,
    runs,
    with_memory_cleanup,
    to_binary,
)
from skyledger.llm.crowded_families import prune_group_members
from skyledger.llm.linking import (
    EDGE_SCHEMA,
    find_connected_components,
    assign_slice,
    explode_tiles,
    union_components,
)
from skyledger.llm.tables import select_id_and_text, limit_arrow_batches
from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    materialize_as_parquet,
    task_count,
)

# Maps document payloads to a square adjacency matrix marking which documents match.
Comparison = Callable[[pa.Array], np.ndarray]

# Number of shingles that count as one slot (``places``) of a slice's capacity.
_SHINGLES_PER_PLACE = 512

# Number of standard deviations a pair's signature similarity may fall below the threshold and still be verified.
_TOLERANCE = 4.5


def _compute_sketches(
    width: int, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, 1 << 20, "text"):
        bags = minhash.build_shingle_bags(batch["text"], width)
        hashes_with_counts = bags.shingles + bags.counts.astype(np.uint64)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "content": [
                    xxhash.xxh3_128_digest(hashes_with_counts[start:stop])
                    for start, stop in pairwise(bags.bounds)
                ],
                "shingles": np.add.reduceat(bags.counts, bags.bounds[:-1]),
                "signature": to_binary(minhash.compute_signatures(bags, size)),
            }
        )


def _compare_signatures(needed: int, signatures: pa.Array) -> np.ndarray:
    hashes = from_binary(signatures, np.uint32)
    matches_first = (hashes == hashes[0]).sum(axis=1) >= needed
    # Fast path: in most buckets every signature matches the first, which is enough to connect them all.
    if matches_first.all():
        return matches_first[None, :]
    return np.stack(
        [np.count_nonzero(hashes == row, axis=1) >= needed for row in hashes]
    )


def _compare_texts(width: int, threshold: float, texts: pa.Array) -> np.ndarray:
    return (
        minhash.pairwise_weighted_jaccard(minhash.build_shingle_bags(texts, width))
        >= threshold - 1e-12
    )


def _link_within_cells(
    compare: Comparison, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Within each cell, emit an edge from every non-root document to the root of its connected component."""

    def generate_spanning_edges() -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            ids = cell["id"].to_numpy()
            roots = ids[
                union_components(
                    np.arange(len(ids)), *np.nonzero(compare(cell["payload"]))
                )
            ]
            if (is_non_root := ids != roots).any():
                yield pa.record_batch(
                    [ids[is_non_root], roots[is_non_root]], ["src", "dst"]
                )

    return rebatch(generate_spanning_edges(), 4096)


def _link_cells(
    cells: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    cell_payloads = cells.join(payloads, "id").repartition(
        task_count(cells.sparkSession), "cell"
    )
    return cell_payloads.sortWithinPartitions("cell", "id").mapInArrow(
        with_memory_cleanup(_link_within_cells, compare), EDGE_SCHEMA
    )


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparison,
    slice_places: int,
    find_isolated: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the connected components of all edges that ``compare`` finds between members of the same group.

    ``members`` has ``group``, ``id`` and ``places`` (the slots a member uses in a slice); ``payloads`` has ``id`` and
    ``payload``. A group that fits in one slice is resolved in a single pass. A larger group is first partitioned into
    slices twice, with different seeds, which connects large clusters of near duplicates at linear cost. Only members
    outside its largest component are then compared with the whole group, tile by tile. The optional ``find_isolated``
    takes payloads and returns ids that cannot match anything, so they can skip that step.
    Members whose optional ``is_hub`` column is true are replicated to every slice of the first partitioning.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), F.sum("places").alias("places")
    )
    group_sizes = group_sizes.filter("members > 1").select(
        "group", ceil(col("places") / slice_places).alias("slices")
    )
    members = materialize(members.join(broadcast_if_small(group_sizes), "group"))
    payloads = materialize_as_parquet(
        payloads.join(broadcast_if_small(members.select("id").distinct()), "id")
    )

    assignments = members.withColumn(
        "deal", expr("explode(IF(slices > 1, array(0, 1), array(0)))")
    )
    is_replicated = (
        expr("is_hub AND deal = 0") if "is_hub" in members.columns else lit(False)
    )
    own_slice = array(assign_slice("id", col("slices"), col("deal")))
    target_slices = when(is_replicated, expr("sequence(0, int(slices) - 1)")).otherwise(
        own_slice
    )
    assignments = assignments.withColumn("slice", explode(target_slices)).select(
        "id", xxhash64("group", "deal", "slice").alias("cell")
    )
    components = find_connected_components(_link_cells(assignments, payloads, compare))

    large_group_members = members.filter("slices > 1")
    if not large_group_members.count():
        return components
    if find_isolated:
        isolated_ids = find_isolated(
            payloads.join(
                broadcast_if_small(large_group_members.select("id").distinct()), "id"
            )
        )
        large_group_members = large_group_members.join(
            broadcast_if_small(isolated_ids), "id", "left_anti"
        )
    cells = materialize(
        _build_residual_tiles(large_group_members, components, slice_places)
    )
    if not cells.count():
        return components
    known_edges = components.selectExpr("id AS src", "component AS dst")
    return find_connected_components(
        known_edges.unionByName(_link_cells(cells, payloads, compare))
    )


def _build_residual_tiles(
    members: DataFrame, components: DataFrame, slice_places: int
) -> DataFrame:
    """Build cells that pair each member outside its group's largest component with every other group member."""
    members = members.join(
        broadcast_if_small(components, materialized=True), "id", "left"
    )
    members = members.select(
        "group", "id", "places", coalesce("component", "id").alias("component")
    )
    group_stats = (
        members.groupBy("group", "component")
        .agg(F.sum("places").alias("places"))
        .groupBy("group")
        .agg(
            F.max(struct("places", "component"))["component"].alias("largest"),
            ceil(F.max("places") / slice_places).alias("settled_slices"),
            ceil((F.sum("places") - F.max("places")) / slice_places).alias(
                "stray_slices"
            ),
        )
        .filter("stray_slices > 0")
    )
    residual_slices = col("stray_slices")
    largest_slices = col("settled_slices")
    in_largest = col("component") == col("largest")
    return (
        members.join(broadcast_if_small(group_stats), "group")
        .withColumn(
            "slice",
            when(
                in_largest, residual_slices + assign_slice("id", largest_slices)
            ).otherwise(assign_slice("id", residual_slices)),
        )
        .select(
            "group",
            "id",
            explode_tiles(
                col("slice"),
                when(in_largest, residual_slices).otherwise(
                    residual_slices + largest_slices
                ),
            ),
        )
        .select("id", xxhash64("group", "low", "high").alias("cell"))
    )


def _band_keys(signature: str, bands: int, rows: int) -> Column:
    """Explode a signature into one LSH bucket key per band of ``rows`` coordinates, hashing its index and values."""
    band_indices = sequence(lit(0), lit(bands - 1))
    return explode(
        transform(
            band_indices,
            lambda n: xxhash64(n, substring(signature, 4 * rows * n + 1, 4 * rows)),
        )
    )


def _find_isolated_ids(size: int, needed: int, signatures: DataFrame) -> DataFrame:
    """Return ids with too many unique hash values to match any other signature on ``needed`` coordinates.

    These dominate the buckets created when many unrelated documents quote the same passage.
    """
    hashes = signatures.select("id", _band_keys("payload", size, 1).alias("dart"))
    unshared_hashes = (
        hashes.groupBy("dart")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .filter("holders = 1")
    )
    return (
        unshared_hashes.groupBy("id")
        .count()
        .filter(col("count") > size - needed)
        .select("id")
    )


def _find_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    slice_places: int = 1024,
) -> DataFrame:
    """Given ``id`` and ``text``, return each ``id`` other than its cluster's minimum, with that as ``class_id``."""
    size = bands * band_rows
    if not (0 < threshold <= 1 and 0 < size <= minhash.MAX_COORDINATES):
        raise ValueError(
            f"Need a threshold in (0, 1] and 1 to {minhash.MAX_COORDINATES} coordinates."
        )
    min_matches = math.floor(
        size * threshold - _TOLERANCE * math.sqrt(size * threshold * (1 - threshold))
    )
    limit_arrow_batches(docs.sparkSession)
    docs = docs.filter("id IS NOT NULL")
    sketch_fn = with_memory_cleanup(_compute_sketches, shingle_words, size)
    sketches = materialize_as_parquet(
        docs.mapInArrow(
            sketch_fn, "id long, content binary, shingles long, signature binary"
        )
    )
    representatives = materialize_as_parquet(
        sketches.groupBy("content").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("signature").alias("signature"),
        )
    )

    buckets = representatives.select(
        _band_keys("signature", bands, band_rows).alias("group"),
        "id",
        lit(1).alias("places"),
    )
    signatures = representatives.selectExpr("id", "signature AS payload")
    find_isolated = partial(_find_isolated_ids, size, min_matches)
    candidate_groups = connect_within_groups(
        buckets,
        signatures,
        partial(_compare_signatures, min_matches),
        slice_places,
        find_isolated,
    )

    candidates = representatives.join(
        broadcast_if_small(candidate_groups, materialized=True), "id"
    ).select(
        col("component").alias("group"),
        "id",
        ceil(col("shingles") / _SHINGLES_PER_PLACE).alias("places"),
    )
    candidates = prune_group_members(
        candidates, docs, shingle_words, threshold, slice_places
    )
    texts = docs.selectExpr("id", "text AS payload")
    clusters = connect_within_groups(
        candidates,
        texts,
        partial(_compare_texts, shingle_words, threshold),
        slice_places,
    )

    cluster_by_content = (
        representatives.join(
            broadcast_if_small(clusters, materialized=True), "id", "left"
        )
        .filter("copies > 1 OR component != id")
        .select("content", coalesce("component", "id").alias("class_id"))
    )
    members = sketches.select("id", "content").join(
        broadcast_if_small(cluster_by_content), "content"
    )
    return (
        members.groupBy("id")
        .agg(F.min("class_id").alias("class_id"))
        .filter("class_id != id")
    )


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Return each row's id, ``class_id`` (the minimum id in its cluster) and ``kept`` (whether it has that id).

    Texts match when the weighted Jaccard similarity of their shingles is at least ``threshold`` (0.8). A shingle is
    ``shingle_words`` (5) lowercased, whitespace-separated words, weighted by ``1 + ln(count)``. Pairs below the
    threshold never match directly. With 25 ``bands`` of 5 ``band_rows``, the false negative rate is under 1 in 10,000
    at similarity 0.8 and under 1 in a million at 0.85. Each task compares two slices of ``slice_places`` (1024)
    signatures or short texts; a long text uses several slots.

    Texts shorter than one shingle match only the same words, so null, empty and blank texts form one cluster.
    Rows with a null id have no cluster and are kept. Duplicate rows get the same result. Other columns are ignored.
    """
    rows = select_id_and_text(docs, id_col, text_col)
    return rows.join(
        broadcast_if_small(_find_duplicates(rows, **settings)), "id", "left"
    ).select(
        col("id").alias(id_col),
        coalesce("class_id", "id").alias("class_id"),
        col("class_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as kept, with all their columns."""
    duplicate_ids = _find_duplicates(
        select_id_and_text(docs, id_col, text_col), **settings
    ).select(col("id").alias(id_col))
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return docs.join(duplicate_ids, docs[id_col] == duplicate_ids[id_col], "left_anti")
