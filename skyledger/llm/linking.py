"""Candidate tiling and connected components, spreading large groups and high-degree nodes across tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from skyledger.llm.batches import Batches, rebatch, with_memory_cleanup
from skyledger.operators.execution import broadcast_if_small, materialize

EDGE_SCHEMA = "src long, dst long"


def assign_slice(id_col: str, num_slices: Column, salt: Column | int = 0) -> Column:
    """Hash each row to a slice id below ``num_slices``. Each ``salt`` gives a different assignment."""
    return pmod(xxhash64(id_col, lit(salt)), num_slices).cast("int")


def explode_tiles(slice_id: Column, num_slices: Column) -> Column:
    """Emit a (``low``, ``high``) row for each tile pairing ``slice_id`` with one of the first ``num_slices`` slices."""

    def make_tile(other_id: Column) -> Column:
        return struct(
            least(slice_id, other_id).alias("low"),
            greatest(slice_id, other_id).alias("high"),
        )

    return inline(transform(sequence(lit(0), (num_slices - 1).cast("int")), make_tile))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest and return the updated roots.

    ``roots`` maps each node to the minimum index in its component; initialise it with ``arange``.
    """
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(
    links_per_task: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into star graphs, each centred on the minimum node of its component."""
    for batch in rebatch(batches, links_per_task):
        nodes, endpoints = np.unique(
            np.concatenate([batch["src"], batch["dst"]]), return_inverse=True
        )
        roots = nodes[union_components(np.arange(len(nodes)), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        )


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``hub``, the minimum of each ``src`` and its neighbours.

    Uses a join rather than a window so that Spark can split a skewed key.
    """
    min_neighbours = edges.groupBy("src").agg(least("src", F.min("dst")).alias("hub"))
    return edges.join(broadcast_if_small(min_neighbours), "src")


def find_connected_components(
    edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return each ``id`` that is connected to another node, with the minimum id in its ``component``.

    Each iteration first contracts batches of ``links_per_task`` edges into stars. If batches assign conflicting roots,
    the large-star and small-star steps of Kiveris et al. (2014) propagate minimum ids between them, so even a long
    chain converges in a few iterations.
    """
    while True:
        edges = materialize(edges.select("src", "dst"))
        num_tasks = max(1, math.ceil(edges.count() / links_per_task))
        stars = materialize(
            edges.coalesce(num_tasks).mapInArrow(
                with_memory_cleanup(_contract_to_stars, links_per_task), EDGE_SCHEMA
            )
        )
        roots = materialize(
            stars.selectExpr("explode(array(src, dst)) AS id", "dst")
            .groupBy("id")
            .agg(
                F.min("dst").alias("component"),
                (F.min("dst") != F.max("dst")).alias("disputed"),
            )
        )
        if not roots.filter("disputed").count():
            return roots.drop("disputed")
        undirected = stars.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        large_star = materialize(
            _add_min_neighbour(undirected)
            .filter("dst > src")
            .selectExpr("dst AS src", "hub AS dst")
        )
        edges = (
            _add_min_neighbour(large_star)
            .selectExpr("IF(dst = hub, src, dst) AS src", "hub AS dst")
            .distinct()
        )
