"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with bounded quantisation error.

A unit vector ``u`` is stored as ``scale * codes``, with a residual of norm ``error``. By Cauchy-Schwarz,

    cos(u, v) <= scale_u * scale_v * (codes_u . codes_v) + error_u + error_v + error_u * error_v

so a pair whose bound is below the threshold cannot match. Only the codes, a quarter of the bytes, are replicated to
every tile of a label. Full vectors are shuffled only to the few tiles where they have a candidate match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import from_binary, to_binary
from skyledger.llm.linking import (
    find_connected_components,
    assign_slice,
    explode_tiles,
    union_components,
)
from skyledger.llm.vectors import (
    is_valid_vector,
    paired_dot_products,
    rescale_rows,
    to_matrix,
    normalize_rows,
)
from skyledger.operators.execution import broadcast_if_small, materialize_as_parquet

# Dot products of int8 codes are exact in float32 up to this many dimensions: 1040 * 127 * 127 < 2 ** 24.
_EXACT_FLOAT_DIMENSIONS = 1040

# Tolerance for the rounding error from scaling and comparing a dot product, which stays below 1e-6.
_ROUNDING = 1e-5

# Number of tile rows per matrix multiplication.
_STRIP_ROWS = 256


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalise and quantise each vector, returning its int8 ``codes``, ``scale`` and residual norm (``error``)."""
    lengths = vectors.value_lengths().to_numpy()
    order = np.argsort(lengths, kind="stable")
    chunks = []
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        unit_vectors = normalize_rows(to_matrix(vectors.take(rows)))
        scale = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit_vectors / scale).astype(np.int8)
        error = np.linalg.norm(unit_vectors - scale * codes, axis=1)
        chunks.append(
            pa.StructArray.from_arrays(
                [to_binary(codes), scale[:, 0], error], ["codes", "scale", "error"]
            )
        )
    return pa.concat_arrays(chunks).take(np.argsort(order))


def find_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the row indices of each unique pair in a tile whose upper bound reaches the threshold."""
    codes = from_binary(tile["codes"], np.int8)
    dtype = np.float32 if codes.shape[1] <= _EXACT_FLOAT_DIMENSIONS else np.float64
    codes = codes.astype(dtype)
    scale, error = (tile[name].to_numpy().astype(dtype) for name in ("scale", "error"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows, columns = (
        np.flatnonzero(tile["slice"].to_numpy() == slice_id) for slice_id in (low, high)
    )
    column_codes = codes[columns].T
    for start in range(0, len(rows), _STRIP_ROWS):
        chunk = rows[start : start + _STRIP_ROWS]
        upper_bound = (
            (codes[chunk] @ column_codes) * scale[chunk, None] * scale[columns]
        )
        upper_bound += error[chunk, None] + np.outer(1 + error[chunk], error[columns])
        left, right = np.nonzero(upper_bound >= threshold - _ROUNDING)
        left, right = chunk[left], columns[right]
        yield (
            (left[left < right], right[left < right]) if low == high else (left, right)
        )


def _screen_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the rows of a tile that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for left, right in find_candidate_pairs(tile, threshold):
        is_candidate[left] = is_candidate[right] = True
    return tile.select(["id", "slice", "low", "high"]).filter(is_candidate)


def _verify_candidates(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidates by exact cosine; return each linked vector's link count and minimum connected id."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = rescale_rows(to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in find_candidate_pairs(tile, threshold):
        is_match = (
            paired_dot_products(vectors, left, vectors, right)
            / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_components(roots, left, right)
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _compute_tile_links(
    distinct_vectors: DataFrame, threshold: float, slice_rows: int
) -> DataFrame:
    """Run ``_screen_candidates`` on every tile, then ``_verify_candidates`` on the remaining rows."""
    tile_key = ["label", "length", "low", "high"]
    slice_counts = distinct_vectors.groupBy("label", "length").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    candidates = (
        distinct_vectors.select("id", "label", "length", "codes", "scale", "error")
        .join(broadcast_if_small(slice_counts), ["label", "length"])
        .withColumn("slice", assign_slice("id", col("slices")))
        .select("*", explode_tiles(col("slice"), col("slices")))
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _screen_candidates(threshold, tile),
            "id long, slice int, low int, high int",
        )
    )
    return (
        materialize_as_parquet(candidates)
        .join(distinct_vectors.drop("content"), "id")
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _verify_candidates(threshold, tile),
            "id long, links long, root long",
        )
    )


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    slice_rows: int = 4096,
) -> DataFrame:
    """Link all vectors that share a label and have a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other vectors linked directly),
    ``component_id`` (the minimum id in its connected component, including its own) and ``kept`` (whether it has that
    minimum id). Without ``label_col``, all vectors are compared. Identical vectors are deduplicated before comparison,
    and each label is split into slices of about ``slice_rows`` rows, two per task. Pairs are never shuffled.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a null or non-finite
    element. Vectors of different lengths are never linked. A row with a null id has no component and is not kept.
    Duplicate rows count as one vector and get the same result. Other columns are ignored.
    """
    if not threshold <= 1:
        raise ValueError("No cosine is above 1.")
    rows = embeddings.select(
        col(id_col).cast("long").alias("id"),
        (col(label_col) if label_col else lit(0)).alias("label"),
        col(vector_col).alias("vector"),
    )
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector(col("vector"))
    )
    fingerprint = struct(
        *(
            xxhash64(lit(salt), "label", "vector").alias(salt)
            for salt in ("first", "second")
        )
    )
    rows = rows.withColumn("content", when(is_valid, fingerprint))

    distinct_vectors = materialize_as_parquet(
        rows.filter(is_valid)
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            count_distinct("id").alias("copies"),
            first("label").alias("label"),
            first("vector").alias("vector"),
        )
        .withColumn(
            "quantised",
            arrow_udf(quantise, "codes binary, scale double, error double")("vector"),
        )
        .select(
            "content",
            "id",
            "copies",
            "label",
            "vector",
            size("vector").alias("length"),
            "quantised.*",
        )
    )
    tile_links = materialize_as_parquet(
        _compute_tile_links(distinct_vectors, threshold, slice_rows)
    )
    linked_vectors = (
        distinct_vectors.select("content", "id", "copies")
        .join(tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(
            find_connected_components(
                tile_links.selectExpr("id AS src", "root AS dst")
            ),
            "id",
            "left",
        )
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
        .filter("links > 0")
    )
    component_id = coalesce("component", "id")
    return rows.join(broadcast_if_small(linked_vectors), "content", "left").select(
        col("id").alias(id_col),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("id"), lit(False)).alias("kept"),
    )
