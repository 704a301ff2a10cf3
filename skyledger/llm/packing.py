"""Pack tokenised documents into training sequences using hierarchical best-fit bin packing.

Each leaf task packs its partition of the pieces and emits the sequences that are nearly full. The remaining bins
become items for its parent, which packs them together with those from sibling tasks, and so on up to the root.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from skyledger.llm.batches import offsets
from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    collect_metrics,
    materialize_as_parquet,
)

# An item is a piece or a bin of pieces, with their row ids in ``rows`` and positions in ``offsets``.
# ``tag`` breaks ties.
_BIN_SCHEMA = "node long, tag long, size long, rows array<long>, offsets array<long>, closed boolean"


def split_into_pieces(
    tokens: DataFrame, capacity: int, end_id: int | None = None, id_col: str = "doc_id"
) -> DataFrame:
    """Split each document's ``ids``, plus ``end_id`` if given, into pieces of ``capacity``; the last may be shorter.

    Returns the id, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``ids``. Null ``ids`` are treated as
    an empty document, which produces no pieces unless ``end_id`` is set. Other columns are ignored.
    """
    suffix = array(*([] if end_id is None else [lit(end_id)])).cast("array<int>")
    documents = tokens.select(
        id_col, coalesce(concat("ids", suffix), suffix).alias("ids")
    )
    starts = sequence(lit(0), greatest(F.size("ids") - 1, lit(0)), lit(capacity))
    pieces = transform(starts, lambda start: F.slice("ids", start + 1, capacity))
    return (
        documents.select(id_col, posexplode(pieces).alias("piece", "ids"))
        .filter(F.size("ids") > 0)
        .select(
            id_col,
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            F.size("ids").cast("long").alias("length"),
            "ids",
        )
    )


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin that has room for it, and return each item's bin id."""
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    assignments = []
    for size in sizes:
        # Bit r of the mask is set while some bin has exactly r free, so the best fit is the lowest set bit >= `size`.
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
        assignments.append(bin_id)
    return assignments


def _pack_node(
    capacity: int, full_size: float, max_open: int, items: pa.Table
) -> pa.Table:
    """Pack one node's items, largest first. Of the bins below ``full_size``, the ``max_open`` emptiest stay open."""
    items = items.sort_by([("size", "descending"), ("tag", "ascending")])
    assignments = np.array(best_fit(items["size"].to_pylist(), capacity))
    items = items.take(np.argsort(assignments, kind="stable"))
    bounds = offsets(np.bincount(assignments))
    cumulative_sizes = offsets(items["size"].to_numpy())
    bin_sizes = np.diff(cumulative_sizes[bounds])

    piece_counts = pc.list_value_length(items["rows"]).to_numpy()
    item_offsets = cumulative_sizes[:-1] - np.repeat(
        cumulative_sizes[bounds[:-1]], np.diff(bounds)
    )
    piece_offsets = pc.list_flatten(items["offsets"]).to_numpy() + np.repeat(
        item_offsets, piece_counts
    )
    is_closed = bin_sizes >= full_size
    is_closed[np.argsort(bin_sizes, kind="stable")[max_open:]] = True
    return pa.table(
        {
            "node": items["node"].take(bounds[:-1]),
            "tag": items["tag"].take(bounds[:-1]),
            "size": bin_sizes,
            "rows": pa.ListArray.from_arrays(
                offsets(piece_counts)[bounds], pc.list_flatten(items["rows"]).to_numpy()
            ),
            "offsets": pa.ListArray.from_arrays(
                offsets(piece_counts)[bounds], piece_offsets
            ),
            "closed": is_closed,
        }
    )


def _pack_level(
    items: DataFrame, capacity: int, full_size: float, max_open: int
) -> DataFrame:
    nodes = items.groupBy("node")
    return materialize(
        nodes.applyInArrow(
            lambda node: _pack_node(capacity, full_size, max_open, node), _BIN_SCHEMA
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
    fill_threshold: float = 0.995,
    node_items: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens, adding each piece's ``sequence_id`` and ``offset``.

    Pieces are contiguous from offset 0. Each task packs about ``node_items`` items, and ``fan_in`` tasks share a
    parent. A sequence is closed once its fill ratio reaches ``fill_threshold``. If a task has more open sequences
    than its parent can accept, the fullest are closed as they are. The tree processes only lengths, not token ids.

    Partitioning and tie-breaking use a hash of ``keys``, so which pieces share a sequence does not depend on the
    input partitioning. Rows with null or duplicate keys are packed like any other. A null length counts as 0, and a
    length outside 0 to ``capacity`` is an error. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    if fan_in < 2:
        raise ValueError("A parent needs at least two children.")
    pieces = pieces.drop("sequence_id", "offset")
    indexed_pieces = materialize_as_parquet(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            xxhash64(*keys).alias("tag"),
            coalesce(col(length_col).cast("long"), lit(0)).alias("size"),
            struct("*").alias("piece"),
        )
    )
    metrics = collect_metrics(
        indexed_pieces,
        items=count("*"),
        misfits=count_if(~col("size").between(0, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have a length outside 0 to {capacity}."
        )

    num_nodes = max(1, math.ceil(metrics["items"] / node_items))
    # Partition rows with duplicate keys by row id instead, to avoid skewing a single leaf.
    duplicate_tags = broadcast_if_small(
        indexed_pieces.groupBy("tag").count().filter("count > 1")
    )
    items = indexed_pieces.join(duplicate_tags, "tag", "left").selectExpr(
        f"pmod(IF(count IS NULL, tag, xxhash64(row)), {num_nodes}) AS node",
        "tag",
        "size",
        "array(row) AS rows",
        "array(0L) AS offsets",
    )
    closed_bins_by_level = []
    while num_nodes:
        max_open = max(1, node_items // fan_in) if num_nodes > 1 else 0
        bins = _pack_level(items, capacity, fill_threshold * capacity, max_open)
        closed_bins_by_level.append(bins.filter("closed"))
        items = bins.filter("NOT closed").withColumn("node", expr(f"node DIV {fan_in}"))
        num_nodes = math.ceil(num_nodes / fan_in) if num_nodes > 1 else 0

    assignments = reduce(DataFrame.unionByName, closed_bins_by_level).selectExpr(
        "rows[0] AS sequence_id", "inline(arrays_zip(rows, offsets)) AS (row, offset)"
    )
    return indexed_pieces.join(broadcast_if_small(assignments), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``offsets`` of its pieces for attention masks."""
    parts = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return parts.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )
