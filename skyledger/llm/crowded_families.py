"""Lossless candidate pruning for large groups of similar texts, such as pages generated from one template.

Such texts match on most signature coordinates even though few pairs reach the threshold, and comparing all pairs would
be quadratic. Let ``own`` be the weight of the shingles unique to a text. It contributes to every union but to no
intersection, so

    similarity(a, b) <= (total_a - own_a) / (total_a + own_b)

The member with the lowest unique weight, the group's hub, therefore maximises this bound for every other member. A
text whose bound against the hub is below the threshold has no matches and can be pruned. When texts only add content
to a shared passage, all remaining texts match the hub itself.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from skyledger.llm import minhash
from skyledger.llm.batches import Batches, rebatch, segment_indices, with_memory_cleanup
from skyledger.operators.execution import broadcast_if_small, materialize_as_parquet

_SHINGLE_STATS_SCHEMA = (
    "shingle long, holders long, weight double, text_key long, id long, total double"
)

# Allows for floating-point error, since summation order is not deterministic.
_ROUNDING_TOLERANCE = 1e-6


def _compute_shingle_stats(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle in a batch with its document frequency and the first text that contains it.

    This pre-aggregation means a shingle common to all texts is shuffled only once per batch. Each text also gets a
    placeholder row with weight 0.
    """
    for batch in rebatch(batches, 1 << 20, "text"):
        bags = minhash.build_shingle_bags(batch["text"], width)
        text_keys = batch["text_key"].to_numpy()
        weights = minhash.weight(bags.counts)
        shingles, first_idx, doc_counts = np.unique(
            bags.shingles, return_index=True, return_counts=True
        )
        rows = np.append(
            segment_indices(np.diff(bags.bounds))[0][first_idx], np.arange(len(batch))
        )
        yield pa.record_batch(
            {
                "shingle": np.append(shingles.view(np.int64), text_keys),
                "holders": np.pad(doc_counts, (0, len(batch))),
                "weight": np.pad(weights[first_idx], (0, len(batch))),
                "text_key": text_keys[rows],
                "id": batch["id"].take(rows),
                "total": np.add.reduceat(weights, bags.bounds[:-1])[rows],
            }
        )


def _compute_unique_weights(
    texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each id's unique shingle weight (``own``) and the maximum unique weight a match can have (``room``).

    An id with several texts gets the most permissive of their values.
    """
    texts = texts.withColumn("text_key", xxhash64("id", "text"))
    shingle_stats = texts.mapInArrow(
        with_memory_cleanup(_compute_shingle_stats, width), _SHINGLE_STATS_SCHEMA
    )
    text_aggs = (
        F.min(name).alias(name) for name in ("weight", "text_key", "id", "total")
    )
    max_match_weight = (
        col("total") * (1 + _ROUNDING_TOLERANCE) - col("own")
    ) / threshold - col("total")
    return (
        shingle_stats.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), *text_aggs)
        .filter("holders <= 1")
        .groupBy("id", "text_key")
        .agg(F.sum("weight").alias("own"), F.max("total").alias("total"))
        .withColumn("room", max_match_weight)
        .groupBy("id")
        .agg(F.min("own").alias("own"), F.max("room").alias("room"))
    )


def prune_group_members(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    slice_places: int,
) -> DataFrame:
    """Drop the ``members`` that provably have no match and add an ``is_hub`` column.

    ``members`` has columns ``group``, ``id`` and ``places``; ``texts`` has ``id`` and ``text``. A group that fits
    within ``slice_places`` is compared in a single step anyway, so it is not pruned and has no hub.
    """
    group_sizes = members.groupBy("group").agg(F.sum("places").alias("places"))
    large_groups = materialize_as_parquet(
        group_sizes.filter(col("places") > slice_places).select("group")
    )
    if large_groups.isEmpty():
        return members.withColumn("is_hub", lit(False))
    candidates = materialize_as_parquet(
        members.join(large_groups, "group").select("group", "id").distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id"), materialized=True),
        "id",
        "left_semi",
    )
    weights = materialize_as_parquet(
        _compute_unique_weights(candidate_texts, width, threshold).join(
            candidates, "id"
        )
    )
    hubs = weights.groupBy("group").agg(F.min(struct("own", "id")).alias("hub"))
    flags = weights.join(broadcast_if_small(hubs), "group").selectExpr(
        "id", "id = hub.id AS is_hub", "room < hub.own AS is_alone"
    )
    flagged_members = members.join(broadcast_if_small(flags), "id", "left")
    return flagged_members.filter("is_alone IS NOT TRUE").selectExpr(
        "group", "id", "places", "is_hub IS TRUE AS is_hub"
    )
