"""Community detection by greedy modularity optimization, with parallel merges in each iteration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from skyledger.operators.execution import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)
from skyledger.operators.keys import first_per_key


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by a representative node. Edges must have a ``weight``.

    Every node starts in its own community. In each iteration, a community merges into the neighbour with the
    highest modularity gain, provided that neighbour does not also move. Once no merge improves modularity,
    communities with at least half of their weight on external edges keep merging, so every final community has
    an ``internal_share`` above 0.5. That share is relative to ``community_weight``, its members' total weight.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "double(weight) AS weight"
    )
    community_edges, metrics = materialize_with_metrics(
        _sum_edge_weights(symmetric_edges), total=F.sum("weight")
    )
    members = community_edges.selectExpr("src AS node", "src AS community").distinct()
    while True:
        candidates = materialize(
            _find_merge_candidates(community_edges, metrics["total"])
        )
        merge_rule = next(
            (
                rule
                for rule in ("gain > 0", "is_weak")
                if not candidates.filter(rule).isEmpty()
            ),
            None,
        )
        if merge_rule is None:
            return members.join(_compute_cohesion(community_edges), "community")
        merges = materialize_as_parquet(_resolve_merges(candidates.filter(merge_rule)))
        community_edges = materialize(
            _sum_edge_weights(
                _relabel_communities(
                    _relabel_communities(community_edges, "src", merges), "dst", merges
                )
            )
        )
        members = _relabel_communities(members, "community", merges)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _find_merge_candidates(edges: DataFrame, total_weight: float) -> DataFrame:
    """Find each community's highest-gain neighbour, if any. Ties are broken by hash so chains merge in parallel."""
    src_window = Window.partitionBy("src")
    dst_window = Window.partitionBy("dst")
    scored = (
        edges.withColumn("other_weight", F.sum("weight").over(dst_window))
        .withColumn("own_weight", F.sum("weight").over(src_window))
        .withColumn(
            "is_weak",
            F.sum(expr("IF(src = dst, weight, -weight)")).over(src_window) <= 0,
        )
        .filter("src != dst")
        .select(
            "src",
            "dst",
            "is_weak",
            (
                col("weight") - col("own_weight") * col("other_weight") / total_weight
            ).alias("gain"),
            expr(
                "(own_weight, hash(src), src) < (other_weight, hash(dst), dst) AS is_smaller"
            ),
        )
    )
    return first_per_key(scored, ["src"], [desc("gain"), F.hash("src", "dst"), "dst"])


def _resolve_merges(candidates: DataFrame) -> DataFrame:
    """Select non-conflicting merges. To break cycles, a community cannot merge into a smaller merge candidate."""
    proposers = candidates.selectExpr("src AS dst", "true AS partner_wishes")
    eligible = candidates.join(proposers, "dst", "left").filter(
        "is_smaller OR partner_wishes IS NULL"
    )
    return eligible.join(
        eligible.selectExpr("src AS dst"), "dst", "left_anti"
    ).selectExpr("src old", "dst new")


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, col(column) == col("old"), "left")
    return joined.withColumn(column, coalesce("new", column)).drop("old", "new")


def _compute_cohesion(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("community")).agg(
        F.sum("weight").alias("community_weight"),
        expr("sum(IF(src = dst, weight, 0)) / sum(weight) AS internal_share"),
    )
