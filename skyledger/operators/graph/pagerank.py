"""Weighted PageRank by power iteration, accelerated with reduced rank extrapolation.

Plain power iteration converges slowly on loosely connected graphs. Each node therefore keeps a history of recent
scores, and after each checkpoint, iteration restarts from the linear combination that minimizes the residual. The
weights are computed from a small Gram matrix of score deltas, aggregated over all nodes.
"""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_STEPS_PER_CHECKPOINT = 12

# Score history columns, newest first, and SQL expressions for the deltas between consecutive iterations.
_SCORE_HISTORY_COLUMNS = [
    "score",
    *(f"score_{lag + 1}_ago" for lag in range(_STEPS_PER_CHECKPOINT)),
]
_SCORE_DELTA_EXPRS = [
    f"({newer} - {older})"
    for newer, older in itertools.pairwise(_SCORE_HISTORY_COLUMNS)
]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from edges with a positive ``weight``. Scores sum to 1.

    Iteration stops once no score's relative change exceeds ``tolerance``. Scores of dangling nodes are not
    redistributed, since doing so uniformly would only scale all scores, which are normalised at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError(
            "The damping must be at least 0 and below 1, or the scores would never settle."
        )
    nodes = materialize(edges.selectExpr("explode(array(src, dst)) AS node").distinct())
    transitions = broadcast_if_small(_build_transition_edges(edges, nodes, damping))

    scores = nodes.withColumn("score", lit(1.0))
    last_residual, extrapolating = math.inf, True
    while True:
        history, metrics = _iterate_to_checkpoint(scores, transitions)
        if (metrics["worst_change"] or 0) <= tolerance:
            return history.select(
                "node", (col("score") / metrics["total"]).alias("score")
            )
        # Plain power iteration shrinks the residual by at least this factor, so falling back to it always converges.
        extrapolating &= (
            metrics["residual"] <= last_residual * damping**_STEPS_PER_CHECKPOINT
        )
        last_residual = metrics["residual"]
        weights = (
            _solve_extrapolation_weights(metrics["products"])
            if extrapolating
            else [1.0]
        )
        weighted_sum = " + ".join(
            f"double('{weight}') * {score}"
            for weight, score in zip(weights, _SCORE_HISTORY_COLUMNS, strict=False)
        )
        scores = history.selectExpr("node", f"{weighted_sum} AS score")


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (``share``), and add self-loops to retain score history."""
    share = damping * col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    self_loops = nodes.selectExpr(
        "node AS src", "node AS dst", "0d AS share", "true AS is_loop"
    )
    return edges.select(
        "src", "dst", share.alias("share"), lit(False).alias("is_loop")
    ).unionByName(self_loops)


def _iterate_to_checkpoint(
    scores: DataFrame, transitions: DataFrame
) -> tuple[DataFrame, dict]:
    """Run power iteration up to the next checkpoint, and return the score history and convergence metrics."""
    history = scores.selectExpr(
        "node", "score", *(f"0d AS {older}" for older in _SCORE_HISTORY_COLUMNS[1:])
    )
    update_exprs = [
        expr("1 + sum(share * score) AS score"),
        *(
            expr(f"sum(IF(is_loop, {newer}, 0)) AS {older}")
            for newer, older in itertools.pairwise(_SCORE_HISTORY_COLUMNS)
        ),
    ]
    join_condition = expr("node = src")
    dst_node = expr("dst AS node")
    for _ in range(_STEPS_PER_CHECKPOINT):
        history = (
            history.join(transitions, join_condition)
            .groupBy(dst_node)
            .agg(*update_exprs)
        )
    products = ", ".join(
        f"sum({a} * {b})"
        for a, b in itertools.combinations_with_replacement(_SCORE_DELTA_EXPRS, 2)
    )
    return materialize_with_metrics(
        history,
        total=F.sum("score"),
        residual=expr(f"sum(abs({_SCORE_DELTA_EXPRS[0]}))"),
        worst_change=expr(f"max(abs({_SCORE_DELTA_EXPRS[0]}) / greatest(score, 1))"),
        products=expr(f"array({products})"),
    )


def _solve_extrapolation_weights(upper_triangle: list[float]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the residual, given the deltas' Gram matrix (upper triangle)."""
    gram = np.empty((len(_SCORE_DELTA_EXPRS), len(_SCORE_DELTA_EXPRS)))
    rows, columns = np.triu_indices_from(gram)
    gram[rows, columns] = gram[columns, rows] = upper_triangle
    scale = 1 / np.sqrt(np.diag(gram))
    # The deltas are nearly collinear; a small ridge term keeps the system non-singular.
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(scale)), scale
    )
    return weights / weights.sum()
