"""Hop counts, shortest paths and earliest arrivals. Each iteration expands only the frontier of improved rows."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
)

from skyledger.operators.execution import broadcast_if_small, materialize

_WORD_BITS = 64

_STEPS_PER_CHECKPOINT = 2


def _iterate_until_converged(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the checkpointed state after each call to ``step_fn`` until no row is marked ``improved``."""
    while True:
        state = materialize(step_fn(state))
        yield state
        if state.filter("improved").isEmpty():
            return


def _get_converged_state(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return reduce(lambda _, latest: latest, _iterate_until_converged(state, step_fn))


def _path_cost(length: Column, legs: Column | int) -> Column:
    """Build a cost struct so that ``min`` selects the shortest path, breaking ties by fewest legs."""
    return struct(length.alias("length"), lit(legs).alias("legs"))


def _relax_costs(
    state: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum ``cost`` per key, marked ``improved`` if a candidate is new or lowers the current cost."""
    current = state.select(
        *keys, col("cost").withField("is_offer", lit(False)).alias("cost")
    )
    candidates = candidates.select(
        *keys, col("cost").withField("is_offer", lit(True)).alias("cost")
    )
    best = (
        current.unionByName(candidates).groupBy(*keys).agg(F.min("cost").alias("best"))
    )
    return best.select(
        *keys,
        col("best").dropFields("is_offer").alias("cost"),
        expr("best.is_offer AS improved"),
    )


def count_reachable_by_hops(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the other ``nodes`` at each exact distance in ``hops`` from each ``source``.

    Uses multi-source breadth-first search, following Then et al., "The More the Merrier" (2014): each node
    tracks the sources that have reached it in a bitset, 64 per row, instead of one row per pair.
    """
    adjacency = broadcast_if_small(edges.selectExpr(*group_cols, "src AS node", "dst"))
    sources = materialize(
        adjacency.select(*group_cols, "node")
        .distinct()
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(*group_cols).orderBy("node")) - 1,
        )
        .selectExpr(
            *group_cols,
            "node",
            f"number DIV {_WORD_BITS} AS word",
            f"number % {_WORD_BITS} AS bit",
        )
    )
    source_mask = expr("shiftleft(1L, bit)")
    initial_state = sources.withColumns(
        {"seen": source_mask, "new": source_mask, "improved": lit(True)}
    )

    def expand_frontier(state: DataFrame) -> DataFrame:
        reached = state.filter("improved").join(adjacency, [*group_cols, "node"])
        return (
            state.selectExpr(*group_cols, "node", "word", "seen", "0L AS new")
            .unionByName(
                reached.selectExpr(
                    *group_cols, "dst AS node", "word", "0L AS seen", "new"
                )
            )
            .groupBy(*group_cols, "node", "word")
            .agg(
                expr("bit_or(seen | new) AS seen"),
                expr("bit_or(new) & ~bit_or(seen) AS new"),
            )
            .withColumn("improved", col("new") != 0)
        )

    frontiers = (
        state.filter("improved").selectExpr(
            *group_cols, "word", "new", f"{hops} AS hops"
        )
        for hops, state in enumerate(
            _iterate_until_converged(initial_state, expand_frontier), start=1
        )
    )
    return (
        reduce(DataFrame.unionByName, frontiers)
        .withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter("bit_get(new, bit) = 1")
        .groupBy(*group_cols, "word", "bit", "hops")
        .agg(count("*").alias("nodes"))
        .join(sources, [*group_cols, "word", "bit"])
        .selectExpr(*group_cols, "node AS source", "hops", "nodes")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum ``length`` from each ``source`` to every other reachable ``node``, breaking ties by ``legs``.

    Edges must have a positive ``length``, with a data type wide enough to hold path totals. Only paths that
    improved in the previous iteration are joined to the edges.
    """
    adjacency = broadcast_if_small(
        edges.selectExpr("src AS node", "dst", "length AS step")
    )
    initial_state = adjacency.select(
        col("node").alias("source"),
        col("dst").alias("node"),
        _path_cost(adjacency.step, 1).alias("cost"),
    )
    next_cost = _path_cost(col("cost.length") + col("step"), col("cost.legs") + 1)

    def expand_frontier(state: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_CHECKPOINT):
            reached = (
                state.filter("improved").join(adjacency, "node").filter("dst != source")
            )
            state = _relax_costs(
                state,
                reached.withColumns({"node": col("dst"), "cost": next_cost}),
                ["source", "node"],
            )
        return state

    paths = _get_converged_state(
        materialize(initial_state.withColumn("improved", lit(True))), expand_frontier
    )
    return paths.select("source", "node", "cost.*")


def earliest_arrivals(
    timetable: DataFrame, source: str, min_transfer: int, group_cols: Sequence[str]
) -> DataFrame:
    """Find the earliest ``arrival`` and its number of ``legs`` for every other ``node`` reachable from ``source``.

    ``departs`` and ``arrives`` must be non-negative integer times, and each connection needs a layover of at least
    ``min_transfer``. Iteration n finds itineraries with n legs, so ties on arrival time go to the fewest legs.
    """
    node_key = [*group_cols, "node"]
    legs = timetable.filter(col("dst") != source).withColumnRenamed("src", "node")
    nonstop = (
        legs.filter(col("node") == source)
        .groupBy(*group_cols, col("dst").alias("node"))
        .agg(_path_cost(F.min("arrives"), 1).alias("cost"), lit(True).alias("improved"))
    )

    def expand_frontier(state: DataFrame) -> DataFrame:
        candidates = (
            legs.join(
                broadcast_if_small(state.filter("improved"), materialized=True),
                node_key,
            )
            .filter(col("departs") >= col("cost.length") + min_transfer)
            .withColumns(
                {
                    "node": col("dst"),
                    "cost": _path_cost(col("arrives"), col("cost.legs") + 1),
                }
            )
        )
        return _relax_costs(state, candidates, node_key)

    return _get_converged_state(materialize(nonstop), expand_frontier).selectExpr(
        *node_key, "bigint(cost.length) AS arrival", "cost.legs"
    )
