"""Exact k-nearest-neighbour search on the globe, without a cross join.

Points are indexed in hierarchical cubic grids around the unit sphere. A cell containing a point and enough others
gives an upper bound on the distance to that point's k-th neighbour. Only cells within that radius are searched, at
the level whose cell size is about the radius, so dense regions use fine cells and sparse regions use coarse ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
)

from skyledger.functions.geo import (
    DISTANCE_DECIMALS,
    EARTH_RADIUS_KM,
    great_circle_km,
    unit_vector,
)
from skyledger.functions.measures import sum_columns
from skyledger.operators.execution import materialize
from skyledger.operators.keys import top_per_key

_AXES = ("x", "y", "z")
_CELL_KEY = ["level", *(f"cell_{axis}" for axis in _AXES)]

# Level 0 is a single cell enclosing the sphere. Each level halves the cell width, down to about 25 metres.
_GRID_EXTENT = 4.0
_FINEST_LEVEL = 20

# Pads the search radius to include points that tie with it once distances are rounded.
_RADIUS_TOLERANCE = 2 * 10**-DISTANCE_DECIMALS / EARTH_RADIUS_KM


def _cell_index(coordinate: Column) -> Column:
    return floor((coordinate + 1) * F.pow(2, "level") / _GRID_EXTENT)


def _assign_grid_cells(points: DataFrame) -> DataFrame:
    with_vectors = points.withColumns(unit_vector("lat", "lon"))
    with_levels = with_vectors.withColumn(
        "level", explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    )
    return with_levels.withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES}
    )


def _with_search_radius(
    queries: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Add a search ``radius`` (unit-sphere chord length) covering ``k`` other points, or all if there are fewer."""
    bounding_boxes = indexed_points.groupBy(*_CELL_KEY).agg(
        count("*").alias("points"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    max_distance = sqrt(
        sum_columns(
            expr(f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)") for a in _AXES
        )
    )
    return (
        _assign_grid_cells(queries)
        .join(bounding_boxes.filter(f"points > {k} OR level = 0"), _CELL_KEY)
        .groupBy("id", "lat", "lon", *_AXES)
        .agg((F.min(max_distance) + _RADIUS_TOLERANCE).alias("radius"))
    )


def _cells_to_search(queries: DataFrame) -> DataFrame:
    """Explode each query into the grid cells (at most 27) that cover its search ``radius``."""
    radius = col("radius")
    level = greatest(
        least(floor(log2(_GRID_EXTENT / radius)), lit(_FINEST_LEVEL)), lit(0)
    )
    cells = queries.withColumn("level", level.cast("int"))
    for axis in _AXES:
        cell_indices = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        cells = cells.withColumn(f"cell_{axis}", explode(cell_indices))
    return cells


def nearest_neighbours(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest other points for each query, with no distance limit. Ties are broken by lowest id.

    Both inputs must have a unique ``id`` and finite ``lat`` and ``lon``. The result has ``id``, ``position``,
    ``neighbour`` and ``distance_km``.
    """
    # Ties are broken by id, so only the first k + 1 points at the same coordinates can be selected.
    candidates = top_per_key(
        points.select("id", "lat", "lon"), ["lat", "lon"], ["id"], k + 1
    )
    indexed_points = _assign_grid_cells(materialize(candidates))
    neighbours = indexed_points.selectExpr(
        *_CELL_KEY, "id AS neighbour", "lat AS other_lat", "lon AS other_lon"
    )
    candidate_pairs = (
        _cells_to_search(
            _with_search_radius(queries.select("id", "lat", "lon"), indexed_points, k)
        )
        .join(neighbours, _CELL_KEY)
        .filter("id != neighbour")
        .select(
            "id",
            "neighbour",
            great_circle_km("lat", "lon", "other_lat", "other_lon").alias(
                "distance_km"
            ),
        )
    )
    nearest = top_per_key(candidate_pairs, ["id"], ["distance_km", "neighbour"], k)
    return nearest.select("id", "position", "neighbour", "distance_km")
