"""Exact k-nearest-neighbour search on the globe, avoiding all-pairs comparisons in dense areas.

Points are indexed in a hierarchical 3D grid, which needs no special handling of the poles
or the antimeridian. The smallest cell containing a point and at least k others bounds its
search radius, and only nearby cells at that level are searched. Few points can search any
given cell, because each of them lies in a sparse cell at the next finer level, so the
number of candidate pairs grows linearly with the number of points.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import COORDINATE_COLUMNS
from airstrata.functions import geo
from airstrata.functions.base import sum_of
from airstrata.operators.joins import null_safe_join
from airstrata.sources.scratch import eager_checkpoint

NEIGHBOUR_COLUMNS = ("neighbour_latitude", "neighbour_longitude")

_AXES = ("x", "y", "z")
_CUBE_KEYS = ("level", "cube_x", "cube_y", "cube_z")

# Coordinates have seven decimal places, a precision of about one centimetre.
_MIN_CUBE_KM = 2e-5
_ROUNDING_TOLERANCE_KM = 1e-8


def find_nearest_neighbours(
    points: DataFrame, k: int, max_distance_km: float
) -> DataFrame:
    """Return up to ``k`` nearest neighbours within ``max_distance_km`` of each point.

    ``points`` must be distinct and valid. Ties are broken by latitude, then longitude.
    """

    def to_cell_index(position: Column) -> Column:
        """Return the cell index on one axis. Width starts at ``max_distance_km`` and halves per level."""
        return F.floor(position / max_distance_km * F.pow(2, "level"))

    max_level = max(0, math.ceil(math.log2(max_distance_km / _MIN_CUBE_KM)))
    indexed_points = (
        eager_checkpoint(points.select(*COORDINATE_COLUMNS, *geo.cartesian_columns()))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
        .withColumns({f"cube_{axis}": to_cell_index(F.col(axis)) for axis in _AXES})
    )

    search_cells = _compute_search_radii(indexed_points, k, max_distance_km)
    radius = F.col("radius")
    for axis in _AXES:
        cell_range = F.sequence(
            to_cell_index(F.col(axis) - radius), to_cell_index(F.col(axis) + radius)
        )
        search_cells = search_cells.withColumn(f"cube_{axis}", F.explode(cell_range))

    neighbours = indexed_points.select(
        *_CUBE_KEYS, *COORDINATE_COLUMNS, F.struct(*_AXES)
    ).toDF(*_CUBE_KEYS, *NEIGHBOUR_COLUMNS, "other")
    chord_km = F.sqrt(
        sum_of(F.pow(F.col(axis) - F.col(f"other.{axis}"), 2) for axis in _AXES)
    )
    candidates = (
        # Force a sort-merge join: Spark's size estimate ignores that each point occurs once per level.
        search_cells.join(neighbours.hint("merge"), list(_CUBE_KEYS))
        .filter(chord_km <= radius)
        .filter("latitude != neighbour_latitude OR longitude != neighbour_longitude")
        .select(
            *COORDINATE_COLUMNS,
            *NEIGHBOUR_COLUMNS,
            geo.distance_km(*NEIGHBOUR_COLUMNS).alias("distance_km"),
        )
        .filter(F.col("distance_km") <= max_distance_km)
    )
    distance_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
        "distance_km", *NEIGHBOUR_COLUMNS
    )
    return (
        candidates.withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .selectExpr(
            *COORDINATE_COLUMNS,
            "bigint(place) AS neighbour_rank",
            *NEIGHBOUR_COLUMNS,
            "distance_km",
        )
    )


def _compute_search_radii(
    indexed_points: DataFrame, k: int, max_distance_km: float
) -> DataFrame:
    """Return each point's search ``level`` and a ``radius`` guaranteed to contain its neighbours."""
    dense_cells = (
        indexed_points.groupBy(*_CUBE_KEYS)
        .agg(
            F.count("*").alias("members"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        .filter(F.col("members") > k)
    )

    def max_axis_distance(axis: str) -> Column:
        return F.greatest(
            F.col(axis) - F.col(f"min_{axis}"), F.col(f"max_{axis}") - F.col(axis)
        )

    max_corner_distance = F.sqrt(
        sum_of(F.pow(max_axis_distance(axis), 2) for axis in _AXES)
    )
    return (
        null_safe_join(indexed_points, dense_cells.hint("merge"), _CUBE_KEYS, "left")
        .groupBy(*COORDINATE_COLUMNS, *_AXES)
        .agg(
            F.max(F.nvl2("members", "level", F.lit(0))).alias("level"),
            (
                F.least(F.min(max_corner_distance), F.lit(max_distance_km))
                + _ROUNDING_TOLERANCE_KM
            ).alias("radius"),
        )
    )
