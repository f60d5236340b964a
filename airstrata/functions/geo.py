"""Distances and grid cells for rows with ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_coordinates() -> Column:
    return F.isnotnull("latitude") & F.isnotnull("longitude")


def has_valid_coordinates() -> Column:
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def distance_km(other_latitude: str, other_longitude: str) -> Column:
    """Compute the great-circle (haversine) distance from the row's point to another.

    Coordinates are subtracted as decimals, so points that lie symmetrically
    around another get exactly equal distances.
    """

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    delta_lat = F.abs(F.col(other_latitude) - F.col("latitude"))
    delta_lon = F.abs(F.col(other_longitude) - F.col("longitude"))
    cos_lat_product = F.cos(F.radians("latitude")) * F.cos(F.radians(other_latitude))
    angle_haversine = haversine(delta_lat) + cos_lat_product * haversine(
        F.least(delta_lon, 360 - delta_lon)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(angle_haversine, F.lit(1.0))))


def cartesian_columns() -> list[Column]:
    """Return the Earth-centered Cartesian coordinates ``x``, ``y`` and ``z`` in kilometers."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return [
        (xy_radius * F.cos(longitude)).alias("x"),
        (xy_radius * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    ]


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Return the row's grid indices ``cell_y`` and ``cell_x``, floored with exact arithmetic."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("long").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("long").alias("cell_x"),
    ]
