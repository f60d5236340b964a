"""Geospatial AQI reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import COORDINATE_COLUMNS
from airstrata.functions import clock, geo, scoring
from airstrata.layers.views import get_scored_hours
from airstrata.operators.components import find_connected_components
from airstrata.operators.grouping import MergeableAggregate, with_group_totals
from airstrata.operators.neighbours import NEIGHBOUR_COLUMNS, find_nearest_neighbours
from airstrata.sources.scratch import eager_checkpoint

_DAY_CELL_KEYS = ("reading_day", "cell_y", "cell_x")

# Adjacency is symmetric, so four of the eight neighbour offsets cover every edge.
_ADJACENT_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Distances are clamped to this minimum, so closer neighbours all get the same weight.
_MIN_DISTANCE_KM = 0.1


def aggregate_to_grid(
    station_hours: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Aggregate AQI by day and grid cell."""
    return (
        _assign_grid_cells(station_hours, cells_per_degree)
        .groupBy(*_DAY_CELL_KEYS)
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_distinct(*COORDINATE_COLUMNS).alias("points"),
            F.avg("aqi").alias("mean_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def find_hotspot_regions(
    station_hours: DataFrame, cells_per_degree: int = 2, threshold: int = 150
) -> DataFrame:
    """Cluster each day's adjacent polluted cells into regions, identified by their minimum cell."""
    hotspot_cells = eager_checkpoint(
        _assign_grid_cells(station_hours, cells_per_degree)
        .groupBy(*_DAY_CELL_KEYS)
        .agg(F.avg("aqi").alias("mean_aqi"))
        .filter(F.col("mean_aqi") > threshold)
        .withColumn("node", _cell_at_offset(0, 0))
    )
    adjacent_cell = F.explode(
        F.array(*(_cell_at_offset(dy, dx) for dy, dx in _ADJACENT_OFFSETS))
    )
    edges = hotspot_cells.select(
        F.col("node").alias("a"), adjacent_cell.alias("b")
    ).join(hotspot_cells.select(F.col("node").alias("b")), "b", "left_semi")
    cell_components = hotspot_cells.join(
        find_connected_components(edges), "node", "left"
    )
    with_region_size = with_group_totals(
        cell_components.withColumn("region", F.coalesce("root", "node")),
        ["region"],
        spread_by="node",
        region_cells=MergeableAggregate(F.sum, F.lit(1)),
    )
    return with_region_size.selectExpr(
        *_DAY_CELL_KEYS,
        "mean_aqi",
        "region.y AS region_y",
        "region.x AS region_x",
        "region_cells"
    )


def nearest_stations(
    station_hours: DataFrame, k: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``radius_km``, as fallbacks for missing data."""
    points = (
        station_hours.filter(geo.has_valid_coordinates())
        .select(*COORDINATE_COLUMNS)
        .distinct()
    )
    return find_nearest_neighbours(points, k, radius_km)


def estimate_from_neighbours(station_hours: DataFrame) -> DataFrame:
    """Impute each point's missing hourly AQI from its neighbours (see ``nearest_stations``).

    Neighbours with an AQI in that hour are weighted by inverse squared distance.
    Hours before a point's first row or after its last are not estimated.

    Missing hours are found first, so only days with gaps are joined to the neighbours' data.
    """
    point_days = eager_checkpoint(_aggregate_point_days(station_hours))
    neighbour_days = point_days.select(*COORDINATE_COLUMNS, "day", "measured").toDF(
        *NEIGHBOUR_COLUMNS, "day", "measured"
    )
    matching_readings = F.filter(
        "measured", lambda reading: F.array_contains("silent", reading["hour"])
    )
    neighbour_readings = (
        _find_missing_hours(point_days)
        .join(nearest_stations(point_days), list(COORDINATE_COLUMNS))
        .join(neighbour_days.hint("merge"), [*NEIGHBOUR_COLUMNS, "day"])
        .select(*COORDINATE_COLUMNS, "distance_km", F.inline(matching_readings))
    )
    weight = F.pow(F.greatest("distance_km", F.lit(_MIN_DISTANCE_KM)), -2)
    estimates = neighbour_readings.groupBy(*COORDINATE_COLUMNS, "hour").agg(
        clock.hour_start("hour").alias("hour_start"),
        F.count("*").alias("neighbours"),
        F.min("distance_km").alias("nearest_km"),
        (F.sum(weight * F.col("aqi")) / F.sum(weight)).alias("estimated_aqi"),
    )
    return estimates.drop("hour")


def _aggregate_point_days(station_hours: DataFrame) -> DataFrame:
    """Return the first hour, last hour and ``measured`` (hour, AQI) pairs per point and day."""
    return (
        station_hours.filter(geo.has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS, clock.epoch_hours().alias("hour"))
        .agg(F.max(scoring.aqi()).alias("aqi"))
        .groupBy(
            *COORDINATE_COLUMNS, F.floor(F.col("hour") / 24).cast("int").alias("day")
        )
        .agg(
            F.min("hour").alias("opened"),
            F.max("hour").alias("closed"),
            F.collect_list(F.when(F.col("aqi") > 0, F.struct("hour", "aqi"))).alias(
                "measured"
            ),
        )
    )


def _find_missing_hours(point_days: DataFrame) -> DataFrame:
    """Return days with AQI gaps in each point's active range; ``silent`` lists the missing hours."""
    active_ranges = point_days.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
        F.sequence(F.min("day"), F.max("day")).alias("day"),
    )
    expected_hours = F.expr(
        "sequence(greatest(opened, day * 24), least(closed, day * 24 + 23))"
    )
    missing_hours = F.array_except(
        expected_hours, F.coalesce("measured.hour", F.array())
    )
    return (
        active_ranges.withColumn("day", F.explode("day"))
        .join(
            point_days.select(*COORDINATE_COLUMNS, "day", "measured").hint("merge"),
            [*COORDINATE_COLUMNS, "day"],
            "left",
        )
        .select(*COORDINATE_COLUMNS, "day", missing_hours.alias("silent"))
        .filter(F.size("silent") > 0)
    )


def _assign_grid_cells(station_hours: DataFrame, cells_per_degree: int) -> DataFrame:
    return get_scored_hours(station_hours.filter(geo.has_coordinates())).select(
        clock.day().alias("reading_day"),
        *geo.grid_cell_columns(cells_per_degree),
        *COORDINATE_COLUMNS,
        "aqi"
    )


def _cell_at_offset(dy: int, dx: int) -> Column:
    y, x = F.col("cell_y") + dy, F.col("cell_x") + dx
    return F.struct("reading_day", y.alias("y"), x.alias("x"))
