"""Gold layer: the wide reporting table, the star schema and the city aggregates.

All of them derive from the station hours and retain duplicate rows. Averages over rows
include zero-filled missing values; ``reports.pollutants.zero_fill_bias`` measures the
resulting bias.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import (
    AVERAGES,
    CITY_COLUMNS,
    COORDINATE_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import clock, geo, keys, scoring
from airstrata.operators.joins import broadcast_if_small, null_safe_join
from airstrata.sources.periods import Grain

# Maximum join fan-out per fact. Locations with more cities are skewed and get pre-aggregated.
_MAX_FAN_OUT = 8


def wide_table(hours: DataFrame) -> DataFrame:
    """Add calendar fields (hours 0 to 23) and the score to every station hour."""
    if "restated_at" not in hours.columns:
        hours = hours.withColumn("restated_at", F.lit(None).cast("timestamp_ntz"))
    return hours.select(
        "*",
        *clock.calendar_columns(TIME_COLUMN, first_hour=0),
        *scoring.score_columns(),
    )


def build_date_dimension(hours: DataFrame) -> DataFrame:
    """Return one row per reading time. Hours run from 1 to 24, unlike in the wide table."""
    times = hours.select(F.col(TIME_COLUMN).alias("measurement_time")).distinct()
    return times.select(
        keys.date_id("measurement_time").alias("date_id"),
        "measurement_time",
        *clock.calendar_columns("measurement_time", first_hour=1),
    )


def build_location_dimension(df: DataFrame, time: str = TIME_COLUMN) -> DataFrame:
    """Return one row per station and coordinate pair. Co-located rows share a ``location_id``."""
    locations = df.groupBy(*COORDINATE_COLUMNS, *STATION_COLUMNS).agg(
        F.min(time).alias("first_seen")
    )
    return locations.select(keys.location_id().alias("location_id"), "*")


def place_activity(hours: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate by period and place, so that the location dimension is cheap to rebuild."""
    return (
        hours.groupBy(
            grain.period().alias("period"), *COORDINATE_COLUMNS, *STATION_COLUMNS
        )
        .agg(F.min(TIME_COLUMN).alias("first_seen"), F.count("*").alias("station_rows"))
        .drop("period")
    )


def build_fact_table(hours: DataFrame) -> DataFrame:
    """Return every station hour with its score and the foreign keys to both dimensions."""
    facts = hours.select(
        keys.date_id().alias("date_id"),
        keys.location_id().alias("location_id"),
        TIME_COLUMN,
        *COORDINATE_COLUMNS,
        *AVERAGES,
    )
    return facts.select(keys.aqi_id().alias("aqi_id"), "*", *scoring.score_columns())


def get_location_cities(locations: DataFrame) -> DataFrame:
    """Return the distinct cities for each location that has coordinates.

    Joining facts directly to the dimension would count a fact once per station name.
    """
    return (
        locations.filter(geo.has_coordinates())
        .select("location_id", *CITY_COLUMNS)
        .distinct()
    )


def find_city_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cities added or removed per ``location_id`` between two dimension snapshots.

    New and deleted locations are excluded, since all of their facts changed anyway.
    """
    old_cities = get_location_cities(before)
    new_cities = get_location_cities(after)
    changes = (
        old_cities.union(new_cities)
        .groupBy("location_id", *CITY_COLUMNS)
        .count()
        .filter("count = 1")
    )
    common_ids = old_cities.select("location_id").intersect(
        new_cities.select("location_id")
    )
    return changes.drop("count").join(common_ids, "location_id", "left_semi")


def city_hours(facts: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute mean pollutant levels and their score per city and clock hour.

    A fact counts once for every city at its coordinates. Hours and cities are joined
    map-side, so that only partial sums per city ID and hour are shuffled, without the names.
    Each dimension is broadcast only if its measured size is small enough.
    """
    hour_lookup = dates.select(
        "date_id", clock.epoch_hours("measurement_time").alias("hour")
    )
    cities, bridge = _assign_city_ids(locations)
    hourly_facts = (
        facts.filter(geo.has_coordinates())
        .join(broadcast_if_small(hour_lookup), "date_id")
        .select("hour", "location_id", F.lit(1).alias("fact_rows"), *AVERAGES)
    )
    city_totals = (
        _sum_by_hour(
            _preaggregate_skewed_locations(hourly_facts, bridge).join(
                bridge, "location_id"
            ),
            "city_id",
        )
        .join(cities, "city_id")
        .withColumn("measurement_time", clock.hour_start("hour"))
    )
    means = city_totals.select(
        "measurement_time",
        *clock.calendar_columns("measurement_time", first_hour=1),
        *CITY_COLUMNS,
        "fact_rows",
        *_mean_averages("fact_rows"),
    )
    return means.select("*", *scoring.score_columns())


def unplaced_facts(facts: DataFrame) -> DataFrame:
    """Count the facts per reading time that match no city because they lack a coordinate."""
    return (
        facts.filter(~geo.has_coordinates())
        .groupBy(TIME_COLUMN)
        .agg(F.count("*").alias("facts"))
    )


def aggregate_city_days(hours: DataFrame) -> DataFrame:
    """Compute mean pollutant levels and their score per city and day, using each row's own city."""
    # A bitmask with one bit per hour of the day counts distinct hours without a second shuffle.
    hour_bitmask = F.bit_or(F.expr(f"shiftleft(1, hour({TIME_COLUMN}))"))
    daily_totals = hours.groupBy(clock.day().alias("reading_day"), *CITY_COLUMNS).agg(
        F.count("*").alias("station_rows"),
        F.bit_count(hour_bitmask).cast("long").alias("hours"),
        *_summed_averages(),
    )
    means = daily_totals.select(
        "reading_day",
        *CITY_COLUMNS,
        "station_rows",
        "hours",
        *_mean_averages("station_rows"),
    )
    return means.select("*", *scoring.score_columns())


def _assign_city_ids(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cities with a generated ``city_id``, and a location-to-city bridge table.

    The IDs are not stable across calls.
    """
    city_names = get_location_cities(locations)
    with_ids = (
        city_names.select(*CITY_COLUMNS)
        .distinct()
        .withColumn("city_id", F.monotonically_increasing_id())
    )
    # The size check materializes the rows, so every consumer sees the same IDs.
    cities = broadcast_if_small(with_ids)
    bridge = null_safe_join(city_names, cities, CITY_COLUMNS).select(
        "location_id", "city_id"
    )
    return cities, broadcast_if_small(bridge)


def _preaggregate_skewed_locations(facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sum the facts of each skewed location into one row per hour to limit join fan-out."""
    skewed_keys = (
        bridge.groupBy("location_id").count().filter(F.col("count") > _MAX_FAN_OUT)
    )
    if skewed_keys.isEmpty():
        return facts
    skewed_keys = broadcast_if_small(skewed_keys.select("location_id"))
    preaggregated = _sum_by_hour(
        facts.join(skewed_keys, "location_id", "left_semi"), "location_id"
    )
    return facts.join(skewed_keys, "location_id", "left_anti").unionByName(
        preaggregated
    )


def _sum_by_hour(facts: DataFrame, key: str) -> DataFrame:
    row_count = F.sum("fact_rows").alias("fact_rows")
    return facts.groupBy("hour", key).agg(row_count, *_summed_averages())


def _summed_averages() -> list[Column]:
    return [F.sum(name).alias(name) for name in AVERAGES]


def _mean_averages(count: str) -> list[Column]:
    """Convert the sums from ``_summed_averages`` into rounded means."""
    row_count = F.col(count)
    return [scoring.rounded_mean(name, row_count).alias(name) for name in AVERAGES]
