"""Integrity checks for the star schema and its keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.columns import (
    CITY_COLUMNS,
    PLACE_COLUMNS,
    COORDINATE_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
)
from airstrata.functions import clock, geo, keys
from airstrata.operators.joins import broadcast_if_small, null_safe_join


def build_integrity_report(
    facts: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count facts, distinct fact keys, orphans and the rows an inner join would return, per day.

    ``joined_rows`` is derived from key counts on both sides, because the join itself would
    fan out each fact to every place that shares its coordinates.
    """
    per_key = facts.groupBy("date_id", "location_id", TIME_COLUMN).agg(
        F.count("*").alias("facts"),
        F.count_if(~geo.has_coordinates()).alias("without_point"),
    )
    place_counts = locations.groupBy("location_id").agg(F.count("*").alias("places"))
    per_time = (
        null_safe_join(per_key, place_counts, ["location_id"], "left")
        .groupBy("date_id", TIME_COLUMN)
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("fact_keys"),
            F.sum("without_point").alias("without_point"),
            F.sum(F.expr("facts * coalesce(places, 0)")).alias("joined_rows"),
            F.sum(F.expr("IF(places IS NULL, facts, 0)")).alias("without_place"),
        )
    )
    date_counts = dates.groupBy("date_id").agg(F.count("*").alias("date_rows"))
    return (
        per_time.join(date_counts, "date_id", "left")
        .groupBy(clock.day().alias("reading_day"))
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("fact_keys").alias("fact_keys"),
            F.sum(F.coalesce("date_rows", F.lit(0))).alias("date_rows"),
            F.sum("without_point").alias("facts_without_point"),
            F.sum("joined_rows").alias("joined_rows"),
            F.sum(F.expr("IF(date_rows IS NULL, facts, without_place)")).alias(
                "orphan_facts"
            ),
        )
    )


def find_key_conflicts(station_hours: DataFrame) -> DataFrame:
    """Find coordinates shared by several places, which therefore collide on ``location_id``.

    ``clashing_times`` counts the times when several of them report, so ``aqi_id`` collides too.
    """
    places = station_hours.groupBy(*PLACE_COLUMNS).agg(
        F.count("*").alias("fact_rows"),
        F.min(TIME_COLUMN).alias("first_seen"),
        F.max(TIME_COLUMN).alias("last_seen"),
    )
    collisions = (
        places.groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.count("*").alias("places"),
            F.count_distinct(F.struct(*CITY_COLUMNS)).alias("cities"),
            F.sum("fact_rows").alias("fact_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter("places > 1")
    )
    # Collisions are rare, so filter to their rows before grouping by time.
    return (
        null_safe_join(
            station_hours, broadcast_if_small(collisions), COORDINATE_COLUMNS
        )
        .groupBy(*collisions.columns, TIME_COLUMN)
        .agg(F.count_distinct(F.struct(*STATION_COLUMNS)).alias("reporting"))
        .groupBy(*collisions.columns)
        .agg(F.count_if(F.col("reporting") > 1).alias("clashing_times"))
        .select(
            *COORDINATE_COLUMNS,
            "places",
            "cities",
            "fact_rows",
            "clashing_times",
            "first_seen",
            "last_seen"
        )
    )


def diff_places(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify places as 'kept', 'added' or 'removed' between two ``place_activity`` snapshots."""
    combined = before.selectExpr(
        *PLACE_COLUMNS, "station_rows AS before", "0L AS after"
    ).union(after.selectExpr(*PLACE_COLUMNS, "0L AS before", "station_rows AS after"))
    change_type = F.when(F.sum("before") == 0, "added").when(
        F.sum("after") == 0, "removed"
    )
    places = combined.groupBy(*COORDINATE_COLUMNS, *STATION_COLUMNS).agg(
        change_type.otherwise("kept").alias("change_type"),
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
    )
    return places.select(keys.location_id().alias("location_id"), "*")
