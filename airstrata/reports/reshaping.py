"""The silver tables in other shapes: as numbers, wide, long, or with gaps filled in."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import PLACE_COLUMNS, POLLUTANTS, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions import clock, scoring, text
from airstrata.functions.base import integer_divide, stack_rows, sum_of
from airstrata.functions.sql_functions import register_functions
from airstrata.layers.views import with_normalized_state
from airstrata.operators.grouping import choose_num_partitions

# The three values of a reading, and how several readings combine into one.
_STATISTICS = {"min": F.min, "avg": F.max, "max": F.max}

# How many times the longest bridgeable gap one task interpolates at once.
_GAPS_PER_BLOCK = 32

_SCORING_QUERY = """
    WITH levels AS (
        SELECT index_record_ts, country, state, city, station, latitude, longitude, pollutant_id,
               IF(pollutant_avg != 'NA', try_get_int(pollutant_avg), NULL) AS level
        FROM {readings}
    ),
    places AS (
        SELECT index_record_ts, country, state, city, station, latitude, longitude,
               max(level) FILTER (WHERE pollutant_id = 'PM2.5') AS pm25,
               max(level) FILTER (WHERE pollutant_id = 'PM10') AS pm10,
               max(level) FILTER (WHERE pollutant_id = 'SO2') AS so2,
               max(level) FILTER (WHERE pollutant_id = 'NO2') AS no2,
               max(level) FILTER (WHERE pollutant_id = 'NH3') AS nh3,
               max(level) FILTER (WHERE pollutant_id = 'CO') AS co,
               max(level) FILTER (WHERE pollutant_id = 'OZONE') AS o3
        FROM levels
        GROUP BY ALL
    )
    SELECT index_record_ts, country, state, city, station, latitude, longitude,
           bigint(size(array_compact(array(pm25, pm10, so2, no2, nh3, co, o3)))) AS known_values,
           prominent_index(pm25, pm10, so2, no2, nh3, co, o3) AS prominent_pollutant,
           three_sub_index_criteria(pm25, pm10, so2, no2, nh3, co, o3) AS sub_index_count
    FROM places
"""


def pivot_numeric_values(readings: DataFrame) -> DataFrame:
    """Minimum, average and maximum of every pollutant as numbers; null where there is none."""
    numbers = readings.withColumns(
        {kind: text.number(f"pollutant_{kind}") for kind in _STATISTICS}
    )
    values = {kind: F.col(kind) for kind in _STATISTICS}
    is_of = {p.prefix: F.col("pollutant_id") == p.code for p in POLLUTANTS}
    return numbers.groupBy(TIME_COLUMN, *PLACE_COLUMNS).agg(
        *(
            combine(F.when(is_own, values[kind])).alias(f"{prefix}_{kind}")
            for prefix, is_own in is_of.items()
            for kind, combine in _STATISTICS.items()
        )
    )


def cast_values_to_integer(readings: DataFrame, *, strict: bool = False) -> DataFrame:
    """Each reading's three values as integers, 0 where missing.

    Junk gives null and counts in ``errors``; if ``strict``, it fails the job.
    """
    values = {
        f"{kind}_value": text.to_integer(f"pollutant_{kind}", strict=strict)
        for kind in _STATISTICS
    }
    errors = sum_of(F.isnull(name).cast("long") for name in values).alias("errors")
    return readings.withColumns(values).select(
        TIME_COLUMN, *STATION_COLUMNS, "pollutant_id", *values, errors
    )


def score_with_sql(readings: DataFrame) -> DataFrame:
    """Score readings the way an analyst would: in SQL text, through the named functions."""
    register_functions(readings.sparkSession)
    return readings.sparkSession.sql(_SCORING_QUERY, readings=readings)


def unpivot(hours: DataFrame) -> DataFrame:
    """One row per station hour and measured pollutant."""
    values = stack_rows(
        ((F.lit(p.label), p.average) for p in POLLUTANTS), "pollutant", "value"
    )
    return (
        hours.withColumn("prominent", scoring.prominent_pollutant())
        .select(TIME_COLUMN, *PLACE_COLUMNS, values, "prominent")
        .filter("value != 0")
        .selectExpr(
            TIME_COLUMN,
            *PLACE_COLUMNS,
            "pollutant",
            "value",
            "pollutant = prominent AS is_prominent",
        )
    )


def interpolate(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Each sensor's values, with short gaps bridged by a straight line and long ones by 0.

    A time is measured if it has a positive number. A gap is short if the measurements on
    both sides of it are at most ``max_gap`` apart.
    """
    sensor = (*STATION_COLUMNS, "pollutant_id")
    tasks = choose_num_partitions(readings)
    greatest = F.max(text.number("pollutant_avg"))
    values = (
        with_normalized_state(readings.filter(text.is_known_code("pollutant_id")))
        .repartition(tasks, *STATION_COLUMNS, TIME_COLUMN)
        .groupBy(*sensor, TIME_COLUMN)
        .agg(F.when(greatest > 0, greatest).alias("value"))
        .withColumn("at", clock.epoch_microseconds())
    )

    # A sensor's history is cut into blocks. A measurement near an edge also goes to the
    # next block as a guest, so every gap finds both of its ends in its own block.
    reach = max_gap // timedelta(microseconds=1)
    width = _GAPS_PER_BLOCK * reach
    at = F.col("at")
    is_measured = F.isnotnull("value")
    margin = F.when(is_measured, reach).otherwise(0)
    blocks = F.sequence(
        integer_divide(at - margin, width), integer_divide(at + margin, width)
    )
    in_order = Window.partitionBy("block_hash", *sensor, "block").orderBy("at")
    bracketed = (
        values.withColumn("block", F.explode(blocks))
        .withColumn("block_hash", F.xxhash64(*sensor, "block"))
        .repartition(tasks, *STATION_COLUMNS, "block")
        .withColumn("measured", F.when(is_measured, F.struct("at", "value")))
        .select(
            "*",
            F.expr("lag(measured) IGNORE NULLS").over(in_order).alias("before"),
            F.expr("lead(measured) IGNORE NULLS").over(in_order).alias("after"),
        )
        .filter(F.col("block") == integer_divide(at, width))
    )

    span = F.col("after.at") - F.col("before.at")
    rise = F.col("after.value") - F.col("before.value")
    on_line = F.col("before.value") + rise * (at - F.col("before.at")) / span
    value = (
        F.when(is_measured, F.col("value")).when(span <= reach, on_line).otherwise(0.0)
    )
    source = F.when(is_measured, "measured").when(span <= reach, "interpolated")
    return bracketed.select(
        *sensor,
        TIME_COLUMN,
        value.alias("value"),
        source.otherwise("default").alias("source"),
    )
