"""Lenient parsing of the raw table to recover data that the silver rules drop.

Silver is deliberately strict, so that its results are predictable. This view quantifies
what an upstream fix would recover, and fills the gaps in silver until then.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import (
    AVERAGES,
    PLACE_COLUMNS,
    COORDINATE_COLUMNS,
    POLLUTANTS,
    RECENCY_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
    Pollutant,
)
from airstrata.functions import geo, scoring, text
from airstrata.layers import silver
from airstrata.operators.grouping import sorted_aggregate

# Field names for the average across feed versions, in order of precedence.
AVERAGE_FIELDS = ("pollutant_avg", "avg_value")


def build_repaired_hours(raw: DataFrame) -> DataFrame:
    """Return one scored row per reading time and station, from the latest document containing it.

    Unlike in silver, a redelivery that omits a station doesn't delete it; alternate field
    names for the average are accepted; pollutants match by code or label, ignoring case and
    surrounding spaces; the numeric maximum is used and malformed values are ignored; and
    records with unparseable coordinates are kept. A station's position is its maximum
    parseable coordinate pair.
    """
    fields = (*PLACE_COLUMNS, "pollutant_id", *AVERAGE_FIELDS)
    readings = (
        silver.explode_text_records(raw, fields, TIME_COLUMN, *RECENCY_COLUMNS)
        .withColumns(
            {
                "state": text.normalize_state_name("state"),
                "average": F.coalesce(*AVERAGE_FIELDS),
            }
        )
        .withColumns({axis: text.parse_coordinate(axis) for axis in COORDINATE_COLUMNS})
        .withColumn("code", F.upper(F.trim("pollutant_id")))
        .withColumn(
            "level", F.when(~text.is_missing("average"), text.to_integer("average"))
        )
    )

    def max_level(pollutant: Pollutant) -> Column:
        level = F.when(
            F.col("code").isin(pollutant.code, pollutant.label), F.col("level")
        )
        return F.coalesce(F.max(level), F.lit(0)).alias(pollutant.average)

    position = F.when(geo.has_coordinates(), F.struct(*COORDINATE_COLUMNS))
    per_document = sorted_aggregate(
        readings,
        (TIME_COLUMN, *STATION_COLUMNS, *RECENCY_COLUMNS),
        F.max(position).alias("position"),
        *map(max_level, POLLUTANTS),
    )
    latest_record = F.max(F.struct(*RECENCY_COLUMNS, "position", *AVERAGES)).alias(
        "newest"
    )
    return (
        sorted_aggregate(per_document, (TIME_COLUMN, *STATION_COLUMNS), latest_record)
        .select(TIME_COLUMN, *STATION_COLUMNS, "newest.*")
        .select(
            TIME_COLUMN,
            *STATION_COLUMNS,
            "position.*",
            *AVERAGES,
            *scoring.score_columns(),
            "id",
        )
        .withColumnRenamed("id", "raw_id")
    )
