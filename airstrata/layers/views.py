"""Views over the silver tables, used as inputs by reports, models and streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.columns import AVERAGES, CITY_COLUMNS, STATION_COLUMNS
from airstrata.functions import clock, scoring, text
from airstrata.operators.grouping import choose_num_partitions


def with_normalized_state(records: DataFrame) -> DataFrame:
    """Normalize state names to match those in the station hours."""
    return records.withColumn("state", text.normalize_state_name("state"))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a known pollutant code and a numeric average."""
    is_valid = text.is_known_code("pollutant_id") & text.is_numeral("pollutant_avg")
    return with_normalized_state(records.filter(is_valid))


def get_scored_hours(hours: DataFrame) -> DataFrame:
    """Keep the station hours that qualify for an AQI and add the ``aqi`` column."""
    return hours.filter(scoring.is_scored()).withColumn("aqi", scoring.max_average())


def aggregate_hourly_aqi(scored_hours: DataFrame) -> DataFrame:
    """Compute the maximum ``aqi`` per station and epoch ``hour``.

    The result has at most 8,784 rows per station and year regardless of input size,
    which bounds the size of a window partitioned by station.
    """
    by_hour = scored_hours.groupBy(*STATION_COLUMNS, clock.epoch_hours().alias("hour"))
    return by_hour.agg(F.max("aqi").alias("aqi"))


def aggregate_hourly_averages(hours: DataFrame) -> DataFrame:
    """Compute the maximum of each of the seven averages, grouped as in ``aggregate_hourly_aqi``.

    The result is repartitioned by station into bounded partitions, ready for per-station windows.
    """
    num_partitions = choose_num_partitions(hours)
    group_cols = (*STATION_COLUMNS, "hour")
    by_hour = (
        hours.withColumn("hour", clock.epoch_hours())
        .repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
    )
    return by_hour.agg(*(F.max(name).alias(name) for name in AVERAGES)).repartition(
        num_partitions, *STATION_COLUMNS
    )


def aggregate_daily_city_aqi(hours: DataFrame) -> DataFrame:
    """Compute ``mean_aqi`` per city and ``reading_day``, using only scored rows."""
    by_day = get_scored_hours(hours).groupBy(
        *CITY_COLUMNS, clock.day().alias("reading_day")
    )
    return by_day.agg(F.avg("aqi").alias("mean_aqi"))


def aggregate_monthly_city_aqi(hours: DataFrame) -> DataFrame:
    """Compute the ``scored_rows`` count and ``mean_aqi`` per city and ``month_start``."""
    by_month = get_scored_hours(hours).groupBy(
        *CITY_COLUMNS, clock.month_start().alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("scored_rows"), F.avg("aqi").alias("mean_aqi")
    )
