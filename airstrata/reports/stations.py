"""Station-level AQI reports: current values, percentiles, pollution episodes and outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import (
    CITY_COLUMNS,
    LABELS,
    POLLUTANTS,
    STATION_COLUMNS,
    TIME_COLUMN,
    Pollutant,
)
from airstrata.functions import clock, scoring
from airstrata.functions.base import integer_divide
from airstrata.layers.views import (
    aggregate_hourly_aqi,
    aggregate_hourly_averages,
    get_scored_hours,
)
from airstrata.operators.grouping import sorted_aggregate
from airstrata.operators.joins import broadcast_if_small, null_safe_join
from airstrata.operators.ordering import consecutive_run_id
from airstrata.operators.quantiles import exact_percentiles, values_with_median

# Exposure averaging windows, as (window length in hours, minimum hours with a value).
# Carbon monoxide and ozone use shorter windows because they cause harm more quickly.
DAILY_EXPOSURE_WINDOW = (24, 16)
SHORT_EXPOSURE_WINDOWS = {"CO": (8, 6), "O3": (8, 6)}


def current_aqi(hours_df: DataFrame, stale_after: timedelta) -> DataFrame:
    """Return each station's latest AQI and its lag behind the latest reading of any station.

    Ties on reading time are broken by highest AQI, then by the prominent pollutant that
    comes first in ``LABELS``.
    """
    precedence = -scoring.prominent_position()
    sort_key = F.struct(
        TIME_COLUMN, scoring.aqi().alias("aqi"), precedence.alias("precedence")
    )
    latest_df = sorted_aggregate(
        hours_df, STATION_COLUMNS, F.max(sort_key).alias("latest")
    )
    max_reading_time = hours_df.select(F.max(TIME_COLUMN)).scalar()
    lag_df = latest_df.select(*STATION_COLUMNS, "latest.*").select(
        *STATION_COLUMNS,
        TIME_COLUMN,
        F.element_at(F.lit(list(LABELS)), -F.col("precedence")).alias(
            "prominent_pollutant"
        ),
        "aqi",
        integer_divide(clock.seconds_between(TIME_COLUMN, max_reading_time), 60).alias(
            "minutes_behind"
        ),
    )
    is_stale = F.col("minutes_behind") > stale_after // timedelta(minutes=1)
    return lag_df.withColumn("is_stale", is_stale)


def exposure_aqi(hours_df: DataFrame) -> DataFrame:
    """Compute each station's hourly AQI from rolling means, as used in health advisories.

    Each mean includes only hours with a positive value, and is 0 if there are too few.
    This limits the effect of a single spike or missing hour.
    """

    def rolling_mean(pollutant: Pollutant) -> Column:
        window_hours, min_hours = SHORT_EXPOSURE_WINDOWS.get(
            pollutant.label, DAILY_EXPOSURE_WINDOW
        )
        window = (
            Window.partitionBy(*STATION_COLUMNS)
            .orderBy("hour")
            .rangeBetween(1 - window_hours, 0)
        )
        positive_value = F.when(F.col(pollutant.average) > 0, F.col(pollutant.average))
        total = F.sum(positive_value).over(window)
        count = F.count(positive_value).over(window)
        return F.when(count >= min_hours, scoring.rounded_mean(total, count)).otherwise(
            0
        )

    means_df = aggregate_hourly_averages(hours_df).select(
        *STATION_COLUMNS,
        clock.hour_start("hour").alias("hour_start"),
        *(rolling_mean(pollutant).alias(pollutant.average) for pollutant in POLLUTANTS),
    )
    return means_df.select("*", *scoring.score_columns())


def yearly_percentiles(hours_df: DataFrame) -> DataFrame:
    """Compute exact AQI percentiles per station and year, without interpolation."""
    scored_df = get_scored_hours(hours_df).withColumn("aqi_year", clock.year())
    percentiles = {"p50": 50, "p90": 90, "p98": 98, "max_aqi": 100}
    percentiles_df = exact_percentiles(
        scored_df, [*STATION_COLUMNS, "aqi_year"], "aqi", percentiles
    )
    return percentiles_df.withColumnRenamed("counted", "scored_rows")


def sub_index_summary(hours_df: DataFrame) -> DataFrame:
    """Summarize all rows by station, month and sub-index count to explain missing AQI values."""
    return hours_df.groupBy(
        *STATION_COLUMNS,
        clock.month_start().alias("month_start"),
        scoring.sub_index_count().alias("sub_index_count"),
    ).agg(
        F.count("*").alias("station_rows"),
        F.count_if(~scoring.has_particulates()).alias("without_pm"),
        F.max(scoring.max_average()).alias("highest_average"),
    )


def find_pollution_episodes(
    hours_df: DataFrame, threshold: int = 200, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive clock hours in which a station's AQI exceeds ``threshold``."""
    first_peak_hour = F.min_by("hour", F.struct(-F.col("aqi"), "hour"))
    episodes_df = (
        aggregate_hourly_aqi(
            get_scored_hours(hours_df).filter(F.col("aqi") > threshold)
        )
        .withColumn("spell", consecutive_run_id(STATION_COLUMNS, "hour"))
        .groupBy(*STATION_COLUMNS, "spell")
        .agg(
            clock.hour_start(F.min("hour")).alias("first_hour"),
            clock.hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").alias("hours"),
            F.max("aqi").alias("peak_aqi"),
            clock.hour_start(first_peak_hour).alias("peak_hour"),
            F.avg("aqi").alias("mean_aqi"),
        )
    )
    return episodes_df.filter(F.col("hours") >= min_hours).drop("spell")


def find_peer_outliers(
    hours_df: DataFrame, factor: int = 2, min_rows: int = 3
) -> DataFrame:
    """Find rows whose AQI is over ``factor`` times above or below the city median at that time.

    Outliers are detected on each group's distinct values, and only the outlier values are
    joined back to the rows.
    """
    scored_df = get_scored_hours(hours_df).select(TIME_COLUMN, *STATION_COLUMNS, "aqi")
    group_keys = (TIME_COLUMN, *CITY_COLUMNS)
    median = F.col("median")
    is_outlier = ~F.col("aqi").between(median / factor, median * factor)
    outliers_df = values_with_median(scored_df, group_keys, "aqi").filter(
        (F.col("counted") >= min_rows) & is_outlier
    )
    return null_safe_join(
        scored_df, broadcast_if_small(outliers_df), [*group_keys, "aqi"]
    ).selectExpr(
        *scored_df.columns,
        "counted AS city_rows",
        "median AS city_median",
        "IF(aqi > median, 'high', 'low') AS direction",
    )
