"""AQI per city and region: levels, rankings and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import CITY_COLUMNS, STATE_COLUMNS, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions import clock, scoring
from airstrata.functions.base import sum_of
from airstrata.layers.views import (
    aggregate_daily_city_aqi,
    aggregate_monthly_city_aqi,
    get_scored_hours,
)
from airstrata.operators.joins import null_safe_join
from airstrata.operators.ordering import with_rank, consecutive_run_id

# Inclusive upper bound of each AQI band except the last: good, satisfactory, moderate, poor, very poor.
BAND_LIMITS = (50, 100, 200, 300, 400)
ROLLING_HOURS = 24

_GEO_LEVELS = ("all", "country", "state", "city")
_PERIOD_LEVELS = ("year", "quarter", "month")


def rollup(station_hours: DataFrame) -> DataFrame:
    """Aggregate AQI at every geographic level by year, quarter and month.

    ``geo_level`` distinguishes subtotals from groups with a null name. Rows are pre-aggregated
    by station and month before being expanded into the twelve level combinations.
    """
    station_months = (
        get_scored_hours(station_hours)
        .groupBy(*STATION_COLUMNS, clock.month_start().alias("month"))
        .agg(
            F.count("*").alias("counted"),
            F.sum("aqi").alias("total"),
            F.max("aqi").alias("peak"),
        )
    )
    merge_aggs = (
        F.sum("counted").alias("counted"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    period_keys = ("period_level", "period_start")
    station_periods = (
        station_months.withColumn(
            "period_level", F.explode(F.lit(list(_PERIOD_LEVELS)))
        )
        .withColumn("period_start", F.expr("trunc(month, period_level)"))
        .groupBy(*period_keys, *STATION_COLUMNS)
        .agg(*merge_aggs)
    )
    grouping_sets = [
        (*period_keys, *CITY_COLUMNS[:depth]) for depth in range(len(_GEO_LEVELS))
    ]
    depth = len(CITY_COLUMNS) - sum_of(map(F.grouping, CITY_COLUMNS))
    aggregated = station_periods.groupingSets(
        grouping_sets, *period_keys, *CITY_COLUMNS
    ).agg(
        F.get(F.lit(list(_GEO_LEVELS)), depth).alias("geo_level"),
        # There is one row per station and period, so the row count is the distinct station count.
        F.count("*").alias("stations"),
        *merge_aggs,
    )
    return aggregated.selectExpr(
        "geo_level",
        *period_keys,
        *CITY_COLUMNS,
        "counted AS scored_rows",
        "stations",
        "total / counted AS mean_aqi",
        "peak AS max_aqi",
    )


def rolling_24h_aqi(station_hours: DataFrame) -> DataFrame:
    """Return each city's hourly mean AQI with the rolling mean and peak over 24 clock hours."""
    hourly = (
        get_scored_hours(station_hours)
        .groupBy(*CITY_COLUMNS, clock.epoch_hours().alias("hour"))
        .agg(
            F.count("*").alias("counted"),
            F.sum("aqi").alias("total"),
            F.max("aqi").alias("peak"),
        )
    )
    rolling_window = (
        Window.partitionBy(*CITY_COLUMNS)
        .orderBy("hour")
        .rangeBetween(1 - ROLLING_HOURS, 0)
    )
    return hourly.select(
        *CITY_COLUMNS,
        clock.hour_start("hour").alias("hour_start"),
        (F.col("total") / F.col("counted")).alias("hour_aqi"),
        (
            F.sum("total").over(rolling_window) / F.sum("counted").over(rolling_window)
        ).alias("rolling_aqi"),
        F.max("peak").over(rolling_window).alias("rolling_peak"),
        F.count("*").over(rolling_window).alias("hours_covered"),
    )


def rank_most_polluted(station_hours: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` cities by mean AQI, with their rank in the previous month.

    Null cities are excluded. Ties share a rank, so a month can have more than ``top_n`` rows.
    """
    monthly = aggregate_monthly_city_aqi(station_hours.filter("city IS NOT NULL"))
    ranked = with_rank(monthly, ["month_start"], ["mean_aqi"], descending=True)
    city_window = Window.partitionBy(*CITY_COLUMNS).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(city_window) == F.add_months(
        "month_start", -1
    )
    return ranked.select(
        "month_start",
        *CITY_COLUMNS,
        F.col("rank").alias("city_rank"),
        "mean_aqi",
        "scored_rows",
        F.when(is_consecutive, F.lag("rank").over(city_window)).alias("previous_rank"),
    ).filter(F.col("city_rank") <= top_n)


def year_over_year(station_hours: DataFrame) -> DataFrame:
    """Compare each city's monthly mean AQI with the same month of the prior year."""
    monthly = aggregate_monthly_city_aqi(station_hours)
    prior_year = monthly.selectExpr(
        *CITY_COLUMNS,
        "add_months(month_start, 12) AS month_start",
        "scored_rows AS prior_rows",
        "mean_aqi AS prior_mean_aqi",
    )
    return null_safe_join(
        monthly, prior_year, [*CITY_COLUMNS, "month_start"], "left"
    ).selectExpr(
        *monthly.columns,
        "coalesce(prior_rows, 0) AS prior_rows",
        "prior_mean_aqi",
        "mean_aqi / prior_mean_aqi AS ratio",
    )


def aqi_trend(station_hours: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each city's daily mean AQI, without seasonal adjustment."""
    return (
        aggregate_daily_city_aqi(station_hours)
        .groupBy(*CITY_COLUMNS)
        .agg(
            F.count("*").alias("days"),
            F.min("reading_day").alias("first_day"),
            F.max("reading_day").alias("last_day"),
            F.avg("mean_aqi").alias("mean_daily_aqi"),
            (365 * F.regr_slope("mean_aqi", F.unix_date("reading_day"))).alias(
                "slope_per_year"
            ),
        )
    )


def exceedance_days(station_hours: DataFrame, threshold: int = 100) -> DataFrame:
    """Count days with a mean AQI above ``threshold`` per city and year, with the longest streak.

    A streak also ends at a day without an AQI or at the year boundary.
    """
    city_year_keys = (*CITY_COLUMNS, "aqi_year")
    daily = aggregate_daily_city_aqi(station_hours).select(
        *CITY_COLUMNS,
        clock.year("reading_day").alias("aqi_year"),
        F.unix_date("reading_day").alias("day"),
        (F.col("mean_aqi") > threshold).alias("is_above"),
    )
    streaks = (
        daily.withColumn(
            "streak", consecutive_run_id((*city_year_keys, "is_above"), "day")
        )
        .groupBy(*city_year_keys, "is_above", "streak")
        .agg(F.count("*").alias("days"), F.count_if("is_above").alias("days_above"))
    )
    return streaks.groupBy(*city_year_keys).agg(
        F.sum("days").alias("days"),
        F.sum("days_above").alias("days_above"),
        F.max("days_above").alias("longest_streak"),
    )


def hour_of_day_profile(station_hours: DataFrame) -> DataFrame:
    """Rank each city's hours of the day by ascending mean AQI, for weekdays and for weekends."""
    profile = (
        get_scored_hours(station_hours)
        .groupBy(
            *CITY_COLUMNS,
            (F.weekday(clock.day()) >= 5).alias("is_weekend"),
            F.hour(TIME_COLUMN).cast("long").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("scored_rows"), F.avg("aqi").alias("mean_aqi"))
    )
    rank_window = Window.partitionBy(*CITY_COLUMNS, "is_weekend").orderBy("mean_aqi")
    return profile.withColumn("clean_rank", F.rank().over(rank_window).cast("long"))


def band_shares(station_hours: DataFrame) -> DataFrame:
    """Compute the share of rows in each AQI band per city and month; band 0 means no AQI."""
    aqi = F.col("aqi")
    band = sum_of((aqi > limit).cast("long") for limit in (0, *BAND_LIMITS))
    band_counts = (
        station_hours.withColumn("aqi", scoring.aqi())
        .groupBy(
            *CITY_COLUMNS, clock.month_start().alias("month_start"), band.alias("band")
        )
        .agg(F.count("*").alias("station_rows"))
    )
    month_window = Window.partitionBy(*CITY_COLUMNS, "month_start")
    return band_counts.withColumn(
        "share", F.col("station_rows") / F.sum("station_rows").over(month_window)
    )


def prominent_pollutant_shares(station_hours: DataFrame) -> DataFrame:
    """Compute how often each pollutant determines the AQI, per state and quarter."""
    pollutant_stats = (
        get_scored_hours(station_hours)
        .groupBy(
            *STATE_COLUMNS,
            clock.year().alias("aqi_year"),
            F.quarter(clock.day()).cast("long").alias("aqi_quarter"),
            scoring.prominent_pollutant().alias("prominent_pollutant"),
        )
        .agg(F.count("*").alias("scored_rows"), F.avg("aqi").alias("mean_aqi"))
    )
    state_quarter_keys = (*STATE_COLUMNS, "aqi_year", "aqi_quarter")
    row_count = F.col("scored_rows")
    quarter_window = Window.partitionBy(*state_quarter_keys)
    return pollutant_stats.select(
        *state_quarter_keys,
        "prominent_pollutant",
        "scored_rows",
        (row_count / F.sum(row_count).over(quarter_window)).alias("share"),
        "mean_aqi",
        (row_count == F.max(row_count).over(quarter_window)).alias("is_leading"),
    )
