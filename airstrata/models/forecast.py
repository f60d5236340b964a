"""AQI forecasts for residents: hours ahead per station, and next day per city.

Both models train only on outcomes before a cutoff, and predict from the cutoff onward using
only data available at forecast time. Actual outcomes are included for evaluation.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.columns import CITY_COLUMNS, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions import clock
from airstrata.layers.views import aggregate_hourly_aqi, get_scored_hours
from airstrata.models import regression
from airstrata.sources.scratch import eager_checkpoint

EVENING_START_HOUR = 18

# With this scale, the logistic function is within 0.01 of the standard normal CDF.
_PROBIT_TO_LOGIT_SCALE = 1.702
# Minimum standard deviation of the next day's log mean, and the fallback without training data.
_MIN_STDDEV = 0.05
_DEFAULT_STDDEV = 0.3


def station_forecast(hours: DataFrame, cutoff: datetime, horizon: int = 6) -> DataFrame:
    """Forecast each station's AQI ``horizon`` hours ahead.

    The model captures reversion of log AQI toward its recent and long-run means,
    and its change over the same hours yesterday.
    """
    if not 0 < horizon < 24:
        raise ValueError("the horizon must be from 1 to 23 hours")
    station_window = Window.partitionBy(*STATION_COLUMNS).orderBy("hour")
    log_aqi = F.col("level")

    def rolling_mean(start: int, end: int = 0) -> Column:
        return F.avg(log_aqi).over(station_window.rangeBetween(start, end))

    def centered_mean(offset: int) -> Column:
        return F.coalesce(rolling_mean(offset - 1, offset + 1), rolling_mean(-23))

    features = {
        "last_3_hours": rolling_mean(-2) - log_aqi,
        "last_day": rolling_mean(-23) - log_aqi,
        "long_run": rolling_mean(Window.unboundedPreceding) - log_aqi,
        "origin_yesterday": centered_mean(-24) - log_aqi,
        "target_yesterday": centered_mean(horizon - 24) - log_aqi,
        **regression.time_of_day_features(F.col("hour") % 24),
    }
    actual = F.max("aqi").over(station_window.rangeBetween(horizon, horizon))
    features_df = eager_checkpoint(
        aggregate_hourly_aqi(get_scored_hours(hours))
        .withColumn("level", F.log("aqi"))
        .withColumns({"actual": actual, **features})
    )

    cutoff_hour = clock.epoch_hours(clock.timestamp_literal(cutoff))
    train_df = features_df.filter(
        F.isnotnull("actual") & (F.col("hour") + horizon < cutoff_hour)
    )
    model = regression.fit(train_df, features, F.log("actual") - log_aqi)
    return features_df.filter(F.col("hour") >= cutoff_hour).select(
        *STATION_COLUMNS,
        clock.hour_start("hour").alias("origin_hour"),
        F.col("aqi").alias("current_aqi"),
        F.col("actual").alias("actual_aqi"),
        F.exp(log_aqi + model.prediction()).alias("predicted_aqi"),
    )


def bad_day_warning(
    hours: DataFrame, cutoff: datetime, bad_above: int = 150
) -> DataFrame:
    """Predict the probability that a city's next-day mean AQI exceeds ``bad_above``.

    The model forecasts the mean and derives the probability from its residual error, so it
    learns from every day rather than only from those near the threshold.
    """
    evening_aqi = F.when(F.hour(TIME_COLUMN) >= EVENING_START_HOUR, F.col("aqi"))
    daily_df = (
        get_scored_hours(hours)
        .groupBy(*CITY_COLUMNS, clock.day().alias("reading_day"))
        .agg(F.avg("aqi").alias("mean_aqi"), F.avg(evening_aqi).alias("evening_aqi"))
        .withColumns({"level": F.log("mean_aqi"), "day": F.unix_date("reading_day")})
    )
    city_window = Window.partitionBy(*CITY_COLUMNS).orderBy("day")
    log_aqi = F.col("level")
    features = {
        "evening": F.log(F.coalesce("evening_aqi", "mean_aqi")) - log_aqi,
        "last_week": F.avg(log_aqi).over(city_window.rangeBetween(-6, 0)) - log_aqi,
        "long_run": F.avg(log_aqi).over(city_window) - log_aqi,
    }
    next_day_aqi = F.max("mean_aqi").over(city_window.rangeBetween(1, 1))
    features_df = eager_checkpoint(
        daily_df.withColumns({"actual": next_day_aqi, **features})
    )

    is_before_cutoff = F.date_add("reading_day", 1) < cutoff.date()
    train_df = features_df.filter(F.isnotnull("actual") & is_before_cutoff)
    model = regression.fit(train_df, features, F.log("actual") - log_aqi)

    stddev = _DEFAULT_STDDEV if model.error is None else max(model.error, _MIN_STDDEV)
    z_score = (log_aqi + model.prediction() - math.log(bad_above)) / stddev
    return features_df.filter(F.col("reading_day") >= cutoff.date()).select(
        *CITY_COLUMNS,
        "reading_day",
        "mean_aqi",
        (F.col("actual") > bad_above).alias("next_day_bad"),
        (1 / (1 + F.exp(-_PROBIT_TO_LOGIT_SCALE * z_score))).alias("probability"),
    )
