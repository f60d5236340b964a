"""Model queries. Predictive models train on data before 2024 and score data from 2024 onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airstrata.models import faults, forecast, imputation, profiles
from airstrata.sources.inputs import Inputs

TRAINING_CUTOFF = datetime(2024, 1, 1)


def station_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's AQI six hours ahead, so that residents can plan time outdoors."""
    return forecast.station_forecast(
        Inputs(spark, data_dir).table("station_hours"), TRAINING_CUTOFF
    )


def city_bad_day_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a city's next-day mean AQI exceeds 150, for public warnings."""
    return forecast.bad_day_warning(
        Inputs(spark, data_dir).table("station_hours"), TRAINING_CUTOFF
    )


def pm25_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 from a station's other pollutants to impute missing values."""
    return imputation.estimate_pm25(
        Inputs(spark, data_dir).table("station_hours"), TRAINING_CUTOFF
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by pollutant profile, for comparing similar stations."""
    return profiles.cluster_stations(Inputs(spark, data_dir).table("station_hours"))


def sensor_fault_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely sensor faults in hourly data: spikes, dips, and stuck or negative values.

    Each sensor is compared with its own history and the other stations in its city, across all
    years. Returns one row per anomalous value, with its score and supporting evidence.
    """
    return faults.find_likely_faults(Inputs(spark, data_dir).table("station_hours"))
