"""Queries that return each live table's final state after a replay with restarts between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airstrata.columns import SCORE_COLUMNS, STATION_HOUR_COLUMNS, TIME_COLUMN
from airstrata.sources.inputs import Inputs
from airstrata.streaming import live
from airstrata.streaming.replay import replay

_ARRIVAL_TIME_COLUMN = "_copy_data_ts"


def stream_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest document per reading time from a stream of raw rows.

    Rows are never dropped for lateness, and a late older file does not overwrite a newer one.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    replay(
        inputs.table("raw_aqi"),
        _ARRIVAL_TIME_COLUMN,
        partial(live.start_current_documents, warehouse),
    )
    return live.current_documents_table(warehouse).read()


def stream_station_hour_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and score each station hour from records that arrive separately in the stream.

    The result matches the batch output for the same records.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    start_query = partial(live.start_station_hour_aqi, warehouse)
    replay(_load_records(inputs), _ARRIVAL_TIME_COLUMN, start_query)
    return (
        live.wide_table(warehouse)
        .accepted.read()
        .select(*STATION_HOUR_COLUMNS, *SCORE_COLUMNS)
    )


def stream_city_hour_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count, mean and peak per city, hour and pollutant from a stream of readings.

    Records are deduplicated, and late-arriving records update their hour's aggregates.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    start_query = partial(live.start_city_pollutants, warehouse)
    replay(_load_records(inputs), _ARRIVAL_TIME_COLUMN, start_query)
    return live.city_pollutants_table(warehouse).read()


def stream_latest_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest numeric value per station and pollutant for the live dashboard.

    Missing values and late-arriving older rows do not overwrite it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    start_query = partial(live.start_latest_readings, warehouse)
    replay(_load_records(inputs), _ARRIVAL_TIME_COLUMN, start_query)
    return live.latest_readings_table(warehouse).read()


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per city and day on which a station's AQI exceeds 300.

    Later rows update the existing alert's time range, peak and station count instead of
    raising a new one.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    replay(
        inputs.table("station_hours"),
        TIME_COLUMN,
        partial(live.start_alerts, warehouse),
    )
    return live.alerts_table(warehouse).read().drop("raised_at")


def _load_records(inputs: Inputs) -> DataFrame:
    return inputs.table("pollutant_readings").select(
        *live.RECORD_COLUMNS, _ARRIVAL_TIME_COLUMN
    )
