"""Queries that build the silver tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airstrata.audits import raw as raw_audits
from airstrata.columns import TIME_COLUMN
from airstrata.layers import repair
from airstrata.plans import writes
from airstrata.sources.inputs import Inputs
from airstrata.streaming import ingest
from airstrata.streaming.replay import replay


def silver_clean_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first silver table: typed records from the latest document per reading time.

    A resent file replaces all records for its reading time. Records with unparseable
    coordinates are quarantined; pollutant values are kept as the feed's original strings.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    writes.write_clean_aqi(warehouse, inputs.table("raw_aqi"))
    return warehouse.clean_aqi.read().drop("raw_id")


def silver_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the second silver table: one row per reading time and place, with seven averages.

    Averages are rounded, and missing ones are filled with 0. Rows that would require casting
    a malformed value to a number are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    writes.write_station_hours(warehouse, inputs.table("pollutant_readings"))
    return warehouse.station_hours.read().drop("raw_id")


def silver_late_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge streamed raw rows into both silver tables and return the station hours.

    Rows are replayed in batches by copy time, with a restart after each. A newer file replaces
    the data for its reading time, however old; a late-arriving older file has no effect.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    replay(
        inputs.table("raw_aqi"),
        "_copy_data_ts",
        partial(ingest.start_silver_merge, warehouse),
    )
    return warehouse.station_hours.read()


def silver_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields in current documents that could fail a strict silver refresh.

    The written table stores the full record with each invalid field, so a correction can be
    requested from the source.
    """
    inputs = Inputs(spark, data_dir)
    invalid_fields = raw_audits.find_invalid_fields(inputs.table("raw_aqi"))
    warehouse = inputs.new_warehouse()
    return warehouse.publish(
        "silver/quarantined_fields", invalid_fields, time=TIME_COLUMN
    ).select(
        "raw_id",
        "record_index",
        "field_name",
        TIME_COLUMN,
        "_stg_file_name",
        "field_text",
    )


def silver_repaired_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every station and reading time, recovering data that the silver rules drop.

    This covers stations missing from a paginated resend, renamed value fields, misspelled
    pollutant codes, and rows otherwise quarantined for one malformed value or bad coordinate.
    """
    return repair.build_repaired_hours(Inputs(spark, data_dir).table("raw_aqi"))
