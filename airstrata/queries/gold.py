"""Queries that build the gold tables and refresh them as restatements arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.audits import star
from airstrata.columns import CALENDAR_COLUMNS, STATION_HOUR_COLUMNS, TIME_COLUMN
from airstrata.functions import scoring
from airstrata.layers import gold
from airstrata.plans import writes
from airstrata.plans.imports import import_readings, import_station_hours
from airstrata.plans.refresh import refresh
from airstrata.plans.restate import apply_restatements
from airstrata.sources.current import current_hours
from airstrata.sources.inputs import Inputs
from airstrata.sources.scratch import eager_checkpoint
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming.ingest import start_gold_merge
from airstrata.streaming.replay import NUM_REPLAY_BATCHES, replay


def gold_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table: every station hour with its calendar fields and AQI.

    Serves most dashboard queries without a join. The AQI is 0 unless particulate
    matter and two gases were measured.
    """
    station_hours, warehouse = _prepare_hours_and_warehouse(spark, data_dir)
    writes.write_wide(warehouse, station_hours)
    return warehouse.aqi_wide.read().drop("restated_at")


def gold_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, sorted by time, with one row per distinct reading time.

    ``aqi_hour`` ranges from 1 to 24. The key is derived from the time alone, so it is stable
    across runs and matches the fact table.
    """
    station_hours, warehouse = _prepare_hours_and_warehouse(spark, data_dir)
    writes.write_dates(warehouse, station_hours)
    return warehouse.date_dim.read()


def gold_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension, sorted by name, with one row per distinct location.

    The key is derived from the coordinates alone, so a renamed station keeps its history and
    co-located stations share a key.
    """
    station_hours, warehouse = _prepare_hours_and_warehouse(spark, data_dir)
    writes.write_locations(warehouse, station_hours)
    return warehouse.location_dim.read().drop("first_seen")


def gold_air_quality_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: surrogate keys, averages and AQI for each station hour.

    Both dimensions are also written to maintain referential integrity.
    """
    station_hours, warehouse = _prepare_hours_and_warehouse(spark, data_dir)
    writes.write_star(warehouse, station_hours)
    return warehouse.air_quality_fact.read()


def gold_city_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's hourly averages and AQI, from the fact table and both dimensions.

    A fact counts once for each city at its coordinates. Facts without coordinates have
    no city and are counted in the ``unplaced_facts`` table.
    """
    station_hours, warehouse = _prepare_hours_and_warehouse(spark, data_dir)
    writes.write_star(warehouse, station_hours)
    writes.write_city_hours(warehouse)
    return warehouse.city_hour.read()


def city_day_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's daily averages and AQI.

    As in the hourly table, the averages are rounded before the AQI is computed.
    """
    station_hours, warehouse = _prepare_hours_and_warehouse(spark, data_dir)
    warehouse.city_day.replace(gold.aggregate_city_days(station_hours))
    return warehouse.city_day.read()


def gold_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply restatements to the stored wide and fact tables, and return the wide table.

    Versions are streamed in, with a restart after each batch. The latest version replaces all
    rows for its reading time, so stations missing from it are deleted.
    """
    warehouse = _build_restated_warehouse(
        spark, data_dir, ["aqi_wide", "air_quality_fact"]
    )
    return warehouse.aqi_wide.read().drop(*CALENDAR_COLUMNS)


def gold_city_hour_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the city-hour table from streamed restatements, matching a rebuild.

    A restatement can add or remove a city at given coordinates, which also affects hours that
    weren't restated. Those are detected and recomputed too.
    """
    warehouse = _build_restated_warehouse(spark, data_dir, ["city_hour"])
    return warehouse.city_hour.read().drop(*CALENDAR_COLUMNS)


def gold_city_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the city-day table from streamed restatements, matching a rebuild.

    The table is maintained by every warehouse refresh and exposed to SQL as ``city_day``.
    """
    return _build_restated_warehouse(spark, data_dir, ["city_day"]).city_day.read()


def gold_published_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every published AQI per station and reading time with its validity interval.

    Out-of-order versions are inserted at the correct position. Use ``history.as_of`` for
    point-in-time queries on the result.
    """
    return _build_restated_warehouse(
        spark, data_dir, ["aqi_history"]
    ).aqi_history.read()


def warehouse_current_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reading time to its latest version, whether from a file or a restatement.

    Complete versions of both kinds arrive in out-of-order batches, and gold is refreshed after
    each batch. Returns the current rows, as read by gold and all reports, with their source.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    readings = inputs.table("pollutant_readings")
    restatements = inputs.table("restated_hours")
    for reading_batch, restatement_batch in zip(
        _split_into_deliveries(readings, TIME_COLUMN),
        _split_into_deliveries(restatements, TIME_COLUMN, "restated_at"),
    ):
        import_readings(warehouse, reading_batch)
        apply_restatements(warehouse, restatement_batch)
    versioned_hours = current_hours(warehouse).join(
        warehouse.hour_versions.read(), TIME_COLUMN, "left"
    )
    return versioned_hours.select(
        *STATION_HOUR_COLUMNS,
        scoring.aqi().alias("aqi"),
        F.when(F.isnull("restated_at"), "file")
        .otherwise("restatement")
        .alias("source"),
        F.coalesce("restated_at", "version_at").alias("version_at"),
    )


def gold_location_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply restatements to both dimensions, and return each location's change status.

    New locations are inserted and obsolete ones deleted. Retained rows keep their keys.
    """
    dimensions = ["date_dim", "location_dim"]
    warehouse = _build_warehouse(spark, data_dir, dimensions)
    previous_activity = eager_checkpoint(warehouse.place_activity.read())
    apply_restatements(
        warehouse, Inputs(spark, data_dir).table("restated_hours"), dimensions
    )
    return star.diff_places(previous_activity, warehouse.place_activity.read())


def _split_into_deliveries(rows: DataFrame, *version: str) -> list[DataFrame]:
    """Split rows into batches by hashing the ``version`` columns, so no version spans batches."""
    bucket = F.pmod(F.xxhash64(*version), F.lit(NUM_REPLAY_BATCHES))
    return [
        rows.filter(bucket == batch_index) for batch_index in range(NUM_REPLAY_BATCHES)
    ]


def _prepare_hours_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("station_hours"), inputs.new_warehouse()


def _build_warehouse(
    spark: SparkSession, data_dir: str, targets: Sequence[str]
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    import_station_hours(warehouse, inputs.unrestated_hours())
    refresh(warehouse, targets)
    return warehouse


def _build_restated_warehouse(
    spark: SparkSession, data_dir: str, targets: Sequence[str]
) -> Warehouse:
    warehouse = _build_warehouse(spark, data_dir, targets)
    restatements = Inputs(spark, data_dir).table("restated_hours")
    replay(
        restatements,
        "restated_at",
        partial(start_gold_merge, warehouse, targets=targets),
    )
    return warehouse
